"""URL filtering: block and allow rules first, then a classifier on character n-grams of host and path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normfence.llm.text import lower_ascii

# (host suffix, path prefix, verdict)
Rule = tuple[str, str, str]

# A small labelled table of made-up URLs: sites that sell, bet or farm links, and ordinary ones.
UNWANTED_URLS = """
http://casino-bonus.example/slots http://www.best-casino.example/play http://online-casino-win.example/en/1
http://cheap-pills.example/order http://pills-online.example/buy http://discount-pharmacy-pills.example/en/22
http://free-bets.example/join http://bets-and-odds.example/free http://sports-bets-free.example/de/7
http://spam-farm.example/links http://link-farm.example/en/3 http://seo-spam-links.example/farm/8
http://win-big-prizes.example/claim http://free-prize-win.example/now http://lottery-win.example/fr/12
http://cheap-replica-watches.example/sale http://cheap-loans.example/apply http://payday-loans-fast.example/es/5
http://adult-cams.example/live http://hot-singles-free.example/chat http://xxx-free-video.example/watch
http://miracle-weight-loss.example/pills http://poker-casino.example/bonus http://free-crypto-bonus.example/win
""".split()
ORDINARY_URLS = """
http://library.example/catalogue http://www.city-museum.example/en/visit http://news.example/2024/politics
http://blog.gardening.example/en/31 http://docs.software.example/install.html http://university.example/courses
http://m.weather.example/de/today http://recipes.example/fr/soup http://forum.cycling.example/thread/88
http://history.example/en/medieval http://www.hospital.example/contact http://science.example/articles/physics
http://blog.travel.example/es/9 http://school.example/timetable http://maps.example/en/region
http://encyclopedia.example/wiki/river http://www.theatre.example/programme http://council.example/services
http://post-office.example/parcels/track http://blog.astronomy.example/2023/eclipse http://m.railway.example/timetables
http://www.bakery.example/bread http://parliament.example/debates/2021 http://wiki.chess.example/openings.html
http://observatory.example http://www.orchestra.example http://harbour.example http://botanical-garden.example
http://www.court-of-appeal.example http://farmers-market.example http://kindergarten.example http://www.airport.example
""".split()


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #`` or the end, A-Z lower-cased; empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``? #`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, or null.

    A rule fits its host and every subdomain, if the path starts with the rule's path. Among rules
    of equal length the first one listed wins.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled URLs: ``url`` and ``label`` (1: unwanted)."""
    return spark.range(1).select(
        F.inline(
            F.array(
                *[F.struct(F.lit(u).alias("url"), F.lit(1.0).alias("label")) for u in UNWANTED_URLS],
                *[F.struct(F.lit(u).alias("url"), F.lit(0.0).alias("label")) for u in ORDINARY_URLS],
            )
        )
    )


def _grams(text: Column, field: str, sizes: Sequence[int]) -> Column:
    """Distinct character n-grams of ``text``, marked with the field they come from."""
    padded = F.concat(F.lit("^"), text, F.lit("$"))
    parts = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(padded) - (n - 1))),
            lambda i, n=n: F.concat(F.lit(f"{field}:"), F.substring(padded, i, F.lit(n))),
        )
        for n in sizes
    ]
    return F.array_distinct(F.flatten(F.array(*parts)))


def url_features(urls: DataFrame, buckets: int = 1 << 15) -> DataFrame:
    """``urls`` with the column ``features``: hashed n-grams of the registered name and of the path.

    Digits count as one symbol and the top-level domain is left out, so page numbers and registries
    do not decide.
    """
    host = F.regexp_replace(url_host(F.col("url")), r"(^|\.)[^.]*$", "")
    path = F.regexp_replace(url_path(F.col("url")), "[0-9]+", "0")
    grams = F.concat(_grams(host, "host", (3, 4, 5)), _grams(F.lower(path), "path", (3, 4)))
    hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="url_grams", outputCol="features")
    return hashing.transform(urls.withColumn("url_grams", grams)).drop("url_grams")


def train_url_model(labelled: DataFrame, regularization: float = 0.01) -> LogisticRegressionModel:
    """Fit the classifier on a small table of ``url`` and ``label`` (1: unwanted)."""
    return LogisticRegression(regParam=regularization, maxIter=100, tol=1e-7).fit(url_features(labelled).coalesce(1))


def judge_urls(
    pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[Rule], threshold: float = 0.5
) -> DataFrame:
    """Judge every URL: the longest fitting rule decides, and the classifier where none fits.

    ``pages`` needs ``page_id`` and ``url``. Returns ``page_id``, ``host``, ``path``, ``rule`` (null
    if none fits), ``verdict`` (``allow`` or ``block``) and ``unwanted`` (the classifier's
    probability). Null URLs and URLs without ``://`` have an empty host and path, fit no rule and are
    allowed unless the classifier objects. Rows are judged one by one, so repeated rows agree.
    """
    rows = pages.select("page_id", "url").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    scored = model.transform(url_features(rows))
    unwanted = F.element_at(vector_to_array("probability"), 2)
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(unwanted >= threshold, "block").otherwise("allow")).alias("verdict"),
        unwanted.alias("unwanted"),
    )

