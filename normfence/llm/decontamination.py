"""Benchmark passages in training texts, found with a positional inverted index of rare test terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normfence.llm.text import lower_ascii, row_key
from normfence.session import materialize

_FILTER_BITS = 1 << 18
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased; none for a null text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _slot(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(_FILTER_BITS))


def _term_filter(terms: DataFrame) -> Column:
    """A constant array of 4,096 longs with a bit set for every row of ``terms`` (column ``term``)."""
    slot = _slot(F.col("term"))
    rows = (
        terms.groupBy(F.shiftright(slot, 6).alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(term), {_FILTER_BITS}) % 64 as int))")).alias("bits"))
        .collect()
    )
    table = dict.fromkeys(range(_FILTER_BITS // 64), 0) | {r["at"]: r["bits"] for r in rows}
    return F.split(F.lit(",".join(str(table[k]) for k in sorted(table))), ",").cast("array<bigint>")


def _may_hold(term_filter: Column, term: Column) -> Column:
    slot = _slot(term)
    return F.getbit(F.get(term_filter, F.shiftright(slot, 6).cast("int")), (slot % 64).cast("int")) == 1


def passage_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every run of ``window`` words of an item: ``item_id``, ``terms``, ``window_key``.

    An item with fewer words, but not none, is one shorter window.
    """
    words = benchmark.select("item_id", benchmark_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)))
    return (
        words.select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("terms"))
        .withColumn("window_key", F.md5(F.array_join("terms", " ")))
    )


def rarest_terms(docs: DataFrame, windows: DataFrame, text_column: str = "text") -> DataFrame:
    """Distinct windows with their rarest term over all texts: ``window_key, terms, term, offset``.

    Windows holding a term that no text has cannot occur and are left out.
    """
    distinct = materialize(windows.select("window_key", "terms").dropDuplicates(["window_key"]), "passage-windows")
    terms = distinct.select("window_key", F.posexplode("terms").alias("offset", "term"))
    known = _term_filter(terms.select("term").distinct())
    words = F.array_distinct(benchmark_words(F.col(text_column)))
    frequency = (
        docs.select(F.explode(F.filter(words, lambda w: _may_hold(known, w))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("texts"))
    )
    ranked = terms.join(frequency, "term", "left").groupBy("window_key").agg(
        F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "term", "offset")).alias("rarest")
    )
    return distinct.join(ranked.where("rarest.texts > 0"), "window_key").select(
        "window_key", "terms", "rarest.term", "rarest.offset"
    )


def index_postings(docs: DataFrame, anchors: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """The stored index: per document its key, id, word count, and postings of the anchor terms.

    A posting holds the term, its position and the words within one window of it, so matching a
    passage needs no second look at the text.
    """
    wanted = _term_filter(anchors.select("term").distinct())
    words = docs.select(
        row_key(F.col(id_column), F.col(text_column)).alias("row_key"),
        F.col(id_column).alias("id"),
        benchmark_words(F.col(text_column)).alias("words"),
    )
    places = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1), lambda i: _may_hold(wanted, F.get(F.col("words"), i))
    )
    first = lambda i: F.greatest(F.lit(0), i - (window - 1))
    postings = F.transform(
        places,
        lambda i: F.struct(
            F.get(F.col("words"), i).alias("term"),
            i.alias("position"),
            first(i).alias("first"),
            F.slice(F.col("words"), first(i) + 1, F.lit(2 * window - 1)).alias("around"),
        ),
    )
    return materialize(
        words.select(
            "row_key",
            "id",
            F.size("words").cast("long").alias("n_words"),
            F.when(F.size("words") > 0, postings).alias("postings"),
        ),
        "positional-index",
    )


def passage_matches(index: DataFrame, anchors: DataFrame, proximity: bool = False) -> DataFrame:
    """Windows found in the index: ``row_key, window_key, start, n_terms``.

    Each window looks up the postings of its rarest term, shifts them by the term's offset and
    compares its other terms in place. With ``proximity``, a window also matches where all its terms
    lie within one window length of the rarest one, in any order; ``start`` is then where the
    window would begin.
    """
    postings = index.select("row_key", F.explode("postings").alias("p")).select("row_key", "p.*")
    start = F.col("position") - F.col("offset")
    in_place = F.slice("around", F.greatest(F.lit(1), start - F.col("first") + 1), F.size("terms"))
    matched = (start >= 0) & (in_place == F.col("terms"))
    if proximity:
        matched = matched | (F.size(F.array_except("terms", "around")) == 0)
    return (
        postings.join(anchors, "term")
        .where(matched)
        .select("row_key", "window_key", start.alias("start"), F.size("terms").alias("n_terms"))
        .distinct()
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """How much of each document lies inside passages of ``window`` words taken from the benchmark.

    Returns per input row: ``row_key`` (see ``text.row_key``), ``id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``items`` (sorted ids, as strings, of items with occurring
    windows) and ``contaminated`` (at least one hit, and hits make up ``min_share`` of the words).
    Null and empty texts have no words and are clean. Items without words match nothing; an item
    without an id counts towards the hits but is not listed. Repeated rows get equal results.
    """
    windows = passage_windows(benchmark, window)
    anchors = materialize(rarest_terms(docs, windows, text_column), "passage-anchors")
    index = index_postings(docs, anchors, window, id_column, text_column)
    matches = materialize(passage_matches(index, anchors), "passage-matches")

    by_start = Window.partitionBy("row_key").orderBy("start", "end")
    covered = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = matches.select("row_key", "start", (F.col("start") + F.col("n_terms")).alias("end")).distinct()
    hits = (
        spans.withColumn("from", F.greatest("start", F.coalesce(covered, F.lit(0))))
        .groupBy("row_key")
        .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.col("from"))).cast("long").alias("n_hit"))
    )
    items = (
        matches.select("row_key", "window_key")
        .distinct()
        .join(windows.select("window_key", F.col("item_id").cast("string").alias("item")).distinct(), "window_key")
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        index.select("row_key", "id", "n_words")
        .join(hits.join(items, "row_key"), "row_key", "left")
        .select(
            "row_key",
            "id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(min_share))).alias("contaminated"),
        )
    )
