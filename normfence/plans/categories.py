"""Detection that counts protocol, service and connection status, so that values rare in normal traffic stand out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normfence.functions.vectors import column_features, columns_valid, pack
from normfence.layout import CATEGORICAL_NAMES, DEFAULT_TOP_N, FEATURE_NAMES, NORMAL_LABEL
from normfence.operators import profile, threshold
from normfence.operators.current import current_connections
from normfence.plans.archive import is_normal
from normfence.plans.model import EmptyBaselineError, OutlierModel
from normfence.session import materialize, small_splits

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RARITIES = {name: f"{name.removesuffix('_type')}_rarity" for name in CATEGORICAL_NAMES}


def folded(value: Column) -> Column:
    """``value`` without surrounding spaces and with A-Z lower-cased; null stays a value of its own."""
    return F.translate(F.trim(value), _UPPER, _UPPER.lower())


def category_counts(baseline: DataFrame) -> DataFrame:
    """``field, value, n``: how many baseline rows have each value of each symbolic field."""
    cells = [F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in CATEGORICAL_NAMES]
    return baseline.select(F.inline(F.array(*cells))).groupBy("field", "value").agg(F.count("*").alias("n"))


def score_with_categories(rows: DataFrame, model: OutlierModel, counts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep``, one rarity per symbolic field, and ``score``: the squared distance plus the rarities.

    The rarity of a value held by n of N baseline rows is N / n - 1; a value never seen counts as seen once.
    """
    scored = model.score_frame(rows, column_features(model.feature_names), F.lit(True), [*keep, *CATEGORICAL_NAMES])
    for name, rarity in _RARITIES.items():
        known = counts.where(F.col("field") == name).select(F.col("value").alias("_value"), F.col("n").alias("_n"))
        scored = scored.join(known, F.col(name).eqNullSafe(F.col("_value")), "left")
        scored = scored.withColumn(rarity, F.lit(float(model.n_rows)) / F.coalesce("_n", F.lit(1)) - 1).drop("_value", "_n")
    total = sum((F.col(r) for r in _RARITIES.values()), F.col("score"))
    return scored.select(*keep, *_RARITIES.values(), total.alias("score"))


def detect_with_categories(
    connections: DataFrame,
    out_folder: str,
    names: Sequence[str] = FEATURE_NAMES,
    top_n: int = DEFAULT_TOP_N,
    normal_label: str = NORMAL_LABEL,
) -> DataFrame:
    """Fit on the current normal rows, and return the valid current rows beyond the threshold.

    Stores ``model`` and ``categories`` under ``out_folder`` and scores with what it stored.
    """
    spark, xs = connections.sparkSession, column_features(names)
    payload = {
        "values": F.when(columns_valid(xs), pack(xs)),
        "label": F.col("label"),
        **{c: F.col(c) for c in CATEGORICAL_NAMES},
    }
    current = current_connections(connections, payload).where("values is not null")
    with small_splits(spark):
        rows = materialize(
            current.select(
                "conn_id", "label", is_normal(F.col("label"), normal_label).alias("normal"),
                *[folded(F.col(c)).alias(c) for c in CATEGORICAL_NAMES],
                *[F.get("values", F.lit(j)).alias(n) for j, n in enumerate(names)],
            ),
            "rows-with-categories",
        )
    baseline = rows.where("normal")
    stats = profile.moments(baseline, [F.col(n) for n in names])
    if not stats.n_rows:
        raise EmptyBaselineError(f"no valid current rows are labelled {normal_label!r}")
    category_counts(baseline).write.parquet(f"{out_folder}/categories")
    counts = spark.read.parquet(f"{out_folder}/categories")

    center = ((0.0,) * len(names),)
    unlimited = OutlierModel(tuple(names), stats.n_rows, stats.means, stats.stddevs, center, top_n, float("inf"))
    scored = materialize(score_with_categories(rows, unlimited, counts, ["conn_id", "label", "normal"]), "category-scores")
    limit = threshold.nth_largest(scored.where("normal"), "score", top_n).threshold
    OutlierModel(**{**vars(unlimited), "threshold": limit}).to_frame(spark).write.parquet(f"{out_folder}/model")
    stored = OutlierModel.from_row(spark.read.parquet(f"{out_folder}/model").first())
    return scored.where(stored.flag(F.col("score"))).select(
        "conn_id", "label", *_RARITIES.values(), "score", F.lit(stored.threshold).alias("threshold")
    )
