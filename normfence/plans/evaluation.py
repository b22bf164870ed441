"""Choosing a model: how many centroids it needs, which version separates attacks best, and where it flags."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normfence.functions.vectors import column_features
from normfence.layout import CATEGORICAL_NAMES, DEFAULT_RESTARTS, DEFAULT_TOP_N, FEATURE_NAMES, NORMAL_LABEL
from normfence.operators import clustering, profile, threshold
from normfence.operators.ordering import place_rows, running_values
from normfence.plans.archive import is_normal, scored_current, standardized_columns
from normfence.plans.model import EmptyBaselineError, OutlierModel
from normfence.plans.reviews import valid_current
from normfence.session import materialize, small_frame

_FIT_COLUMNS = [
    ("k", "int"),
    ("centroids", "array<array<double>>"),
    ("cost", "double"),
    ("threshold", "double"),
    ("n_flagged", "bigint"),
    ("n_true", "bigint"),
]


# ----- how many centroids ----------------------------------------------------
def compare_cluster_counts(
    connections: DataFrame,
    counts: Sequence[int] = (1, 2, 4, 8),
    names: Sequence[str] = FEATURE_NAMES,
    top_n: int = DEFAULT_TOP_N,
    restarts: int = DEFAULT_RESTARTS,
    normal_label: str = NORMAL_LABEL,
) -> DataFrame:
    """For each number of centroids: the centroids, their cost on the baseline, and what they detect.

    A larger number has two starts and keeps the cheaper one: the best of ``restarts`` random fits, and
    the centroids of the number before it, with new ones placed where rows are farthest from any. The
    second start can only lower the cost, so ``cost`` never rises with the number.
    """
    current = valid_current(connections, names, normal_label, "ingested_at")
    stats = profile.moments(current.where("normal"), [F.col(n) for n in names])
    if not stats.n_rows:
        raise EmptyBaselineError("the baseline is empty: no rows to fit on")
    zs = standardized_columns(names, stats.means, stats.stddevs)
    rows = materialize(current.select("normal", *[z.alias(n) for z, n in zip(zs, names)]), "standardized")
    baseline = rows.where("normal")
    packed = clustering.pack_rows(baseline, names)
    fits, centroids = {}, clustering.mean_centroid(baseline, names)
    for k in sorted(counts):
        starts = [centroids] if k == 1 else [
            clustering.refine(packed, names, centroids + centroids[:1] * (k - len(centroids))),
            clustering.fit_centroids(packed, names, k, restarts),
        ]
        cost = lambda found: sum(c.cost for c in clustering.summarize(packed, names, found))
        best, centroids = min((cost(found), found) for found in starts)
        fits[f"score_{k}"] = k, centroids, best
    options = {name: found for name, (_, found, _) in fits.items()}
    scores = materialize(clustering.nearest_scores(rows, names, options, ["normal"]), "cluster-scores")
    results = []
    for name, (k, centroids, cost) in fits.items():
        limit = threshold.nth_largest(scores.where("normal"), name, top_n).threshold
        flagged = scores.where(F.col(name) > F.lit(limit)).agg(F.count("*"), F.count_if(~F.col("normal"))).first()
        results.append((k, [list(c) for c in centroids], cost, limit, *flagged))
    return small_frame(connections.sparkSession, results, _FIT_COLUMNS)


# ----- which version -----------------------------------------------------------
def _scores_of_versions(current: DataFrame, models: list[OutlierModel], names: Sequence[str]) -> DataFrame:
    """One row per model version and distinct score of the valid current rows, with attacks and normal rows.

    Every version reads the stored table of current rows. Floods of equal rows share a score, so each task
    reduces them to a single row.
    """
    xs = column_features(names)
    scores = [
        m.score_frame(current, xs, F.lit(True), ["normal"]).select(F.lit(m.model_id).alias("model_id"), "score", "normal") for m in models
    ]
    return (
        reduce(DataFrame.unionByName, scores)
        .groupBy("model_id", "score")
        .agg(F.count_if(~F.col("normal")).alias("attacks"), F.count_if("normal").alias("normals"))
    )


def _curves(steps: DataFrame, current: DataFrame, models: DataFrame) -> DataFrame:
    """``steps`` with the rates of flagging all rows that score at least ``score``.

    Every version scores every current row, so the totals come from those, not from the far longer ``steps``.
    """
    running = running_values(
        steps, ["model_id"], F.col("part"), [F.desc("score")], {"hits": ("sum", F.col("attacks")), "alarms": ("sum", F.col("normals"))}
    )
    rows = current.agg(F.count_if(~F.col("normal")).alias("attacks"), F.count_if("normal").alias("normals"))
    totals = models.select("model_id").crossJoin(rows).groupBy("model_id").agg(
        F.sum("attacks").alias("all_attacks"), F.sum("normals").alias("all_normals")
    )
    ratio = lambda part, whole: F.when(whole > 0, part / whole)
    hits, alarms = F.col("hits"), F.col("alarms")
    return running.join(F.broadcast(totals), "model_id").select(
        "*",
        ratio(alarms, F.col("all_normals")).alias("false_positive_rate"),
        (hits / (hits + alarms)).alias("precision"),
        ratio(hits, F.col("all_attacks")).alias("recall"),
    )


def compare_versions(
    connections: DataFrame,
    models: DataFrame,
    out_folder: str,
    names: Sequence[str] = FEATURE_NAMES,
    normal_label: str = NORMAL_LABEL,
) -> DataFrame:
    """How well each stored version separates attacks from normal rows, over every possible threshold.

    Writes each version's whole curve to ``out_folder/curves``: false-positive rate, precision and recall
    of flagging all rows that score at least ``score``. Equal scores are one step of the curve. Returns
    one row per version that has scaling statistics; measures are null if attacks or normal rows are
    missing. ``best_threshold`` lies between the lowest score that should be flagged and the next one.
    """
    usable = models.where("means is not null and stddevs is not null")
    versions = [OutlierModel.from_row(r) for r in usable.collect()]
    if not versions:
        empty = "roc_auc double, avg_precision double, best_f1 double, best_threshold double"
        return models.sparkSession.createDataFrame([], f"model_id long, model_name string, {empty}")
    current = valid_current(connections, names, normal_label, "ingested_at")
    steps = place_rows(_scores_of_versions(current, versions, names), [F.col("model_id"), F.desc("score")], "part")
    curve = _curves(steps, current, usable)
    path = f"{out_folder}/curves"
    curve.write.parquet(path)
    curve = models.sparkSession.read.parquet(path)

    hits, alarms = F.col("hits"), F.col("alarms")
    f1 = 2 * hits / (hits + alarms + F.col("all_attacks"))
    both = (F.max("all_attacks") > 0) & (F.max("all_normals") > 0)
    measured = lambda value: F.when(both, value)
    pairs = F.max("all_attacks").cast("double") * F.max("all_normals")
    measures = curve.groupBy("model_id").agg(
        measured(F.sum(F.col("normals") * (hits - F.col("attacks") / 2)) / pairs).alias("roc_auc"),
        measured(F.sum(F.col("attacks") * F.col("precision")) / F.max("all_attacks")).alias("avg_precision"),
        measured(F.max(F.struct(f1.alias("f1"), "score"))).alias("best"),
    )
    measures = materialize(measures, "version-measures")
    lower = curve.join(F.broadcast(measures.select("model_id", "best")), "model_id").groupBy("model_id").agg(
        F.max(F.when(F.col("score") < F.col("best.score"), F.col("score"))).alias("next_score")
    )
    between = (F.col("best.score") + F.coalesce("next_score", F.lit(-1.0))) / 2
    return usable.select("model_id", "model_name").join(measures.join(lower, "model_id"), "model_id", "left").select(
        "model_id", "model_name", "roc_auc", "avg_precision", F.col("best.f1").alias("best_f1"), between.alias("best_threshold")
    )


# ----- where it flags ------------------------------------------------------------
def flag_rates(
    connections: DataFrame,
    model: OutlierModel,
    fields: Sequence[str] = CATEGORICAL_NAMES,
    labels: Sequence[str] = ("by_protocol", "by_service", "by_flag"),
    names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Rows, flagged rows and their share for every combination of ``fields``, with all subtotals.

    ``labels`` say which fields a row is grouped by, which tells a null value from a subtotal. Rows are
    counted per full combination first, so only those counts are expanded into subtotals.
    """
    scored = scored_current(connections, model, names, extra=tuple(fields)).where("valid")
    counts = scored.groupBy(*fields).agg(F.count("*").alias("rows"), F.count_if(model.flag(F.col("score"))).alias("hits"))
    grouped = [(F.grouping(f) == 0).alias(label) for f, label in zip(fields, labels)]
    rates = counts.cube(*fields).agg(*grouped, F.sum("rows").alias("n"), F.sum("hits").alias("n_flagged")).where("n > 0")
    share: Column = F.col("n_flagged") / F.col("n")
    return rates.select(*labels, *fields, "n", "n_flagged", share.alias("flagged_share"))
