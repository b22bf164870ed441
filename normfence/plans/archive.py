"""Jobs over the typed connection archive.

The archive may hold exact copies of a row and later revisions of a connection.
Every job here starts from the current rows (one per ``conn_id``, the latest
``ingested_at``). Per-row work that only needs the row itself (validity, scores,
cluster) is computed before the de-duplicating shuffle, so only a few narrow
columns are shuffled instead of all 46.

A row is valid when all 38 feature columns are present and finite. The baseline
is the valid current rows whose label equals the normal label exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normfence.functions.vectors import column_features, columns_valid, pack, standardized, with_nearest
from normfence.layout import CATEGORICAL_NAMES, DEFAULT_TOP_N, FEATURE_NAMES, NORMAL_LABEL
from normfence.operators import clustering, profile, threshold
from normfence.operators.ordering import number_rows
from normfence.operators.current import TIE, archive_tie, current_connections, pick_rows
from normfence.plans.model import EmptyBaselineError, OutlierModel, fit
from normfence.session import materialize, small_frame

_THRESHOLD_COLUMNS = [("n_baseline", "bigint"), ("top_n", "int"), ("threshold", "double")]


def standardized_columns(names: Sequence[str], means: Sequence[float], stddevs: Sequence[float]) -> list[Column]:
    """z expressions for feature columns ``names`` with the given statistics."""
    return standardized([F.col(n) for n in names], means, stddevs)


def is_normal(label: Column, normal_label: str = NORMAL_LABEL) -> Column:
    """True only for the exact normal label; null labels are not normal."""
    return F.coalesce(label == F.lit(normal_label), F.lit(False))


def baseline_rows(
    connections: DataFrame,
    names: Sequence[str] = FEATURE_NAMES,
    normal_label: str = NORMAL_LABEL,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Current valid rows labelled exactly ``normal_label``: ``conn_id``, features, extras.

    Only rows that can be baseline rows carry their features through the shuffle
    (packed in one array); every other row carries a null there. The other rows
    still take part, so a later revision that is not normal supersedes an earlier
    normal one.
    """
    xs = column_features(names)
    candidate = columns_valid(xs) & is_normal(F.col("label"), normal_label)
    payload = {
        "candidate": candidate,
        "values": F.when(candidate, pack(xs)),
        **{c: F.when(candidate, F.col(c)) for c in extra},
    }
    cur = current_connections(connections, payload)
    return cur.where(F.col("candidate")).select(
        "conn_id", *[F.col("values")[j].alias(n) for j, n in enumerate(names)], *extra
    )


def scored_current(
    connections: DataFrame,
    model: OutlierModel,
    names: Sequence[str] = FEATURE_NAMES,
    extra: Sequence[str] = ("label",),
    fixed_cluster: int | None = None,
) -> DataFrame:
    """Current rows scored by ``model``: ``conn_id``, ``valid``, ``cluster``, ``score``, extras.

    Scores are computed map-side, before the shuffle that picks the current row,
    so only these narrow columns are shuffled. Invalid rows carry null ``cluster``
    and ``score``.
    """
    keep = ["conn_id", "ingested_at", TIE, *[c for c in extra if c not in ("conn_id", "ingested_at")]]
    prepared = connections.select(
        "conn_id", "ingested_at", archive_tie(connections, extra).alias(TIE), *names,
        *[c for c in extra if c not in ("conn_id", "ingested_at") and c not in names],
    )
    xs = column_features(names)
    scored = model.score_frame(prepared, xs, columns_valid(xs), keep, fixed_cluster)
    payload = ["valid", "cluster", "score", *[c for c in extra if c not in ("conn_id", "ingested_at")]]
    return pick_rows(scored, "conn_id", ["ingested_at"], payload, latest=True)


# ----- projections ---------------------------------------------------------
def drop_categoricals(connections: DataFrame) -> DataFrame:
    """Every row, repeats included, without the three symbolic fields."""
    return connections.drop(*CATEGORICAL_NAMES)


def assemble_features(connections: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Every row with its 38 features packed in order into one array (nulls kept as elements)."""
    return connections.select("conn_id", "ingested_at", pack(column_features(names)).alias("features"), "label")


def select_baseline(connections: DataFrame, names: Sequence[str] = FEATURE_NAMES,
                    normal_label: str = NORMAL_LABEL) -> DataFrame:
    """``conn_id`` and the feature array of every baseline row."""
    base = baseline_rows(connections, names, normal_label)
    return base.select("conn_id", pack([F.col(n) for n in names]).alias("features"))


def preview(connections: DataFrame, n: int = 5, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """The ``n`` current rows with the smallest ``conn_id``, valid or not.

    The ids are chosen first, so only the rows of ``n`` connections are merged with their features.
    """
    first = connections.select(F.col("conn_id").alias("first_id")).distinct().orderBy("first_id").limit(n)
    wanted = connections.join(F.broadcast(first), F.col("conn_id").eqNullSafe(F.col("first_id")), "left_semi")
    payload = {"features": pack(column_features(names)), "label": F.col("label")}
    cur = current_connections(wanted, payload)
    return cur.orderBy("conn_id").limit(n)


# ----- counts and profiles -------------------------------------------------
def record_count(connections: DataFrame, names: Sequence[str] = FEATURE_NAMES,
                 normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Rows stored, distinct connections, valid current rows and baseline rows, in one pass."""
    xs = column_features(names)
    payload = {"valid": columns_valid(xs), "label": F.col("label")}
    cur = current_connections(connections, payload, count_copies=True)
    return cur.agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_connections"),
        F.count_if(F.col("valid")).cast("bigint").alias("n_valid"),
        F.count_if(F.col("valid") & is_normal(F.col("label"), normal_label)).cast("bigint").alias("n_baseline"),
    )


def feature_profile(connections: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Per feature over all current rows: nulls, NaN, infinities, zeros, and finite range and moments."""
    cur = current_connections(connections, list(names))
    return profile.feature_profile(cur, [F.col(n) for n in names], names)


def baseline_feature_totals(connections: DataFrame, statistic: str, names: Sequence[str] = FEATURE_NAMES,
                            normal_label: str = NORMAL_LABEL) -> DataFrame:
    """One statistic (sum, sum_squares, mean, stddev) of every feature over the baseline."""
    base = baseline_rows(connections, names, normal_label)
    return profile.feature_totals(base, [F.col(n) for n in names], names, statistic)


def baseline_feature_quantiles(connections: DataFrame, names: Sequence[str] = FEATURE_NAMES,
                               probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                               normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Approximate quantiles of every baseline feature."""
    base = baseline_rows(connections, names, normal_label)
    return profile.feature_quantiles(base, [F.col(n) for n in names], names, probabilities)


# ----- fitting -------------------------------------------------------------
def fit_baseline_model(connections: DataFrame, names: Sequence[str] = FEATURE_NAMES, top_n: int = DEFAULT_TOP_N,
                       normal_label: str = NORMAL_LABEL) -> OutlierModel:
    """Fit scaling statistics, one centroid and the top-N threshold on the archive's baseline."""
    base = baseline_rows(connections, names, normal_label)
    model = fit(base, list(names), feature_names=names, top_n=top_n, k=1)
    return model


def fit_kmeans(connections: DataFrame, k: int, restarts: int, names: Sequence[str] = FEATURE_NAMES,
               seed: int = 0, normal_label: str = NORMAL_LABEL) -> DataFrame:
    """k centroids of the standardized baseline, best of ``restarts`` seeded runs.

    Returns one row per cluster: ``cluster``, ``centroid``, ``n`` and ``cost``.
    """
    base = materialize(baseline_rows(connections, names, normal_label).select(*names))
    stats = profile.moments(base, [F.col(n) for n in names])
    if stats.n_rows == 0:
        raise EmptyBaselineError("the baseline is empty: no rows to fit on")
    model = OutlierModel(tuple(names), stats.n_rows, stats.means, stats.stddevs, ((0.0,) * len(names),), 1, 0.0)
    zcols = [f"z{j}" for j in range(len(names))]
    z_df = materialize(base.select(*[z.alias(c) for z, c in zip(model.standardize([F.col(n) for n in names]), zcols)]))
    centroids = clustering.fit_centroids(z_df, zcols, k=k, restarts=restarts, seed=seed)
    summary = clustering.summarize(z_df, zcols, centroids)
    return small_frame(
        connections.sparkSession,
        [(s.cluster, list(s.centroid), s.n, s.cost) for s in summary],
        [("cluster", "int"), ("centroid", "array<double>"), ("n", "bigint"), ("cost", "double")],
    )


def top_n_threshold(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES,
                    top_n: int | None = None) -> DataFrame:
    """The N-th largest baseline score under a stored model (N is the model's ``top_n``)."""
    n = model.top_n if top_n is None else top_n
    scores = _baseline_scores(connections, model, names)
    rank = threshold.nth_largest(scores, "score", n)
    return small_frame(connections.sparkSession, [(rank.n_rows, rank.top_n, rank.threshold)], _THRESHOLD_COLUMNS)


def approx_top_n_threshold(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES,
                           top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """One-pass sketch estimate of the N-th largest baseline score."""
    scores = _baseline_scores(connections, model, names)
    rank = threshold.approx_nth_largest(scores, "score", top_n)
    return small_frame(connections.sparkSession, [(rank.n_rows, rank.top_n, rank.threshold)], _THRESHOLD_COLUMNS)


def _baseline_scores(connections: DataFrame, model: OutlierModel, names: Sequence[str]) -> DataFrame:
    scored = scored_current(connections, model, names)
    return scored.where(F.col("valid") & is_normal(F.col("label"), model.normal_label)).select("score")


# ----- scoring with a stored model -----------------------------------------
def score_archive(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Every current row with ``label``, ``cluster``, ``score`` and ``is_outlier`` (null when invalid)."""
    scored = scored_current(connections, model, names)
    return scored.select(
        "conn_id", "label", "cluster", "score",
        F.when(F.col("valid"), model.flag(F.col("score"))).alias("is_outlier"),
    )


def attach_labels(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Valid current rows standardized with the model's baseline statistics, each with its own label.

    The label never leaves its row, so pairing vectors with labels needs no join
    or row index.
    """
    xs = column_features(names)
    valid = columns_valid(xs)
    payload = {
        "valid": valid,
        "z": F.when(valid, pack(model.standardize([F.coalesce(x, F.lit(0.0)) for x in xs]))),
        "label": F.col("label"),
    }
    cur = current_connections(connections, payload)
    return cur.where(F.col("valid")).select("conn_id", "label", "z")


def attach_model(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Valid current rows with the identity and threshold of the model that scored them.

    The model travels as literals in the projection, so every task has it without
    a join or a broadcast.
    """
    scored = scored_current(connections, model, names).where(F.col("valid"))
    return scored.select(
        "conn_id",
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        F.lit(model.threshold).alias("threshold"),
        "score",
        model.flag(F.col("score")).alias("is_outlier"),
    )


def score_by_protocol(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Per protocol and service as recorded (spellings kept apart): scored rows, flagged rows and share."""
    scored = scored_current(connections, model, names, extra=("label", "protocol_type", "service")).where(F.col("valid"))
    return (
        scored.groupBy("protocol_type", "service")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_scored"),
            F.count_if(model.flag(F.col("score"))).cast("bigint").alias("n_flagged"),
        )
        .select("protocol_type", "service", "n_scored", "n_flagged", (F.col("n_flagged") / F.col("n_scored")).alias("flagged_share"))
    )


def sensor_baseline_drift(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Per sensor and UTC capture day, how normal-labelled traffic scores under the model.

    For the valid current rows labelled exactly normal: how many there are, their
    mean and largest score, and how many the model flags (false alarms). A sensor
    whose normal traffic drifts from the baseline shows a rising mean score and
    false-alarm count. Grouping uses partial aggregation, so a sensor carrying a
    large share of rows is reduced per task before the shuffle.
    """
    scored = scored_current(connections, model, names, extra=("label", "sensor_id", "captured_at"))
    normal = scored.where(F.col("valid") & is_normal(F.col("label"), model.normal_label))
    day = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("captured_at")) / F.lit(86400)) * F.lit(86400))
    return normal.groupBy("sensor_id", day.alias("day_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_normal"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.count_if(model.flag(F.col("score"))).cast("bigint").alias("n_false_alarms"),
    )


def flagged_rows(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES,
                 only_not_normal: bool = False) -> DataFrame:
    """Valid current rows scored strictly above the threshold: ``conn_id``, ``label``, ``score``."""
    scored = scored_current(connections, model, names)
    cond = F.col("valid") & model.flag(F.col("score"))
    if only_not_normal:
        cond = cond & ~is_normal(F.col("label"), model.normal_label)
    return scored.where(cond).select("conn_id", "label", "score")


def _flag_counts(scored: DataFrame, model: OutlierModel) -> list[Column]:
    flagged = F.col("valid") & model.flag(F.col("score"))
    attack = ~is_normal(F.col("label"), model.normal_label)
    return [
        F.count_if(F.col("valid")).cast("bigint").alias("n_scored"),
        F.count_if(flagged).cast("bigint").alias("n_flagged"),
        F.count_if(flagged & attack).cast("bigint").alias("n_true"),
    ]


def outlier_counts(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Valid current rows, flagged rows, and flagged rows not labelled normal, in one pass."""
    scored = scored_current(connections, model, names)
    return scored.agg(*_flag_counts(scored, model))


def outliers_by_sensor(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Per sensor: scored, flagged and truly anomalous current rows.

    Grouping by sensor uses partial aggregation, so a sensor carrying a large
    share of rows is reduced to one row per task before the shuffle.
    """
    scored = scored_current(connections, model, names, extra=("label", "sensor_id"))
    return (
        scored.where(F.col("valid"))
        .groupBy("sensor_id")
        .agg(*_flag_counts(scored, model))
    )


def detection_summary(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Hits, false alarms, misses, precision and recall of the model's flags against labels."""
    scored = scored_current(connections, model, names).where(F.col("valid"))
    flagged = model.flag(F.col("score"))
    attack = ~is_normal(F.col("label"), model.normal_label)
    counts = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scored"),
        F.count_if(attack).cast("bigint").alias("n_attack"),
        F.count_if(flagged).cast("bigint").alias("n_flagged"),
        F.count_if(flagged & attack).cast("bigint").alias("true_pos"),
        F.count_if(flagged & ~attack).cast("bigint").alias("false_pos"),
        F.count_if(~flagged & attack).cast("bigint").alias("false_neg"),
    )
    return counts.select(
        "*",
        F.when(F.col("n_flagged") > 0, F.col("true_pos") / F.col("n_flagged")).alias("precision"),
        F.when(F.col("n_attack") > 0, F.col("true_pos") / F.col("n_attack")).alias("recall"),
    )


def detection_by_label(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Per exact label value (null is its own group): rows, flagged rows and flagged share."""
    scored = scored_current(connections, model, names).where(F.col("valid"))
    return (
        scored.groupBy("label")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.count_if(model.flag(F.col("score"))).cast("bigint").alias("n_flagged"),
        )
        .select("label", "n", "n_flagged", (F.col("n_flagged") / F.col("n")).alias("flagged_share"))
    )


def farthest_rows(connections: DataFrame, model: OutlierModel, n: int = 100,
                  names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """The ``n`` valid current rows with the largest scores (ties by ``conn_id``), ranked from 1."""
    scored = scored_current(connections, model, names).where(F.col("valid"))
    top = scored.select("conn_id", "label", "score").orderBy(F.desc("score"), F.asc("conn_id")).limit(n)
    # The window runs over at most n rows left by the limit.
    w = Window.orderBy(F.desc("score"), F.asc("conn_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "conn_id", "label", "score")


def threshold_sweep(connections: DataFrame, model: OutlierModel, ranks: Sequence[int] = (1, 10, 100, 500, 1000, 2000, 5000),
                    names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """For each rank N: the N-th largest baseline score and how many valid rows exceed it."""
    scored = materialize(
        scored_current(connections, model, names).where(F.col("valid")).select(
            "score", is_normal(F.col("label"), model.normal_label).alias("normal")
        )
    )
    results = threshold.sweep_thresholds(scored.where(F.col("normal")), "score", list(ranks))
    counts = scored.agg(
        *[
            F.count_if(F.col("score") > F.lit(r.threshold)).cast("bigint").alias(f"c{i}")
            if r.threshold is not None else F.lit(0).cast("bigint").alias(f"c{i}")
            for i, r in enumerate(results)
        ]
    ).first()
    return small_frame(
        connections.sparkSession,
        [(r.top_n, r.threshold, counts[f"c{i}"]) for i, r in enumerate(results)],
        [("top_n", "int"), ("threshold", "double"), ("n_flagged", "bigint")],
    )


def cluster_label_counts(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Valid current rows per (nearest centroid, exact label)."""
    scored = scored_current(connections, model, names).where(F.col("valid"))
    return scored.groupBy("cluster", "label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def cluster_report(counts: DataFrame) -> DataFrame:
    """Report lines for (cluster, label, n) rows, sorted by cluster then label (null first).

    Each line right-aligns cluster, label and count to widths 1, 18 and 8; longer
    values are not cut and a null label prints as ``null``. Line numbers are
    assigned after a distributed sort, so no single task holds all rows.
    """
    lines = counts.select(
        "cluster",
        "label",
        F.format_string("%1s%18s%8s", F.col("cluster"), F.coalesce(F.col("label"), F.lit("null")), F.col("n")).alias("line"),
    )
    numbered = number_rows(lines, [F.asc("cluster"), F.asc_nulls_first("label")], "line_no")
    return numbered.select("line_no", "line")


# ----- end-to-end ----------------------------------------------------------
def fit_and_detect(connections: DataFrame, names: Sequence[str] = FEATURE_NAMES, top_n: int = DEFAULT_TOP_N,
                   normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Fit on the archive's baseline, then return every valid current row beyond the threshold."""
    model = fit_baseline_model(connections, names, top_n, normal_label)
    flagged = flagged_rows(connections, model, names)
    return flagged.select("conn_id", "label", "score", F.lit(model.threshold).alias("threshold"))


def batch_evaluation(connections: DataFrame, names: Sequence[str] = FEATURE_NAMES, top_n: int = DEFAULT_TOP_N,
                     normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Fit on the baseline, score the whole archive with baseline scaling, count flags and true outliers."""
    model = fit_baseline_model(connections, names, top_n, normal_label)
    counts = outlier_counts(connections, model, names)
    return counts.select(
        "n_scored", "n_flagged", F.col("n_true").alias("n_true_outliers"), F.lit(model.threshold).alias("threshold")
    )


def inspect_clusters(connections: DataFrame, out_folder: str, names: Sequence[str] = FEATURE_NAMES,
                     normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Fit one centroid on the self-standardized baseline and count baseline rows per cluster and label.

    Side outputs under ``out_folder``: ``centroids`` (one row per cluster and
    feature position) and ``report`` (the formatted cluster report lines).
    """
    base = materialize(baseline_rows(connections, names, normal_label, extra=("label",)))
    stats = profile.moments(base, [F.col(n) for n in names])
    if stats.n_rows == 0:
        raise EmptyBaselineError("the baseline is empty: no rows to fit on")
    zcols = [f"z{j}" for j in range(len(names))]
    zs = standardized_columns(names, stats.means, stats.stddevs)
    z_df = base.select("label", *[z.alias(c) for z, c in zip(zs, zcols)])
    centroids = clustering.mean_centroid(z_df, zcols)
    assigned = with_nearest(z_df, zcols, centroids, keep=["label"])
    counts = assigned.groupBy(F.col("cluster").cast("int").alias("cluster"), "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    small_frame(
        connections.sparkSession,
        [(i, j, names[j], float(v)) for i, c in enumerate(centroids) for j, v in enumerate(c)],
        [("cluster", "int"), ("feature_pos", "int"), ("feature_name", "string"), ("value", "double")],
    ).write.mode("errorifexists").parquet(f"{out_folder}/centroids")
    counts = materialize(counts)
    cluster_report(counts).write.mode("errorifexists").parquet(f"{out_folder}/report")
    return counts
