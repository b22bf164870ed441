"""Reviews of models and their flags: why a row was flagged, what a new version changes, and how detection holds up."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normfence.functions.vectors import column_features, columns_valid, pack, with_nearest
from normfence.layout import DEFAULT_TOP_N, FEATURE_NAMES, NORMAL_LABEL
from normfence.operators import profile, threshold
from normfence.operators.current import TIE, archive_tie, current_connections, pick_rows
from normfence.operators.ordering import number_rows
from normfence.plans.archive import is_normal, standardized_columns
from normfence.plans.model import OutlierModel
from normfence.session import materialize, small_frame, small_splits

_BACKTEST_COLUMNS = [
    ("week_start", "date"),
    ("n_train", "bigint"),
    ("threshold", "double"),
    ("n_scored", "bigint"),
    ("n_attack", "bigint"),
    ("n_flagged", "bigint"),
    ("n_true", "bigint"),
]
# Weeks whose models score the rows in the same passes. Each adds to the generated code and to what a task holds.
_WEEKS_TOGETHER = 8


def _prepared(connections: DataFrame, names: Sequence[str], *extra: str) -> DataFrame:
    tie = archive_tie(connections, extra).alias(TIE)
    return connections.select("conn_id", "ingested_at", tie, *extra, *[F.col(n).cast("double").alias(n) for n in names])


def explain_outliers(
    connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES, reasons: int = 3
) -> DataFrame:
    """The ``reasons`` features that put each flagged current row farthest from its nearest centroid.

    Only flagged rows carry their features through the shuffle. ``expected`` is the centroid in the
    feature's own unit, and ``share`` the feature's part of the squared distance.
    """
    prepared = _prepared(connections, names)
    xs = column_features(names)
    scored = model.score_frame(prepared, xs, columns_valid(xs), prepared.columns)
    scored = scored.withColumn("values", F.when(F.col("valid") & model.flag(F.col("score")), pack(xs)))
    flagged = pick_rows(scored, "conn_id", ["ingested_at"], ["cluster", "score", "values"], latest=True)

    center_of = F.get(F.lit([list(c) for c in model.centroids]), F.col("cluster"))

    def part(value: Column, at: Column) -> Column:
        mean, center = F.get(F.lit(list(model.means)), at), F.get(F.col("center"), at)
        unit = F.get(F.lit([s or 1.0 for s in model.stddevs]), at)
        gap = (value - mean) / unit - center
        # The leading field sorts the largest distance first, then the lower position.
        return F.struct(
            (-gap * gap).alias("order"), at.alias("feature_pos"), value.alias("value"), (mean + center * unit).alias("expected")
        )

    parts = flagged.where("values is not null").withColumn("center", center_of)
    parts = parts.select("conn_id", "score", F.array_sort(F.transform("values", part)).alias("parts"))
    return parts.select("conn_id", "score", F.posexplode(F.slice("parts", 1, reasons)).alias("rank", "part")).select(
        "conn_id",
        (F.col("rank") + 1).cast("int").alias("rank"),
        F.col("part.feature_pos").cast("int").alias("feature_pos"),
        F.get(F.lit(list(names)), F.col("part.feature_pos")).alias("name"),
        "part.value",
        "part.expected",
        (-F.col("part.order") / F.col("score")).alias("share"),
    )


def switched_flags(connections: DataFrame, models: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Current rows that exactly one of the two latest versions of a model flags.

    Versions without scaling statistics are left out. All versions score a row in one pass over the
    archive, and only the differences are shuffled.
    """
    newest_first = Window.partitionBy("model_name").orderBy(F.desc("trained_at"), F.desc("model_id"))
    usable = models.where("means is not null and stddevs is not null").withColumn("age", F.row_number().over(newest_first))
    latest = {(r["model_name"], r["age"]): OutlierModel.from_row(r) for r in usable.where("age <= 2").collect()}

    scored = _prepared(connections, names, "label")
    xs = column_features(names)
    valid = columns_valid(xs)
    changes = []
    for name in sorted(name for name, age in latest if age == 2):
        flags = []
        for age, score in ((2, f"old_{len(changes)}"), (1, f"new_{len(changes)}")):
            model = latest[name, age]
            scored = model.score_frame(scored, xs, valid, scored.columns).withColumnRenamed("score", score)
            scored = scored.drop("valid", "cluster")
            flags.append(model.flag(F.col(score)))
        change = F.struct(
            F.lit(name).alias("model_name"),
            F.col(f"old_{len(changes)}").alias("old_score"),
            F.col(f"new_{len(changes)}").alias("new_score"),
            flags[1].alias("flagged_now"),
        )
        changes.append(F.when(flags[0] != flags[1], change))
    empty = F.lit(None).cast("array<struct<model_name:string,old_score:double,new_score:double,flagged_now:boolean>>")
    scored = scored.withColumn("changes", F.array_compact(F.array(*changes)) if changes else empty)
    current = pick_rows(scored, "conn_id", ["ingested_at"], ["label", "changes"], latest=True)
    found = current.select("conn_id", "label", F.explode("changes").alias("change"))
    return found.select(
        "change.model_name", "conn_id", "label", "change.old_score", "change.new_score", "change.flagged_now"
    )


def valid_current(connections: DataFrame, names: Sequence[str], normal_label: str, extra: str) -> DataFrame:
    """A stored table of the valid current rows with ``label``, ``normal``, ``extra`` and the features."""
    xs = column_features(names)
    valid = columns_valid(xs)
    payload = {"values": F.when(valid, pack(xs)), "label": F.col("label"), extra: F.col(extra)}
    current = current_connections(connections, payload).where("values is not null")
    features = [F.get("values", F.lit(j)).alias(n) for j, n in enumerate(names)]
    normal = is_normal(F.col("label"), normal_label).alias("normal")
    with small_splits(connections.sparkSession):
        return materialize(current.select("conn_id", "label", normal, extra, *features), "valid-current")


def sensor_outliers(
    connections: DataFrame,
    out_folder: str,
    names: Sequence[str] = FEATURE_NAMES,
    normal_label: str = NORMAL_LABEL,
    percent: int = 1,
) -> DataFrame:
    """Fit one model per sensor on its own normal rows, and return the rows beyond their sensor's threshold.

    A threshold is the baseline score at rank ``percent`` of the sensor's baseline, rounded up. Scores
    are ranked in one distributed sort, so a sensor with a large share of all rows is spread over many
    tasks. Stores ``models`` (one row per sensor) and ``sensors_without_baseline`` under ``out_folder``.
    """
    current = valid_current(connections, names, normal_label, "sensor_id")
    statistics = materialize(
        current.where("normal")
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*[profile.mean_of(F.col(n)) for n in names]).alias("means"),
            F.array(*[profile.deviation_of(F.col(n)) for n in names]).alias("stddevs"),
        ),
        "sensor-statistics",
    )
    units = statistics.select("sensor_id", "means", F.transform("stddevs", lambda s: F.when(s == 0, 1.0).otherwise(s)).alias("units"))
    gaps = [(F.col(n) - F.get("means", F.lit(j))) / F.get("units", F.lit(j)) for j, n in enumerate(names)]
    score = reduce(lambda a, b: a + b, [gap * gap for gap in gaps])
    scored = materialize(
        current.join(units, "sensor_id").select("conn_id", "sensor_id", "label", "normal", score.alias("score")),
        "sensor-scores",
    )

    ranked = number_rows(
        scored.where("normal").select("sensor_id", "score", "conn_id"),
        [F.asc("sensor_id"), F.desc("score"), F.asc("conn_id")],
        "place",
        "long",
    )
    wanted = ranked.groupBy("sensor_id").agg(
        (F.min("place") + F.ceil(F.count("*") * percent / 100) - 1).alias("place"),
        F.ceil(F.count("*") * percent / 100).cast("int").alias("top_n"),
    )
    thresholds = ranked.join(wanted, ["sensor_id", "place"]).select("sensor_id", "top_n", F.col("score").alias("threshold"))
    models = f"{out_folder}/models"
    statistics.join(thresholds, "sensor_id").write.parquet(models)
    without = connections.select("sensor_id").distinct().join(statistics, "sensor_id", "left_anti")
    without.write.parquet(f"{out_folder}/sensors_without_baseline")

    stored = connections.sparkSession.read.parquet(models).select("sensor_id", "threshold")
    return scored.join(stored, "sensor_id").where("score > threshold").select(
        "conn_id", "sensor_id", "label", "score", "threshold"
    )


def rolling_backtest(
    connections: DataFrame,
    names: Sequence[str] = FEATURE_NAMES,
    top_n: int = DEFAULT_TOP_N,
    normal_label: str = NORMAL_LABEL,
) -> DataFrame:
    """Per UTC week, detection by a model trained on all normal rows captured before that week.

    Weeks start on Monday; one without earlier normal rows is left out. The statistics of a week's training
    rows are put together from those of single weeks, and a few weeks' models score the rows in the same
    passes, so the rows are read three times for every ``_WEEKS_TOGETHER`` weeks.
    """
    day = F.floor(F.unix_seconds("captured_at") / 86400)
    monday = F.date_add(F.lit("1970-01-01").cast("date"), (day - F.pmod(day + 3, F.lit(7))).cast("int"))
    current = valid_current(connections, names, normal_label, "captured_at").withColumn("week", monday)
    counts = current.groupBy("week").agg(F.count("*").alias("n"), F.count_if(~F.col("normal")).alias("n_attack"))
    sizes = {r["week"]: (r["n"], r["n_attack"]) for r in counts.collect()}
    of_week = profile.moments(current.where("normal"), [F.col(n) for n in names], by="week")
    before, fits = profile.Moments(0, (), ()), []
    for week in sorted(sizes):
        if before.n_rows:
            fits.append((week, before))
        if week in of_week:
            before = profile.combined(before, of_week[week])

    results = []
    for start in range(0, len(fits), _WEEKS_TOGETHER):
        some = fits[start : start + _WEEKS_TOGETHER]
        columns = [f"score_{i}" for i in range(len(some))]
        zcols = [f"_z{j}" for j in range(len(names))]
        scored = current.select("week", "normal", *names)
        for (_, stats), column in zip(some, columns):
            zs = standardized_columns(names, stats.means, stats.stddevs)
            placed = scored.select("*", *[z.alias(c) for z, c in zip(zs, zcols)])
            scored = with_nearest(placed, zcols, [[0.0] * len(names)], scored.columns, score=column).drop("cluster")

        train = [F.when(F.col("normal") & (F.col("week") < F.lit(week)), F.col(c)).alias(c) for (week, _), c in zip(some, columns)]
        limits = [found.threshold for found in threshold.nth_largest(scored.select(*train), columns, top_n)]
        hits = [(F.col("week") == F.lit(week)) & (F.col(c) > F.lit(limit)) for (week, _), c, limit in zip(some, columns, limits)]
        flags = scored.agg(*[F.count_if(hit & kind) for hit in hits for kind in (F.lit(True), ~F.col("normal"))]).first()
        for i, ((week, stats), limit) in enumerate(zip(some, limits)):
            results.append((week, stats.n_rows, limit, *sizes[week], flags[2 * i], flags[2 * i + 1]))
    return small_frame(connections.sparkSession, results, _BACKTEST_COLUMNS)
