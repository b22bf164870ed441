"""Connections in time: how many a sensor had open, what surrounds an alert, and which model was in force.

Counts at a moment are running totals over the starts and ends of connections, so no pairs of overlapping
connections are ever made. A busy sensor is split by the hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normfence.functions.vectors import INF, column_features, columns_valid
from normfence.layout import FEATURE_NAMES
from normfence.operators.current import current_connections
from normfence.operators.ordering import running_values
from normfence.plans.archive import scored_current
from normfence.plans.model import OutlierModel
from normfence.session import materialize

_HOUR = 3_600_000_000  # microseconds
_LONGEST = 1e11  # seconds; keeps the end of any connection within 64 bits
# Order of what happens at one moment: both ends of a connection count as open.
_START, _ASK, _END, _ALERT = 0, 1, 2, 3


def _open_until(at: Column, duration: Column) -> Column:
    """Last microsecond at which a connection is open; broken and negative durations count as 0."""
    usable = duration.isNotNull() & ~F.isnan(duration) & (duration > 0) & (duration < F.lit(INF))
    return at + F.when(usable, F.floor(F.least(duration, F.lit(_LONGEST)) * 1_000_000)).otherwise(0)


def _starts_and_ends(connections: DataFrame) -> DataFrame:
    """``sensor_id, at, kind, n``: how many current connections start or end at a moment."""
    current = current_connections(connections, ["sensor_id", "captured_at", "duration"])
    at = F.unix_micros("captured_at")
    events = F.array(
        F.struct(at.alias("at"), F.lit(_START).alias("kind")), F.struct(_open_until(at, F.col("duration")).alias("at"), F.lit(_END).alias("kind"))
    )
    counted = current.select("sensor_id", F.inline(events)).groupBy("sensor_id", "at", "kind").agg(F.count("*").alias("n"))
    return materialize(counted, "starts-and-ends")


def _running(events: DataFrame, **more: tuple[str, Column]) -> DataFrame:
    started = F.when(F.col("kind") == _START, F.col("n")).otherwise(0)
    ended = F.when(F.col("kind") == _END, F.col("n")).otherwise(0)
    values = {"started": ("sum", started), "opened": ("sum", started - ended), **more}
    return running_values(events, ["sensor_id"], F.floor(F.col("at") / _HOUR), [F.col("at"), F.col("kind")], values)


def peak_load(connections: DataFrame) -> DataFrame:
    """Per sensor: its connections, the most that were open at once, and the first moment they were.

    A connection is open from its capture until its duration later, both ends included.
    """
    starts = _running(_starts_and_ends(connections)).where(F.col("kind") == _START)
    peak = F.max(F.struct("opened", (-F.col("at")).alias("earlier")))
    return starts.groupBy("sensor_id").agg(F.sum("n").alias("n_connections"), peak.alias("peak")).select(
        "sensor_id", "n_connections", F.col("peak.opened").alias("peak_open"), F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at")
    )


def alert_context(connections: DataFrame, model: OutlierModel, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Each flagged current row with what its sensor was doing at that moment.

    ``n_open`` counts the connections open then, ``n_hour`` and ``n_day`` those captured within the last
    hour and day, all including the alert's own. ``burst`` compares the hour with the day's average.
    Alerts of the same moment do not precede each other.
    """
    scored = scored_current(connections, model, names, extra=("sensor_id", "captured_at"))
    alerts = materialize(
        scored.where(F.col("valid") & model.flag(F.col("score"))).select("conn_id", "sensor_id", "captured_at", "score"), "alerts"
    )
    at = F.unix_micros("captured_at")
    ask = lambda back, kind: F.struct((at - back * _HOUR).alias("at"), F.lit(kind).alias("kind"), F.lit(back).alias("back"))
    asked = alerts.select("conn_id", "sensor_id", F.inline(F.array(ask(0, _ASK), ask(1, _ASK), ask(24, _ASK), ask(0, _ALERT))))
    events = _starts_and_ends(connections).unionByName(asked, allowMissingColumns=True)
    known = _running(events, previous=("max", F.when(F.col("kind") == _ALERT, F.col("at")))).where(F.col("kind") == _ASK)
    seen = lambda column, back: F.max(F.when(F.col("back") == back, F.col(column)))
    counts = known.groupBy("conn_id").agg(
        seen("opened", 0).alias("n_open"),
        (seen("started", 0) - seen("started", 1)).alias("n_hour"),
        (seen("started", 0) - seen("started", 24)).alias("n_day"),
        F.timestamp_micros(seen("previous", 0)).alias("previous_alert_at"),
    )
    return alerts.join(counts, "conn_id").select(
        "conn_id", "sensor_id", "captured_at", "score", "n_open", "n_hour", "n_day",
        (24 * F.col("n_hour") / F.col("n_day")).alias("burst"), "previous_alert_at",
    )


def latest_before(rows: DataFrame, versions: DataFrame, keys: Sequence[str], row_time: str, version_time: str, version: str) -> DataFrame:
    """``rows`` with the ``version`` of the same ``keys`` that was the latest at ``row_time``.

    A version counts from its own time on. Of versions with the same time, the largest counts, and rows
    before the first version get null. Versions are carried forward in time order instead of being joined,
    and a key with many rows is split by the day.
    """
    micros = lambda c: F.unix_micros(F.col(c))
    started = versions.select(*keys, micros(version_time).alias("_at"), F.lit(0).alias("_kind"), F.col(version).alias("_version"))
    asked = rows.select("*", micros(row_time).alias("_at"), F.lit(1).alias("_kind"))
    both = materialize(asked.unionByName(started, allowMissingColumns=True), "versions-in-time")
    value = F.when(F.col("_kind") == 0, F.struct("_at", "_version"))
    found = running_values(both, keys, F.floor(F.col("_at") / (24 * _HOUR)), [F.col("_at"), F.col("_kind")], {"_latest": ("max", value)})
    return found.where("_kind = 1").select(*rows.columns, F.col("_latest._version").alias(version))


def score_in_force(connections: DataFrame, models: DataFrame, model_name: str, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Valid current rows, each scored by the version of a model that was in force when it was captured.

    Rows from before the first version have no ``model_id``, ``score`` and ``is_outlier``. Versions
    without scaling statistics never were in force.
    """
    usable = models.where((F.col("model_name") == model_name) & F.col("means").isNotNull() & F.col("stddevs").isNotNull())
    versions = [OutlierModel.from_row(r) for r in usable.collect()]
    xs = column_features(names)
    current = current_connections(connections, {"valid": columns_valid(xs), **{c: F.col(c) for c in ("captured_at", "label", *names)}})
    rows = current.where("valid").select("conn_id", "captured_at", "label", F.lit(model_name).alias("model_name"), *names)
    dated = materialize(latest_before(rows, usable, ["model_name"], "captured_at", "trained_at", "model_id"), "dated-rows")
    keep = ["conn_id", "captured_at", "label", "model_id"]
    unknown = dated.where("model_id is null").select(*keep, F.lit(None).cast("double").alias("score"), F.lit(None).cast("boolean").alias("is_outlier"))
    scored = [
        m.score_frame(dated.where(F.col("model_id") == m.model_id), xs, F.lit(True), keep).select(*keep, "score", m.flag(F.col("score")).alias("is_outlier"))
        for m in versions
    ]
    return reduce(DataFrame.unionByName, scored, unknown)
