"""Joining events that lie close in time into incidents.

Events within one slot as long as the gap always belong together, so each task first reduces a flood
to one row per slot. Incidents of parts of the events can be merged later and give the same result as
all events at once, which is what lets a stream keep only incidents as its state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INCIDENTS = "sensor_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, n_flagged BIGINT, n_true BIGINT, max_score DOUBLE"


def _slot(at: Column, gap_seconds: int) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(gap_seconds * 1_000_000))


def _joined(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("sensor_id", *keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_flagged").alias("n_flagged"),
        F.sum("n_true").alias("n_true"),
        F.max("score").alias("max_score"),
    )


def slot_incidents(events: DataFrame, is_true: Column, gap_seconds: int) -> DataFrame:
    """Events (``sensor_id``, ``captured_at``, ``score``) as incidents of one slot each, not yet merged."""
    single = events.select(
        "sensor_id",
        F.col("captured_at").alias("started_at"),
        F.col("captured_at").alias("ended_at"),
        F.lit(1).cast("bigint").alias("n_flagged"),
        is_true.cast("bigint").alias("n_true"),
        "score",
    )
    return _joined(single.withColumn("slot", _slot(F.col("started_at"), gap_seconds)), "slot").drop("slot")


def merge_incidents(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Incidents of which no two of a sensor overlap or are less than ``gap_seconds`` apart."""
    by_start = Window.partitionBy("sensor_id").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("started_at") - F.unix_micros("before") >= gap_seconds * 1_000_000
    numbered = parts.withColumn("before", before).withColumn(
        "incident", F.sum(F.when(F.col("before").isNull() | apart, 1).otherwise(0)).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    )
    return _joined(numbered.withColumnRenamed("max_score", "score"), "incident").drop("incident")
