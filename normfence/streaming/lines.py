"""Streaming jobs over delivered text lines: typed ingest, and scoring with a stored model.

Lines are parsed with the same projection as the batch ingest, and each
``line_id`` counts once, at its first delivery. Per micro-batch, keyed by
micro-batch id, the ingest job writes ``records`` and ``quarantine``; the
validation job writes ``flagged`` (lines scored strictly above the stored
threshold), ``batch_counts`` (flagged lines per arrival batch) and
``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from normfence.functions.vectors import array_features, array_valid
from normfence.operators.current import DELIVERY_ORDER, TIE, row_hash
from normfence.plans.lines import QUARANTINE_COLUMNS, RECORD_COLUMNS
from normfence.plans.model import OutlierModel
from normfence.sources.lines import PARSED_COLUMNS, parse_lines
from normfence.streaming.delivery import first_new_deliveries, mark_new_keys, run
from normfence.streaming.sinks import SinkWriter, read_sink

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("batch_seq", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

RECORDS = (
    "line_id BIGINT, sensor_id BIGINT, batch_seq INT, protocol_type STRING, service STRING, flag STRING, "
    "features ARRAY<DOUBLE>, label STRING"
)
QUARANTINE = "line_id BIGINT, batch_seq INT, reason STRING, n_fields INT"
FLAGGED = "line_id BIGINT, batch_seq INT, label STRING, score DOUBLE"
BATCH_COUNTS = "batch_seq INT, n_flagged BIGINT"


def parsed_deliveries(stream: DataFrame) -> DataFrame:
    """Every delivered line with its parsed parts (no action; works on streams)."""
    keep = ["line_id", "sensor_id", *DELIVERY_ORDER, TIE]
    prepared = stream.select("line_id", "sensor_id", *DELIVERY_ORDER, row_hash(stream, ["line"]).alias(TIE), "line")
    return parse_lines(prepared, keep)


def start_ingest(
    stream: DataFrame, out: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start the typed ingest: valid first deliveries to ``records``, invalid ones to ``quarantine``."""
    marked = mark_new_keys(parsed_deliveries(stream), "line_id")
    payload = ["sensor_id", "batch_seq", *PARSED_COLUMNS]

    sinks = SinkWriter(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = first_new_deliveries(batch, "line_id", payload).persist()
        try:
            sinks.write(first.where(F.col("reason").isNull()).select(*RECORD_COLUMNS), "records", batch_id)
            sinks.write(first.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), "quarantine", batch_id)
        finally:
            first.unpersist()

    return run(marked, handle, checkpoint, available_now, processing_time)


def start_validation(
    stream: DataFrame,
    model: OutlierModel,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start scoring arriving lines against ``model`` (loaded once, before the stream starts)."""
    parsed = parsed_deliveries(stream)
    keep = ["line_id", "sensor_id", *DELIVERY_ORDER, TIE, *PARSED_COLUMNS]
    xs = array_features("features", model.width)
    scored = model.score_frame(parsed, xs, array_valid("features", model.width), keep).select(
        *keep, "score", F.coalesce(model.flag(F.col("score")), F.lit(False)).alias("flagged")
    )
    marked = mark_new_keys(scored, "line_id")
    payload = ["batch_seq", "n_fields", "reason", "label", "score", "flagged"]

    sinks = SinkWriter(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = first_new_deliveries(batch, "line_id", payload).persist()
        try:
            hits = first.where(F.col("reason").isNull() & F.col("flagged"))
            sinks.write(hits.select("line_id", "batch_seq", "label", "score"), "flagged", batch_id)
            sinks.write(first.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), "quarantine", batch_id)
            present = batch.where(~F.col("_is_new")).select("batch_seq").distinct()
            counts = hits.groupBy("batch_seq").agg(F.count(F.lit(1)).cast("bigint").alias("n_flagged"))
            sinks.write(
                present.join(counts, "batch_seq", "left").select(
                    "batch_seq", F.coalesce("n_flagged", F.lit(0)).cast("bigint").alias("n_flagged")
                ),
                "batch_counts", batch_id,
            )
        finally:
            first.unpersist()

    return run(marked, handle, checkpoint, available_now, processing_time)


def records(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/records", RECORDS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/quarantine", QUARANTINE)


def flagged(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/flagged", FLAGGED)


def batch_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = read_sink(spark, f"{out}/batch_counts", BATCH_COUNTS)
    return rows.groupBy("batch_seq").agg(F.sum("n_flagged").cast("bigint").alias("n_flagged"))
