"""Streaming scoring of observations against a fixed stored model.

The model is loaded once, before the stream starts, and applied as literals in
the row projection. Each observation counts once, at its first delivery. Per
micro-batch the job writes, keyed by micro-batch id:

* ``flagged``: first deliveries scored strictly above the threshold, with the model version;
* ``quarantine``: first deliveries whose vector cannot be scored, with the reason;
* ``batch_counts``: per arrival batch, valid first deliveries and flagged ones
  (a batch whose rows were all re-deliveries still gets a row of zeros);
* ``hourly``: counts per UTC hour of capture time, added up when they are read or
  compacted. Late observations land in their capture hour whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from normfence.functions.vectors import array_features, array_valid
from normfence.operators.current import DELIVERY_ORDER, TIE, row_hash
from normfence.plans.model import OutlierModel
from normfence.plans.observations import OBSERVATION_CONTENT, vector_problem
from normfence.streaming.delivery import first_new_deliveries, mark_new_keys, run
from normfence.streaming.sinks import SinkWriter, read_sink

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("batch_seq", T.IntegerType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.StringType()),
    ]
)

FLAGGED = "obs_id BIGINT, batch_seq INT, label STRING, score DOUBLE"
ALERTS = f"{FLAGGED}, threshold DOUBLE, model_id BIGINT"
QUARANTINE = "obs_id BIGINT, batch_seq INT, reason STRING, width INT"
BATCH_COUNTS = "batch_seq INT, n_scored BIGINT, n_flagged BIGINT"
HOURLY = "window_start TIMESTAMP, n_scored BIGINT, n_flagged BIGINT"

_PAYLOAD = ["batch_seq", "captured_at", "label", "valid", "reason", "width", "score", "flagged"]


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def _hourly_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start").agg(
        F.sum("n_scored").cast("bigint").alias("n_scored"), F.sum("n_flagged").cast("bigint").alias("n_flagged")
    )


def bad_vectors(first: DataFrame) -> DataFrame:
    """First deliveries whose vector cannot be scored, with the reason."""
    width = F.when(F.col("reason") != "null_vector", F.col("width")).alias("width")
    return first.where(F.col("reason").isNotNull()).select("obs_id", "batch_seq", "reason", width)


def scored_deliveries(stream: DataFrame, model: OutlierModel, *extra: str) -> DataFrame:
    """Every delivered row with validity, reason, score and flag (no action; works on streams)."""
    keep = ["obs_id", *DELIVERY_ORDER, TIE, "captured_at", "label", *extra, "reason", "width"]
    prepared = stream.select(
        "obs_id", *DELIVERY_ORDER, row_hash(stream, OBSERVATION_CONTENT).alias(TIE), "captured_at", "label", *extra, "features",
        vector_problem(F.col("features"), model.width).alias("reason"),
        F.size("features").cast("int").alias("width"),
    )
    xs = array_features("features", model.width)
    scored = model.score_frame(prepared, xs, array_valid("features", model.width), keep)
    return scored.select(*keep, "valid", "score", F.coalesce(model.flag(F.col("score")), F.lit(False)).alias("flagged"))


def start_scoring(
    stream: DataFrame,
    model: OutlierModel,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the observation scoring query; sinks are written under ``out``."""
    marked = mark_new_keys(scored_deliveries(stream, model), "obs_id")
    sinks = SinkWriter(out, {"hourly": _hourly_totals})

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = first_new_deliveries(batch, "obs_id", _PAYLOAD).persist()
        try:
            sinks.write(
                first.where(F.col("valid") & F.col("flagged")).select(
                    "obs_id", "batch_seq", "label", "score",
                    F.lit(float(model.threshold)).alias("threshold"), F.lit(model.model_id).cast("bigint").alias("model_id"),
                ),
                "flagged", batch_id,
            )
            sinks.write(bad_vectors(first), "quarantine", batch_id)
            present = batch.where(~F.col("_is_new")).select("batch_seq").distinct()
            counts = first.groupBy("batch_seq").agg(
                F.count_if(F.col("valid")).cast("bigint").alias("n_scored"),
                F.count_if(F.col("valid") & F.col("flagged")).cast("bigint").alias("n_flagged"),
            )
            sinks.write(
                present.join(counts, "batch_seq", "left").select(
                    "batch_seq",
                    F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
                    F.coalesce("n_flagged", F.lit(0)).cast("bigint").alias("n_flagged"),
                ),
                "batch_counts", batch_id,
            )
            partial = first.where(F.col("valid")).groupBy(utc_hour(F.col("captured_at")).alias("window_start")).agg(
                F.count(F.lit(1)).cast("bigint").alias("n_scored"),
                F.count_if(F.col("flagged")).cast("bigint").alias("n_flagged"),
            )
            sinks.write(partial, "hourly", batch_id)
        finally:
            first.unpersist()

    return run(marked, handle, checkpoint, available_now, processing_time)


def flagged(spark: SparkSession, out: str) -> DataFrame:
    """Every flagged observation written so far."""
    return read_sink(spark, f"{out}/flagged", FLAGGED)


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every flagged observation with the threshold and id of the model version that flagged it."""
    return read_sink(spark, f"{out}/flagged", ALERTS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/quarantine", QUARANTINE)


def batch_counts(spark: SparkSession, out: str) -> DataFrame:
    """Scored and flagged first deliveries per arrival batch."""
    rows = read_sink(spark, f"{out}/batch_counts", BATCH_COUNTS)
    return rows.groupBy("batch_seq").agg(
        F.sum("n_scored").cast("bigint").alias("n_scored"), F.sum("n_flagged").cast("bigint").alias("n_flagged")
    )


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Scored and flagged observations per capture hour, so far."""
    return _hourly_totals(read_sink(spark, f"{out}/hourly", HOURLY))
