"""Incidents on a stream: a flood of flagged observations raises one alert instead of thousands.

The state is the incidents found so far. A micro-batch adds the incidents of its own first deliveries,
and readers see all of them merged, so late observations extend or join incidents however late they
come. Merged parts of the sink hold merged incidents, which keeps the state as small as the result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from normfence.operators.incidents import INCIDENTS, merge_incidents, slot_incidents
from normfence.plans.archive import is_normal
from normfence.plans.model import OutlierModel
from normfence.streaming.delivery import first_new_deliveries, mark_new_keys, run
from normfence.streaming.observations import bad_vectors, scored_deliveries
from normfence.streaming.sinks import COMPACT_EVERY, SinkWriter, read_sink

GAP_SECONDS = 1800


def start_incidents(
    stream: DataFrame,
    model: OutlierModel,
    out: str,
    checkpoint: str,
    gap_seconds: int = GAP_SECONDS,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start joining flagged observations into incidents under ``out``.

    A flagged observation joins a sensor's incident if it was captured less than ``gap_seconds`` from
    one of its observations. Each ``obs_id`` counts once, at its first delivery. Vectors that cannot be
    scored go to ``out/quarantine``.
    """
    marked = mark_new_keys(scored_deliveries(stream, model, "sensor_id"), "obs_id")
    payload = ["sensor_id", "batch_seq", "captured_at", "label", "valid", "reason", "width", "score", "flagged"]
    sinks = SinkWriter(out, {"incidents": partial(merge_incidents, gap_seconds=gap_seconds)}, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = first_new_deliveries(batch, "obs_id", payload).persist()
        try:
            sinks.write(bad_vectors(first), "quarantine", batch_id)
            flagged = first.where(F.col("valid") & F.col("flagged"))
            found = slot_incidents(flagged, ~is_normal(F.col("label"), model.normal_label), gap_seconds)
            sinks.write(merge_incidents(found, gap_seconds), "incidents", batch_id)
        finally:
            first.unpersist()

    return run(marked, handle, checkpoint, available_now, processing_time)


def incidents(spark: SparkSession, out: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """All incidents so far: first and last capture, flagged observations, those not normal, largest score."""
    return merge_incidents(read_sink(spark, f"{out}/incidents", INCIDENTS), gap_seconds)
