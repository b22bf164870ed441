"""Exactly-once handling of at-least-once deliveries on a stream.

A key (``obs_id``, ``line_id``) may arrive several times, in the same or a later
arrival batch, and counts once, from its first delivery (smallest ``batch_seq``,
then ``arrived_at``). Two branches of one streaming query do this:

* a stateful ``dropDuplicates`` on the key alone, which emits each key once, in
  the micro-batch where it is first seen; its state is the set of keys seen so
  far and lives in the query checkpoint;
* the delivered rows themselves, with their per-row work (parsing, scoring)
  already done.

Inside ``foreachBatch`` the first delivery of every new key is picked from the
rows with the same deterministic rule as the batch jobs. A micro-batch may hold
several arrival batches and the result is the same as processing them one by
one. A replayed micro-batch replaces its own output in every sink (see ``sinks``)
and never doubles it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from normfence.operators.current import DELIVERY_ORDER, pick_rows
from normfence.session import tune_codegen

IS_NEW = "_is_new"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep stream state in RocksDB unless the user chose a provider.

    The keys seen so far grow with the stream and would otherwise fill the executors' memory.
    """
    if spark.conf.get(_STATE_STORE, _IN_MEMORY).endswith(_IN_MEMORY.rsplit(".", 1)[1]):
        spark.conf.set(_STATE_STORE, _ON_DISK)


def arrival_files(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """A file stream of Parquet arrival batches under ``path``, oldest first."""
    tune_codegen(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(path)
    )


def mark_new_keys(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` plus, for each key first seen in a micro-batch, one marker row with ``_is_new``."""
    new_keys = rows.select(key).dropDuplicates([key]).select(F.lit(True).alias(IS_NEW), key)
    return rows.select(F.lit(False).alias(IS_NEW), *rows.columns).unionByName(new_keys, allowMissingColumns=True)


def first_new_deliveries(batch: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """From a marked micro-batch: the first delivery of every key that is new in it."""
    rows = batch.where(~F.col(IS_NEW))
    new_keys = batch.where(F.col(IS_NEW)).select(key)
    first = pick_rows(rows, key, list(DELIVERY_ORDER), list(payload), latest=False)
    return first.join(new_keys, key, "left_semi")


def run(
    marked: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query over a marked stream.

    ``available_now`` processes everything present and stops; otherwise the query
    triggers every ``processing_time`` until stopped. The micro-batch is
    persisted while ``handle_batch`` writes its sinks, so the stateful branch runs
    once per batch.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handle_batch(batch, batch_id)
        finally:
            batch.unpersist()

    keep_state_on_disk(marked.sparkSession)
    writer = marked.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
