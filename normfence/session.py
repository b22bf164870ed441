"""Session helpers: where jobs keep intermediate tables, and how they cut lineage.

Intermediate tables, stream checkpoints and sinks created by a job live under the
folder the cluster names in ``spark.checkpoint.dir``, which must be a shared file
system on a cluster. Only a local session that has none gets a fresh local folder,
registered as the checkpoint folder; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors and the driver share")
        configured = tempfile.mkdtemp(prefix="normfence-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


# Largest generated method the JVM's JIT will compile (HotSpot's HugeMethodLimit).
JIT_METHOD_LIMIT = 8000
_SPARK_DEFAULT_METHOD_LIMIT = "65535"


def tune_codegen(spark: SparkSession) -> None:
    """Let Spark fall back from whole-stage code generation for methods too big to JIT-compile.

    Scoring unrolls one arithmetic term per feature and centroid. When a stage's
    generated method grows past HotSpot's 8000-byte limit it is never compiled and
    runs in the bytecode interpreter; with ``spark.sql.codegen.hugeMethodLimit``
    at 8000 Spark instead generates smaller per-operator code that is compiled.
    A value the user set explicitly is left alone.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, _SPARK_DEFAULT_METHOD_LIMIT) == _SPARK_DEFAULT_METHOD_LIMIT:
        spark.conf.set(key, str(JIT_METHOD_LIMIT))


_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARK_DEFAULT_BATCH_BYTES = "67108864b"


def tune_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of at most 16 MB unless the user chose a size.

    A batch is held by the JVM, by Arrow and as Python objects at once, so long texts would otherwise take
    several times 64 MB for every running task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, _SPARK_DEFAULT_BATCH_BYTES) == _SPARK_DEFAULT_BATCH_BYTES:
        spark.conf.set(_ARROW_BATCH_BYTES, "16m")


_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_SPARK_DEFAULT_SPLIT_BYTES = "134217728b"
_TUNED_SPLIT_BYTES = "32m"


def tune_splits(spark: SparkSession) -> None:
    """Read files in pieces of at most 32 MB unless the user chose a size.

    Connection records shrink to a twentieth in Parquet. Picking one row per key sorts all rows of a
    piece in memory, so one of 128 MB would take several gigabytes in every running task.
    """
    if spark.conf.get(_SPLIT_BYTES, _SPARK_DEFAULT_SPLIT_BYTES) == _SPARK_DEFAULT_SPLIT_BYTES:
        spark.conf.set(_SPLIT_BYTES, _TUNED_SPLIT_BYTES)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Read files in pieces of at most 8 MB for as long as this lasts, unless the user chose a size.

    For steps that pick one whole record per key: they sort all columns of a piece in memory. Tables read
    later, which may be read many times, keep their larger pieces.
    """
    size = spark.conf.get(_SPLIT_BYTES, _SPARK_DEFAULT_SPLIT_BYTES)
    if size not in (_SPARK_DEFAULT_SPLIT_BYTES, _TUNED_SPLIT_BYTES):
        yield
        return
    spark.conf.set(_SPLIT_BYTES, "8m")
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_BYTES, size)


_COMBINED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SPARK_DEFAULT_COMBINED_BYTES = "67108864b"


def tune_shuffles(spark: SparkSession) -> None:
    """Combine small shuffle partitions up to 16 MB only, unless the user chose a size.

    Shuffled connection records are compressed as well, and sorting them can take 25 times their shuffled size.
    """
    if spark.conf.get(_COMBINED_BYTES, _SPARK_DEFAULT_COMBINED_BYTES) == _SPARK_DEFAULT_COMBINED_BYTES:
        spark.conf.set(_COMBINED_BYTES, "16m")


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query when it ends, for as long as this lasts.

    Otherwise they stay on disk until the driver's garbage collector finds them unused. For jobs that store
    the result of every step, and so never read a shuffle again.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


# Where each table that ``materialize`` returned and nothing has discarded yet lies.
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, purpose: str = "stage", rows_together: int | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and read it back.

    Used where a job makes several passes over an expensive intermediate result
    (for example a de-duplicating shuffle): later passes read the written table,
    with column pruning, instead of repeating the shuffle, and do not depend on a
    lost executor's cached blocks. Unlike ``DataFrame.checkpoint``, the input is
    computed once.

    Reading takes thousands of rows into memory at once, but never more than a row
    group holds. ``rows_together`` limits that for tables whose rows are megabytes long.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    writer = df.write if rows_together is None else df.write.option("parquet.block.row.count.limit", rows_together)
    writer.parquet(path)
    table = spark.read.parquet(path)
    _stored[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned in this run.

    Only for tables that nothing reads any more: all that was derived from them must be written.
    """
    for table in tables:
        spark, path = table.sparkSession, _stored.pop(table)
        location = spark._jvm.org.apache.hadoop.fs.Path(path)
        location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(location, True)


def small_frame(spark: SparkSession, rows: Sequence[Sequence], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """A DataFrame of a few driver-side rows, built from literals.

    ``columns`` are ``(name, SQL type)`` pairs. The rows become a literal array of
    structs exploded with ``inline``, so no Python worker is involved; this is for
    model-sized results only (a model row, k centroids, a handful of counts).
    """
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in columns])
    structs = [
        F.struct(*[(F.lit(v) if v is not None else F.lit(None)).cast(t).alias(n) for v, (n, t) in zip(row, columns)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
