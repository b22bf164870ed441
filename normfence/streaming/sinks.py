"""Tables that a stream writes one micro-batch at a time, and compacts as it goes.

A sink is a folder of parts named ``batches=<first>-<last>``. A micro-batch writes a part of its own and
replaces it when it is replayed, so no row is doubled. Every 50 micro-batches, the parts since the last
time are merged into one, every 2,500 those merged parts are merged again, and so on. The number of
parts therefore stays small however long the stream runs, and a row is rewritten only a few times.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPACT_EVERY = 50
_PART = re.compile(r"batches=(\d+)-(\d+)$")


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _spans(spark: SparkSession, sink: str) -> list[tuple[int, int]]:
    """Micro-batches of the finished parts that are not merged into a longer one, in order.

    Every micro-batch writes every sink, so a gap is an error and never counts as no rows.
    """
    files, folder = _file_system(spark, sink)
    if not files.exists(folder):
        return []
    found = []
    for status in files.listStatus(folder):
        part = _PART.search(status.getPath().getName())
        if part and files.exists(_file_system(spark, f"{status.getPath()}/_SUCCESS")[1]):
            found.append((int(part[1]), int(part[2])))
    kept: list[tuple[int, int]] = []
    for first, last in sorted(found, key=lambda s: (s[0], -s[1])):
        if not kept or last > kept[-1][1]:
            if first != (kept[-1][1] + 1 if kept else 0):
                raise ValueError(f"{sink} lacks the rows of micro-batches before {first}")
            kept.append((first, last))
    return kept


def _part(sink: str, span: tuple[int, int]) -> str:
    return f"{sink.rstrip('/')}/batches={span[0]}-{span[1]}"


def read_sink(spark: SparkSession, sink: str, schema: str | T.StructType) -> DataFrame:
    """All rows of a sink. One that no micro-batch has written yet reads as an empty table."""
    return _read(spark, sink, _spans(spark, sink), schema)


def _read(spark: SparkSession, sink: str, spans: list[tuple[int, int]], schema: str | T.StructType) -> DataFrame:
    if not spans:
        return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)
    return spark.read.schema(schema).parquet(*[_part(sink, s) for s in spans])


class SinkWriter:
    """Writes the sinks of one stream run under ``out``.

    ``merges`` maps a sink to a function that shrinks merged parts without changing what readers make
    of them, such as adding up counts. Merged parts stay until the next merge, for readers that have
    just listed them. Only parts written by this run are removed; those of earlier runs are no longer
    read and may be removed by hand.
    """

    def __init__(
        self, out: str, merges: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None, compact_every: int = COMPACT_EVERY
    ):
        if compact_every < 2:
            raise ValueError(f"compact_every must be at least 2, got {compact_every}")
        self.out, self.merges, self.every = out.rstrip("/"), dict(merges or {}), compact_every
        self._written: dict[str, set[tuple[int, int]]] = {}
        self._merged: dict[str, set[tuple[int, int]]] = {}

    def write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """Write one micro-batch's rows for one sink, replacing an earlier attempt."""
        sink = f"{self.out}/{name}"
        if batch_id and batch_id % self.every == 0:
            self._compact(rows, sink, name, batch_id)
        rows.write.mode("overwrite").parquet(_part(sink, (batch_id, batch_id)))
        self._written.setdefault(sink, set()).add((batch_id, batch_id))

    def _compact(self, rows: DataFrame, sink: str, name: str, batch_id: int) -> None:
        spark, size = rows.sparkSession, self.every
        while batch_id % (size * self.every) == 0:
            size *= self.every
        whole = (batch_id - size, batch_id - 1)
        spans = [s for s in _spans(spark, sink) if whole[0] <= s[0] and s[1] <= whole[1]]
        if spans != [whole]:
            parts = _read(spark, sink, spans, rows.schema)
            self.merges.get(name, lambda r: r)(parts).write.mode("overwrite").parquet(_part(sink, whole))
        written, merged = self._written.setdefault(sink, set()), self._merged.setdefault(sink, set())
        for span in merged:
            files, folder = _file_system(spark, _part(sink, span))
            files.delete(folder, True)
        self._merged[sink] = written & set(spans) - {whole}
        self._written[sink] = (written - self._merged[sink]) | ({whole} if spans != [whole] else set())
