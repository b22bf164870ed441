"""Hashed word shingles of texts, computed inside Spark tasks from UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(33)


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes, empty for null."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, in order, A-Z lower-cased."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Hashes of each run of ``width`` words; a shorter text, if not empty, is one shingle."""
    width = min(width, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    found = np.full(count, np.uint64(width))
    for k in range(width):
        found = (found + words[k : k + count]) * _STEP
        found ^= found >> _SHIFT
    return mixed(found)


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """The text's distinct shingles, sorted."""
    return np.unique(shingle_hashes(word_hashes(text), width))


def shingle_frequencies(docs: DataFrame, text_column: str = "text", width: int = 5, slots: int = 1 << 21) -> np.ndarray:
    """About how many texts hold each shingle: one counter for all shingles with the same last bits.

    The table has the same size whatever the data. It only serves to put shingles that very many
    texts share last in an order, so shared counters cost time at most, never results.
    """
    parts = 64

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.uint32)
        for batch in batches:
            for text in batch.column(0):
                counts[shingle_set(text.as_py(), width) & np.uint64(slots - 1)] += np.uint32(1)
        yield _parts(dict(enumerate(counts.reshape(parts, -1))))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                more = np.frombuffer(counts.as_py(), np.uint32)
                held = sums.get(part)
                sums[part] = more if held is None else np.maximum(held + more, held)
        yield _parts(sums)

    schema = "part int, counts binary"
    partial = docs.select(utf8(F.col(text_column)).alias("text")).mapInArrow(count, schema)
    rows = partial.repartition(parts // 4, "part").mapInArrow(add, schema).collect()
    table = np.zeros((parts, slots // parts), np.uint32)
    for row in rows:
        table[row["part"]] = np.frombuffer(row["counts"], np.uint32)
    return table.ravel()


def _parts(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(list(counts), pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())]
    return pa.record_batch(columns, names=["part", "counts"])


def rarest_first(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Positions of ``shingles`` from rare to frequent, in one order for all texts."""
    return np.lexsort((shingles, frequencies[shingles & np.uint64(len(frequencies) - 1)]))
