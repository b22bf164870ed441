"""Conflict-constrained best-fit packing of documents into fixed-length training sequences."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED_SCHEMA = "bin_id long, doc_id long, piece int, first_word long, n_words long, bin_offset long"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.translate(spaced, " \t\n\x0b\f\r", "")).cast("long")


def best_fit(lengths: Sequence[int], marks: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """``(bin, offset)`` of each item, longest first, in the fullest bin with room and no shared mark.

    ``marks`` are bit sets. The open bins are ordered by what is left in them; the search starts at
    the smallest sufficient remainder and goes on to the next one until a bin shares no bit.
    """
    open_bins: list[tuple[int, int]] = []  # (room left, bin)
    held: list[int] = []
    placed = [(0, 0)] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length, mark = lengths[item], marks[item]
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins) and held[open_bins[at][1]] & mark:
            at += 1
        if at < len(open_bins):
            room, chosen = open_bins.pop(at)
        else:
            room, chosen = capacity, len(held)
            held.append(0)
        placed[item] = (chosen, capacity - room)
        held[chosen] |= mark
        if room > length or length == 0:
            insort(open_bins, (room - length, chosen))
    return placed


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    shard_rows: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    cluster: Column | None = None,
) -> DataFrame:
    """Pack whole documents into sequences of ``capacity`` words.

    No sequence holds two documents of one source or of one duplicate cluster (``cluster``, by
    default the text itself, ignoring case and spacing). A document longer than a sequence fills
    sequences of its own, and its remainder is packed like any other piece. Only lengths and
    hashes are shuffled. Rows are dealt evenly into shards of about ``shard_rows`` whatever their
    source, and each shard is packed by itself, so memory and search time have a fixed bound.

    Returns a row per piece: the sequence, the document, the piece's first word and length, and
    its place in the sequence. Every word of every document is in exactly one piece. Null and empty
    texts give one piece of no words; a null source conflicts with no other; repeated rows are
    packed as rows of their own, in different sequences.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    if cluster is None:
        cluster = F.xxhash64(F.regexp_replace(F.lower(text), r"\s+", " "))
    narrow = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        word_count(text).alias("n_words"),
        F.xxhash64(source_column).alias("source"),
        F.col(source_column).isNull().alias("no_source"),
        F.coalesce(cluster.cast("long"), F.lit(0)).alias("cluster"),
    )
    shards = max(1, -(-docs.count() // shard_rows))

    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition, bins = TaskContext.get().partitionId(), 0
        for rows in _chunks(frames, 2 * shard_rows):
            bits: dict[tuple, int] = {}
            pieces, lengths, marks = [], [], []
            full = []
            for doc, words, source, no_source, group in rows.itertuples(index=False, name=None):
                whole = words // capacity if words > capacity else 0
                full.extend((doc, k, k * capacity, capacity) for k in range(whole))
                if whole and words == whole * capacity:
                    continue
                mark = 1 << bits.setdefault(("cluster", group), len(bits))
                if not no_source:
                    mark |= 1 << bits.setdefault(("source", source), len(bits))
                pieces.append((doc, whole, whole * capacity, words - whole * capacity))
                lengths.append(words - whole * capacity)
                marks.append(mark)
            placed = best_fit(lengths, marks, capacity)
            used = max((b for b, _ in placed), default=-1) + 1
            out = [(b, *piece, offset) for piece, (b, offset) in zip(pieces, placed)]
            out += [(used + k, *piece, 0) for k, piece in enumerate(full)]
            table = pd.DataFrame(out, columns=["bin_id", "doc_id", "piece", "first_word", "n_words", "bin_offset"])
            table["bin_id"] += (partition << 40) + bins
            table["doc_id"] = table["doc_id"].astype("Int64")
            bins += used + len(full)
            yield table

    return narrow.repartition(shards).mapInPandas(pack, PACKED_SCHEMA)


def _chunks(frames: Iterable[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The frames of one task joined up to about ``rows`` rows each."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        for start in range(0, len(frame), rows):
            held.append(frame.iloc[start : start + rows])
            if sum(map(len, held)) >= rows:
                yield pd.concat(held)
                held = []
    if held:
        yield pd.concat(held)
