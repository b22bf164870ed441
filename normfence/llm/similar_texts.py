"""Exact similarity join of texts under the Jaccard distance of their word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normfence.llm.components import connected_components
from normfence.llm.shingles import rarest_first, shingle_frequencies, shingle_set, utf8
from normfence.llm.text import mark_members, membership_filter
from normfence.session import discard, materialize

# About how many members of a region larger than one block are put into each of its blocks.
_SHARED_PIVOTS = 8
# Sketches are this much smaller than sets, so a task can compare those of so much larger regions.
_SKETCH_RATIO = 16


def _set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1


def sketch(shingles: np.ndarray) -> bytes:
    """Two to four bits per shingle: the bit at a shingle's last bits is set.

    The union of both halves is the sketch of half the length.
    """
    bits = np.zeros(max(64, 1 << (2 * len(shingles)).bit_length()), bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def may_link(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets may have a similar one among the others, judged by their sketches.

    A bit that only one of two sketches has set stands for at least one shingle that the other set
    lacks. This bounds the similarity from above, so no similar pair is ever missed.
    """
    found = np.zeros(len(sketches), bool)
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths):
        # Sets with much longer sketches are too large to be similar.
        rows, bits = [], []
        for longer in np.unique(lengths[(lengths >= length) & (percent * lengths < 200 * length)]):
            rows.append(np.flatnonzero(lengths == longer))
            parts = np.frombuffer(b"".join(sketches[k] for k in rows[-1]), np.uint64)
            bits.append(np.bitwise_or.reduce(parts.reshape(len(rows[-1]), longer // length, length // 8), axis=1))
        own, rows, bits = rows[0], np.concatenate(rows), np.concatenate(bits)
        for at, one in enumerate(own):
            # A set that may link is only compared with those not known to.
            others = np.flatnonzero(~found[rows]) if found[one] else np.arange(len(rows))
            others = others[others != at]
            lacking = np.bitwise_count(bits[at] & ~bits[others]).sum(1, dtype=np.int64)
            more = np.bitwise_count(bits[others] & ~bits[at]).sum(1, dtype=np.int64)
            other_sizes = sizes[rows[others]]
            common = np.minimum(sizes[one] - lacking, other_sizes - more)
            near = 100 * common >= percent * (sizes[one] + other_sizes - common)
            if near.any():
                found[one] = found[rows[others[near]]] = True
    return found


def _text_sets(docs: DataFrame, id_column: str, text_column: str, width: int, percent: int) -> DataFrame:
    """``id, text_hash, member, n_shingles, rare, sketch`` per row; rows with equal sets have equal ``member``.

    ``rare`` holds the rarest shingles of the set, one of which any similar set must share. It and the
    sketch are null where the same task has already given them for an equal set.
    """
    frequencies = shingle_frequencies(docs, text_column, width)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch.column("text")]
            members = [_set_key(s) if len(s) else None for s in sets]
            rare, sketches = [], []
            for member, shingles in zip(members, sets):
                if member in seen:
                    rare.append(None)
                    sketches.append(None)
                    continue
                seen.add(member)
                sketches.append(sketch(shingles))
                common = -(-percent * len(shingles) // 100)
                rare.append(shingles[rarest_first(shingles, frequencies)[: len(shingles) - common + 1]].view(np.int64))
            columns = [
                batch.column("id"),
                batch.column("text_hash"),
                pa.array(members, pa.int64()),
                pa.array(map(len, sets), pa.int64()),
                pa.array(rare, pa.list_(pa.int64())),
                pa.array(sketches, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["id", "text_hash", "member", "n_shingles", "rare", "sketch"])

    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
        utf8(F.col(text_column)).alias("text"),
    )
    schema = "id long, text_hash long, member long, n_shingles long, rare array<long>, sketch binary"
    return materialize(rows.mapInArrow(describe, schema), "text-sets")


def _regions(texts: DataFrame) -> DataFrame:
    """``pivot, member, n_shingles``: each pivot with all members that share a rare shingle through it.

    The pivot of a shingle is the smallest member that has it, so members that share a rare shingle
    share a region, and a shingle in very many texts costs one row per text.
    """
    postings = texts.where("rare is not null").select(F.explode("rare").alias("shingle"), "member", "n_shingles")
    pivots = postings.groupBy("shingle").agg(F.min("member").alias("pivot"), F.max("member").alias("last"))
    shared = postings.join(pivots.where("pivot <> last").select("shingle", "pivot"), "shingle")
    return materialize(shared.select("pivot", "member", "n_shingles").distinct(), "regions")


def _likely(regions: DataFrame, texts: DataFrame, percent: int, most_shingles: int) -> DataFrame:
    """``regions`` without the members that, by their sketches, link with no other member there.

    Regions of more than ``most_shingles`` shingles stay as they are.
    """

    def choose(rows: pa.Table) -> pa.Table:
        keep = may_link(rows.column("sketch").to_pylist(), rows.column("n_shingles").to_numpy(), percent)
        return rows.select(["pivot", "member", "n_shingles"]).filter(pa.array(keep))

    sketches = texts.where("sketch is not null").select("member", "sketch").dropDuplicates(["member"])
    sized = regions.join(regions.groupBy("pivot").agg(F.sum("n_shingles").alias("size")), "pivot")
    compared = (
        sized.where(F.col("size") <= most_shingles)
        .join(sketches, "member")
        .select("pivot", "member", "n_shingles", "sketch")
        .groupBy("pivot")
        .applyInArrow(choose, "pivot long, member long, n_shingles long")
    )
    return materialize(compared.unionByName(sized.where(F.col("size") > most_shingles).drop("size")), "likely-regions")


def _shingles_of(docs: DataFrame, texts: DataFrame, members: DataFrame, text_column: str, width: int) -> DataFrame:
    """``member, shingles`` for the wanted members, each read again from one of its texts."""
    chosen = texts.join(members, "member", "left_semi").groupBy("member").agg(F.min("text_hash").alias("text_hash"))
    hashed = docs.select(F.xxhash64(text_column).alias("text_hash"), utf8(F.col(text_column)).alias("text"))
    wanted = membership_filter(chosen, F.col("text_hash"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = {}
            for key, text in zip(batch.column("text_hash").to_pylist(), batch.column("text")):
                if key not in seen:
                    seen.add(key)
                    shingles = shingle_set(text.as_py(), width)
                    found[_set_key(shingles)] = shingles.view(np.int64)
            lists = pa.array(list(found.values()), pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(list(found), pa.int64()), lists], names=["member", "shingles"])

    passed = mark_members(hashed, wanted, F.col("text_hash"), "wanted").where("wanted").select("text_hash", "text")
    sets = passed.mapInArrow(read, "member long, shingles array<long>")
    return materialize(sets.groupBy("member").agg(F.first("shingles").alias("shingles")), "shingle-sets")


def _join_region(percent: int):
    """A function that finds links enough to connect all linked members of one group of rows.

    Members with the same ``component`` are known to be connected.
    """
    reach = 1 - percent / 100 + 1e-9

    def join(rows: pa.Table) -> pa.Table:
        members = rows.column("member").to_numpy()
        _, first = np.unique(members, return_index=True)
        rows, members = rows.take(pa.array(first)), members[first]
        lists = rows.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        _, shingles = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        marked = np.zeros(len(shingles) + 1, bool)
        group = np.unique(rows.column("component").to_numpy(), return_inverse=True)[1]
        links = []

        def compare(one: int, low: int, high: int) -> np.ndarray:
            """Distances of ``one`` to the members from ``low`` to ``high``; links those that are near."""
            own = shingles[starts[one] : starts[one + 1]]
            marked[own] = True
            hits = marked[shingles[starts[low] : starts[high]]]
            marked[own] = False
            common = np.add.reduceat(hits, starts[low:high] - starts[low], dtype=np.int64)
            union = sizes[one] + sizes[low:high] - common
            for other in np.flatnonzero((100 * common >= percent * union) & (group[low:high] != group[one])) + low:
                if group[other] != group[one]:
                    links.append((members[other], members[one]))
                    group[group == group[other]] = group[one]
            return 1 - common / union

        starts = np.concatenate([[0], np.cumsum(sizes)])
        distance = compare(0, 0, len(members))
        # Ordered by their distance to the pivot, members that may link lie within one window.
        order = np.argsort(distance, kind="stable")
        distance, members, group = distance[order], members[order], group[order]
        shingles = np.concatenate([shingles[starts[k] : starts[k + 1]] for k in order])
        sizes = sizes[order]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        lows, highs = np.searchsorted(distance, distance - reach), np.searchsorted(distance, distance + reach, "right")
        # Every pair outside the largest group has a member that is compared here.
        for one in np.flatnonzero(group != np.bincount(group).argmax()):
            low, high = lows[one], highs[one]
            if (group[low:high] != group[one]).any():
                compare(one, low, high)
        columns = [pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)]
        return pa.table(columns, names=["a", "b"])

    return join


def _links(rows: DataFrame, sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """``a, b``: links that connect all linked members of each group of ``rows`` with equal ``keys``."""
    whole = rows.select(*keys, "member", "component").join(sets, "member")
    return materialize(whole.groupBy(*keys).applyInArrow(_join_region(percent), "a long, b long"), "text-links")


def _open_blocks(blocks: DataFrame, links: DataFrame, block_shingles: int) -> DataFrame:
    """The pairs of blocks that may still hold links, for regions of several blocks.

    Most members of such a region are connected by now. Each of the others meets every member of
    the region: they are dealt into chunks, and every chunk is put together with every block.
    """
    known = connected_components(links).withColumnRenamed("node", "member")
    members = materialize(
        blocks.select("pivot", "member", "n_shingles", "blocks", "block")
        .join(known, "member", "left")
        .withColumn("component", F.coalesce("component", "member")),
        "open-regions",
    )
    largest = members.groupBy("pivot", "component").count().groupBy("pivot").agg(F.max_by("component", "count").alias("largest"))
    apart = members.join(largest, "pivot").where("component <> largest").drop("largest")
    chunks = apart.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("chunks"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    chunk = F.pmod(F.xxhash64("member", F.lit(1)), F.col("chunks")).cast("int")
    left = apart.join(chunks, "pivot").withColumn("chunk", chunk).drop("block").withColumn("block", every("blocks"))
    right = members.join(chunks, "pivot").withColumn("chunk", every("chunks"))
    columns = ["pivot", "chunk", "block", "member", "component"]
    return left.select(columns).unionByName(right.select(columns))


def similar_texts(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    block_shingles: int = 250_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Join texts whose shingle sets have a Jaccard similarity of ``percent`` or more, exactly.

    Similar sets must share one of their rarest few shingles. The smallest text with such a shingle
    is a pivot, and all texts that have it belong to the pivot's region; a text on the boundary of
    several regions is in each of them, so every link lies inside some region. There, texts are
    ordered by their distance to the pivot. By the triangle inequality two texts can only link if
    these distances differ by at most the link distance, so each text is compared within that window,
    and only with texts that it is not connected to yet. Whole sets are read and sent only for texts
    whose small sketches leave a link within the region possible.

    A region of more than about ``block_shingles`` shingles is split into blocks that share a few
    pivots. What these leave unconnected is then joined with every block of the region.

    Returns per input row: ``id``, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links. Texts without words (null, empty, white space) link with nothing and have their own id;
    rows without an id take part but never name a component. Repeated rows share a component.
    ``text_hash``, Spark's ``xxhash64`` of the text, tells rows with the same id apart.
    """
    texts = _text_sets(docs, id_column, text_column, width, percent)
    found = _regions(texts)
    regions = _likely(found, texts, percent, _SKETCH_RATIO * block_shingles)
    discard(found)
    sets = _shingles_of(docs, texts.select("member", "text_hash"), regions.select("member").distinct(), text_column, width)

    large = (
        regions.groupBy("pivot")
        .agg(F.count("*").alias("members"), F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
        .where("blocks > 1")
    )
    spread = F.xxhash64("member")
    blocks = (
        regions.join(large, "pivot", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(spread, F.col("blocks")).cast("int"))
        .withColumn("component", F.col("member"))
    )
    # Taken by hash, from other bits than the block.
    every_nth = F.greatest(F.lit(1), F.floor(F.col("members") / _SHARED_PIVOTS))
    is_shared = (F.col("member") == F.col("pivot")) | (F.pmod(F.xxhash64("member", F.lit(2)), every_nth) == 0)
    shared = blocks.where((F.col("blocks") > 1) & is_shared)
    shared = shared.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = _links(blocks.unionByName(shared), sets, ["pivot", "block"], percent)
    if not large.isEmpty():
        still_open = _open_blocks(blocks.where("blocks > 1"), links, block_shingles)
        links = links.unionByName(_links(still_open, sets, ["pivot", "chunk", "block"], percent))
    discard(sets)

    joined = materialize(
        texts.select("id", "text_hash", "member", "n_shingles")
        .join(connected_components(links).withColumnRenamed("node", "member"), "member", "left")
        .withColumn("component", F.coalesce("component", "member")),
        "text-components",
    )
    discard(texts, regions)
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return joined.join(smallest, "component", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"), "text_hash"
    )
