"""A trie of conversation prefixes whose subtree totals come from centroid decomposition.

Texts are hashed where they are read and never cross the network. A prefix is known by the XOR of
its turns' hashes, each salted with the turn's place, so prefixes are running values that a long
conversation can spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normfence.operators.ordering import running_values
from normfence.session import materialize

_SLAB_BITS = 12  # a long conversation is split every 4,096 turns
_MAX_SEPARATORS = 1_000_000
_TREE, _NODE, _PARENT = ("tree_1", "tree_2"), ("node_1", "node_2"), ("parent_1", "parent_2")
_ROLLUP = "node_1 long, node_2 long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


def centroid_totals(parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Subtree totals of every node of a forest; a parent (-1: none) comes before its children.

    In every component at once, the centroid is the lowest node that holds half of the component. The
    total below it is its own result and is added along the path from it to the component's top. Then
    it is taken out, which leaves components of at most half the size.
    """
    n = len(parent)
    size, start, free, top, cursor = [1] * n, [0] * n, [0] * n, list(range(n)), 0
    above = parent.tolist()
    for i in range(n - 1, -1, -1):
        if above[i] >= 0:
            size[above[i]] += size[i]
    for i, p in enumerate(above):
        if p < 0:
            start[i], cursor = cursor, cursor + size[i]
        else:
            start[i], free[p], top[i] = free[p], free[p] + size[i], top[p]
        free[i] = start[i] + 1
    left, start, top = np.array(size), np.array(start), np.array(top)
    end = start + left
    totals, active = np.zeros_like(values), np.arange(n)
    while len(active):
        heavy = active[2 * left[active] >= left[top[active]]]
        least = np.full(n, n + 1)
        np.minimum.at(least, top[heavy], left[heavy])
        chosen = heavy[left[heavy] == least[top[heavy]]]
        centroid = np.zeros(n, dtype=np.int64)
        centroid[top[chosen]] = chosen
        component = top[active]
        mine = centroid[component]
        below = (start[active] >= start[mine]) & (start[active] < end[mine])
        on_path = (start[active] < start[mine]) & (start[mine] < end[active])
        share = np.zeros_like(values)
        np.add.at(share, component[below], values[active[below]])
        totals[chosen] += share[top[chosen]]
        totals[active[on_path]] += share[component[on_path]]
        left[active[on_path]] -= left[mine[on_path]]
        place = component * (n + 1) + start[active]
        tops = np.flatnonzero(parent[active] == mine)
        tops = tops[np.argsort(place[tops])]
        under = below & (active != mine)
        if len(tops):
            top[active[under]] = active[tops][np.searchsorted(place[tops], place[under], "right") - 1]
        active = active[active != mine]
    return totals


def _whole_trees(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Frames sorted by tree, dealt anew so that each holds whole trees and about ``rows`` rows."""
    held, n = [], 0
    for frame in frames:
        held, n = [*held, frame], n + len(frame)
        if n >= rows:
            joined = pd.concat(held, ignore_index=True)
            last = (joined[[*_TREE]] == joined[[*_TREE]].iloc[-1]).all(axis=1).to_numpy()
            if not last.all():
                yield joined[~last].reset_index(drop=True)
            held, n = [joined[last]], int(last.sum())
    if n:
        yield pd.concat(held, ignore_index=True)


def _roll_up(forest: DataFrame, rows: int) -> DataFrame:
    """Totals of ``n_leaves`` and ``saved_tokens`` below each node of every tree, and its children.

    ``forest`` names each node's tree by its top node. No tree may hold more rows than a task can take.
    """

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for trees in _whole_trees(frames, rows):
            nodes = list(zip(trees[_NODE[0]], trees[_NODE[1]]))
            place = {node: i for i, node in enumerate(nodes)}
            tops, parents = zip(trees[_TREE[0]], trees[_TREE[1]]), zip(trees[_PARENT[0]], trees[_PARENT[1]])
            parent = np.array([-1 if node == t else place[p] for node, t, p in zip(nodes, tops, parents)])
            totals = centroid_totals(parent, trees[["n_leaves", "saved_tokens"]].to_numpy(np.int64))
            inner = parent >= 0
            children = trees["n_children"].to_numpy(np.int64) + np.bincount(parent[inner], minlength=len(parent))
            yield pd.DataFrame(
                {
                    "node_1": trees["node_1"],
                    "node_2": trees["node_2"],
                    "parent_conv_id": pd.array(trees["conv_id"].to_numpy()[parent], dtype="Int64").copy(),
                    "n_children": children,
                    "n_leaves": totals[:, 0],
                    "saved_tokens": totals[:, 1],
                }
            ).assign(parent_conv_id=lambda d: d["parent_conv_id"].where(inner))

    parents = [F.coalesce(p, F.lit(0)).alias(p) for p in _PARENT]  # pandas would turn nulls into floats
    columns = [*_TREE, *_NODE, *parents, "conv_id", "n_children", "n_leaves", "saved_tokens"]
    placed = forest.repartition(*_TREE).sortWithinPartitions(*_TREE, "depth").select(*columns)
    return placed.mapInPandas(task, _ROLLUP)


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and comma-joined.

    Ids are joined in runs of at most 4,096 first. One digest can only be computed in order, so a task
    reads a node's runs one after another and keeps none of them.
    """

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for frame in frames:
            done = []
            for one, two, ids in zip(frame["node_1"], frame["node_2"], frame["ids"]):
                if (one, two) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (one, two), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["node_1", "node_2", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["node_1", "node_2", "ends_sha256"])

    runs = ends.groupBy(*_NODE, F.shiftright("conv_id", 12).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )
    ordered = runs.repartition(*_NODE).sortWithinPartitions(*_NODE, "run").drop("run")
    return ordered.mapInPandas(task, "node_1 long, node_2 long, ends_sha256 string")


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and prefix, the empty one included, with the conversation's length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where("conv_id is not null")
    narrow = materialize(
        known.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            "turn",
            F.xxhash64(role, text).alias("hash_1"),
            F.xxhash64(F.lit(1), text, role).alias("hash_2"),
            F.char_length(text).cast("long").alias("chars"),
        ),
        "turn-hashes",
    )
    numbered = running_values(
        narrow, ["conv_id"], F.floor(F.col("turn") / (1 << _SLAB_BITS)), [F.asc_nulls_first("turn"), F.col("hash_1"), F.col("hash_2")],
        {"depth": ("sum", F.lit(1).cast("long"))},
    )
    salted = materialize(
        numbered.select(
            "conv_id",
            "depth",
            "chars",
            F.xxhash64("depth", "hash_1", "hash_2").alias("hash_1"),
            F.xxhash64("hash_2", "depth", "hash_1").alias("hash_2"),
        ),
        "placed-turns",
    )
    slab = F.shiftright("depth", _SLAB_BITS)
    hashed = running_values(
        salted, ["conv_id"], slab, [F.col("depth")], {"node_1": ("xor", F.col("hash_1")), "node_2": ("xor", F.col("hash_2"))}
    )
    ids = salted.select("conv_id", F.lit(1).cast("long").alias("turns"))
    if conversations is not None:
        others = conversations.where("conv_id is not null")
        ids = ids.unionByName(others.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("turns")))
    lengths = materialize(ids.groupBy("conv_id").agg(F.sum("turns").alias("length")), "conversation-lengths")
    nothing = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    roots = lengths.select(
        "conv_id", "length", zero.alias("depth"), zero.alias("chars"), zero.alias("node_1"), zero.alias("node_2"),
        nothing.alias("parent_1"), nothing.alias("parent_2"),
    )
    steps = hashed.join(lengths, "conv_id").select(
        "conv_id", "length", "depth", "chars", "node_1", "node_2",
        F.col("node_1").bitwiseXOR(F.col("hash_1")).alias("parent_1"),
        F.col("node_2").bitwiseXOR(F.col("hash_2")).alias("parent_2"),
    )
    return materialize(steps.unionByName(roots), "prefixes")


def _separators(prefixes: DataFrame, tree_rows: int) -> DataFrame:
    """Nodes that cut the trie into trees of fewer than ``tree_rows`` rows, however deep or broad it is.

    A node is taken where the rows below it reach a further multiple of ``tree_rows`` than those below
    any child do. There are at most two per ``tree_rows`` rows of ``prefixes``, and always the root.
    """
    rows_below = F.sum(F.col("length") - F.col("depth") + 1)
    full = (
        prefixes.groupBy(*_NODE)
        .agg(F.max("parent_1").alias("parent_1"), F.max("parent_2").alias("parent_2"), F.floor(rows_below / tree_rows).alias("full"))
        .where("full > 0 or parent_1 is null")
    )
    full = materialize(full, "full-nodes")
    child = full.groupBy(F.col("parent_1").alias("node_1"), F.col("parent_2").alias("node_2")).agg(F.max("full").alias("child"))
    return full.join(child, [*_NODE], "left").where("parent_1 is null or full > coalesce(child, 0)").select(*_NODE)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_rows: int = 200_000) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal numbers are ordered by a hash of role and text, so
    the order is repeatable. Null roles and texts count as empty, and rows without ``conv_id`` are left
    out. ``conversations`` may name further conversations, which have no turns and only the empty
    prefix. Without any conversation the result is empty. Other columns are ignored.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (of the whole subtree; a turn's characters count once for each
    member after the first) and ``ends_sha256`` (digest of the conversations that end there).

    The trie is split at separators into trees that a task can hold. Each tree's totals are added to
    the separator above it, the separators are rolled up as a tree of their own, and their totals are
    then part of the tree that they hang from. Every tree is rolled up by ``centroid_totals``.
    """
    prefixes = _prefixes(turns, conversations)
    tree_rows = max(tree_rows, 2 * prefixes.count() // _MAX_SEPARATORS)
    separators = materialize(_separators(prefixes, tree_rows), "trie-separators")

    below_separator = F.broadcast(separators.toDF(*_PARENT).withColumn("topmost", F.lit(True)))
    marked = materialize(prefixes.join(below_separator, [*_PARENT], "left"), "marked-prefixes")
    top = F.when(F.col("topmost"), F.struct("depth", *_NODE, *_PARENT))
    in_trees = running_values(marked, ["conv_id"], F.shiftright("depth", _SLAB_BITS), [F.col("depth")], {"top": ("max", top)})
    same = lambda c, name: F.max(c).alias(name)  # equal in all rows of a node
    nodes = (
        in_trees.groupBy(*_NODE)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.sum((F.col("depth") == F.col("length")).cast("long")).alias("n_ends"),
            *[same(c, c) for c in ("depth", "chars", *_PARENT)],
            *[same(f"top.{a}", b) for a, b in zip((*_NODE, *_PARENT), (*_TREE, "above_1", "above_2"))],
        )
        .join(F.broadcast(separators.withColumn("separator", F.lit(True))), [*_NODE], "left")
        .select(
            *_NODE, *_PARENT, "above_1", "above_2", "conv_id", "depth", "n_convs",
            F.coalesce("tree_1", "node_1").alias("tree_1"),
            F.coalesce("tree_2", "node_2").alias("tree_2"),
            F.coalesce("separator", F.lit(False)).alias("separator"),
            (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
        )
    )
    nodes = materialize(nodes, "trie-nodes")

    inside = lambda c: F.sum(F.when(F.col("separator"), 0).otherwise(F.col(c)))
    is_top = (F.col("tree_1") == F.col("node_1")) & (F.col("tree_2") == F.col("node_2"))
    hanging = (
        nodes.where("above_1 is not null")
        .groupBy(F.col("above_1").alias("node_1"), F.col("above_2").alias("node_2"))
        .agg(inside("n_leaves").alias("leaves"), inside("saved_tokens").alias("saved"), F.sum(is_top.cast("long")).alias("tops"))
    )
    tops = nodes.where("separator").join(hanging, [*_NODE], "left").select(
        F.lit(0).cast("long").alias("tree_1"), F.lit(0).cast("long").alias("tree_2"), *_NODE,
        F.col("above_1").alias("parent_1"), F.col("above_2").alias("parent_2"), "conv_id", "depth",
        F.coalesce("tops", F.lit(0)).alias("n_children"),
        (F.col("n_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"),
    )
    rolled = _roll_up(tops, 2 * _MAX_SEPARATORS)
    settled = materialize(
        rolled.select(*_NODE, F.col("n_leaves").alias("all_leaves"), F.col("saved_tokens").alias("all_saved")).join(
            tops.select(*_NODE, F.col("n_children").alias("tops"), F.col("conv_id").alias("above_conv_id")), [*_NODE]
        ),
        "separator-totals",
    )

    forest = nodes.join(F.broadcast(settled.drop("above_conv_id")), [*_NODE], "left").select(
        *_TREE, *_NODE, *_PARENT, "conv_id", "depth",
        F.coalesce("tops", F.lit(0)).alias("n_children"),
        F.coalesce("all_leaves", "n_leaves").alias("n_leaves"),
        F.coalesce("all_saved", "saved_tokens").alias("saved_tokens"),
    )
    ends = prefixes.where("depth = length").select(*_NODE, "conv_id")
    parents = settled.select(F.col("node_1").alias("parent_1"), F.col("node_2").alias("parent_2"), "above_conv_id")
    return (
        nodes.select(*_NODE, *_PARENT, "conv_id", "depth", "n_convs")
        .join(_roll_up(forest, tree_rows), [*_NODE])
        .join(_member_digests(ends), [*_NODE], "left")
        .join(F.broadcast(parents), [*_PARENT], "left")
        .select(
            "conv_id", "depth", F.coalesce("above_conv_id", "parent_conv_id").alias("parent_conv_id"),
            "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
