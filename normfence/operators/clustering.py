"""Centroid fitting and assignment on standardized vectors.

For one centroid the k-means optimum is the mean, computed in one aggregation.
For several, a number of random starts are improved side by side, each pass over the
rows serving all of them, and the one of lowest cost is finished with exact Lloyd
steps: assign each row to its nearest centroid (lowest index on ties) and replace
each centroid by the mean of its rows, until nothing moves. In every pass a task
reduces its rows to at most one per centroid; only centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from normfence.session import materialize

_PACKED = "packed_rows"

Centroids = tuple[tuple[float, ...], ...]


@dataclass(frozen=True)
class ClusterSummary:
    cluster: int
    centroid: tuple[float, ...]
    n: int
    cost: float


def mean_centroid(z_df: DataFrame, zcols: Sequence[str]) -> Centroids:
    """The single k-means centroid: the mean of the rows."""
    row = z_df.agg(*[F.avg(c).alias(c) for c in zcols]).first()
    return (tuple(float(row[c]) for c in zcols),)


def _matrix(batch: pa.RecordBatch, zcols: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in zcols])


def _distances(z: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The squared distance of every row to every centroid."""
    return np.stack([((z - center) ** 2).sum(axis=1) for center in centers], axis=1)


def _packed(z_df: DataFrame, zcols: Sequence[str]) -> DataFrame:
    """The rows with thousands of them in one binary value; a frame that is packed already stays as it is."""
    if z_df.columns == [_PACKED]:
        return z_df

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch, zcols).tobytes()], pa.binary())], [_PACKED])

    return z_df.select(*[F.col(c).cast("double").alias(c) for c in zcols]).mapInArrow(task, f"{_PACKED} binary")


def pack_rows(z_df: DataFrame, zcols: Sequence[str]) -> DataFrame:
    """A stored, packed form of ``z_df`` that searches for centroids take in its place.

    They read the rows many times, and this form reaches a task without being taken apart value by value.
    """
    return materialize(_packed(z_df, zcols), "packed-rows", rows_together=4)


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The packed rows, a thousand at a time: what is computed from these stays in the processor's cache."""
    for batch in batches:
        for packed in batch.column(_PACKED):
            rows = np.frombuffer(packed.as_buffer(), np.float64).reshape(-1, width)
            yield from (rows[i : i + 1024] for i in range(0, len(rows), 1024))


def nearest_scores(z_df: DataFrame, zcols: Sequence[str], options: Mapping[str, Centroids], keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, and under the name of each option the squared distance to the nearest of its centroids, in one pass.

    Centroids are data here, not generated code, so a search that tries many of them compiles nothing anew.
    """
    centers = [np.array(centroids) for centroids in options.values()]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = _matrix(batch, zcols)
            found = [pa.array(_distances(z, c).min(axis=1)) for c in centers]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *found], [*keep, *options])

    kinds = [*[f"{c} {z_df.schema[c].dataType.simpleString()}" for c in keep], *[f"{name} double" for name in options]]
    return z_df.select(*keep, *zcols).mapInArrow(task, ", ".join(kinds))


def _cluster_sums(z_df: DataFrame, zcols: Sequence[str], centroids: Centroids) -> dict[int, Row]:
    """Per cluster with rows: ``n``, ``cost``, the sum of every column, and the row farthest from its centroid.

    Each task reduces its rows to one per cluster, so only k rows a task are shuffled.
    """
    centers, width = np.array(centroids), len(zcols)
    sums = [f"sum_{j}" for j in range(width)]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, cost, totals = np.zeros(len(centers), np.int64), np.zeros(len(centers)), np.zeros((len(centers), width))
        far, far_rows = np.full(len(centers), -1.0), np.zeros((len(centers), width))
        for z in _unpacked(batches, width):
            distances = _distances(z, centers)
            own, least = distances.argmin(axis=1), distances.min(axis=1)
            for i in np.unique(own):
                rows = np.flatnonzero(own == i)
                n[i], cost[i], totals[i] = n[i] + len(rows), cost[i] + least[rows].sum(), totals[i] + z[rows].sum(axis=0)
                last = rows[least[rows].argmax()]
                if least[last] > far[i]:
                    far[i], far_rows[i] = least[last], z[last]
        found = np.flatnonzero(n)
        columns = [found.astype(np.int32), n[found], cost[found], far[found], *totals[found].T]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(far_rows[found].tolist(), pa.list_(pa.float64()))],
            ["cluster", "n", "cost", "far", *sums, "far_row"],
        )

    schema = f"cluster int, n long, cost double, far double, {', '.join(f'{s} double' for s in sums)}, far_row array<double>"
    parts = _packed(z_df, zcols).mapInArrow(task, schema)
    farthest = F.max(F.struct("far", "far_row")).alias("farthest")
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), farthest, *[F.sum(s).alias(s) for s in sums])
    return {r["cluster"]: r for r in rows.collect()}


def refine(z_df: DataFrame, zcols: Sequence[str], centroids: Centroids, tol: float = 1e-8) -> Centroids:
    """Lloyd steps until every centroid is the mean of the rows nearest to it, within ``tol``.

    A centroid without rows moves to the row farthest from its nearest centroid, so none stays
    empty while there are as many distinct rows as centroids. Every step lowers the total cost,
    which ends the search.
    """
    while True:
        found = _cluster_sums(z_df, zcols, centroids)
        empty = [i for i in range(len(centroids)) if i not in found]
        farthest = max((r["farthest"] for r in found.values()), default=None)
        if empty and farthest and farthest["far"] > 0:
            centroids = (*centroids[: empty[0]], tuple(farthest["far_row"]), *centroids[empty[0] + 1 :])
            continue
        new = tuple(
            tuple(found[i][f"sum_{j}"] / found[i]["n"] for j in range(len(zcols))) if i in found else old
            for i, old in enumerate(centroids)
        )
        moved = max(abs(a - b) for c_new, c_old in zip(new, centroids) for a, b in zip(c_new, c_old))
        if moved <= tol:
            return centroids
        centroids = new


def _gaps(z: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to the centroids of many starts: ``[start, centroid, row]``.

    Matrix products are several times faster than differences. Their rounding errors are too small to
    matter for a search, whose result is refined with exact distances.
    """
    starts, k, width = centers.shape
    flat = centers.reshape(-1, width)
    found = flat @ z.T
    found *= -2
    found += (flat**2).sum(axis=1)[:, None]
    found += (z**2).sum(axis=1)
    return found.reshape(starts, k, len(z))


def _step(packed: DataFrame, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every centroid of every start, in one pass: rows nearest to it, their sum, and their squared distances."""
    starts, k, width = centers.shape
    sums = [f"sum_{j}" for j in range(width)]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, cost, totals = np.zeros(starts * k), np.zeros(starts * k), np.zeros((starts * k, width))
        for z in _unpacked(batches, width):
            gaps = _gaps(z, centers)
            least, own = gaps[:, 0].copy(), np.zeros((starts, len(z)), np.int32)
            for i in range(1, k):
                own[gaps[:, i] < least] = i
                np.minimum(least, gaps[:, i], out=least)
            held = (own[:, None] == np.arange(k)[:, None]).reshape(starts * k, -1).astype(np.float64)
            n += held.sum(axis=1)
            cost += np.einsum("skr,sr->sk", held.reshape(starts, k, -1), np.maximum(least, 0)).ravel()
            totals += held @ z
        yield pa.RecordBatch.from_arrays([*map(pa.array, [np.arange(starts * k), n, cost, *totals.T])], ["slot", "n", "cost", *sums])

    names = ["n", "cost", *sums]
    parts = packed.mapInArrow(task, f"slot long, {', '.join(f'{c} double' for c in names)}")
    found = np.zeros((starts * k, width + 2))
    for row in parts.groupBy("slot").agg(*[F.sum(c) for c in names]).collect():
        found[row[0]] = row[1:]
    found = found.reshape(starts, k, -1)
    return found[:, :, 0], found[:, :, 2:], found[:, :, 1]


def _drawn(packed: DataFrame, width: int, chosen: np.ndarray, size: int, seed: int) -> list[np.ndarray]:
    """Up to ``size`` random rows for every start, in one pass.

    A row's chance grows with its squared distance to the start's ``chosen`` rows; without any, all are alike.
    """
    starts = len(chosen)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        luck, rows = [np.empty(0)] * starts, [np.empty((0, width))] * starts
        for z in _unpacked(batches, width):
            weight = np.ones((starts, len(z)))
            if chosen.shape[1]:
                weight = _gaps(z, chosen).min(axis=1)
                weight[weight <= 1e-9 * (1 + (z**2).sum(axis=1))] = 0
            for i in range(starts):
                able = np.flatnonzero(weight[i])
                key = -random.exponential(size=len(able)) / weight[i][able]
                best = np.argsort(-key)[:size]
                luck[i], rows[i] = np.concatenate([luck[i], key[best]]), np.concatenate([rows[i], z[able[best]]])
                best = np.argsort(-luck[i])[:size]
                luck[i], rows[i] = luck[i][best], rows[i][best]
        owner = np.repeat(np.arange(starts), [len(keys) for keys in luck])
        drawn = pa.array([row.tobytes() for part in rows for row in part], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(luck)), drawn], ["start", "luck", "row"])

    found = packed.mapInArrow(task, "start long, luck double, row binary")
    place = F.row_number().over(Window.partitionBy("start").orderBy(F.desc("luck"), "row"))
    kept: list[list[np.ndarray]] = [[] for _ in range(starts)]
    for row in found.withColumn("place", place).where(F.col("place") <= size).orderBy("start", "place").collect():
        kept[row["start"]].append(np.frombuffer(row["row"], np.float64))
    return [np.array(rows).reshape(-1, width) for rows in kept]


def _spread(points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """k centroids of a few weighted points: far apart at first, then moved to the means of their points."""
    centers = points[random.choice(len(points), 1, p=weights / weights.sum())]
    while len(centers) < k:
        chance = weights * _distances(points, centers).min(axis=1)
        if not chance.sum():
            return np.concatenate([centers, np.repeat(centers[:1], k - len(centers), axis=0)])
        centers = np.concatenate([centers, points[random.choice(len(points), 1, p=chance / chance.sum())]])
    for _ in range(30):
        own = _distances(points, centers).argmin(axis=1)
        for i in np.unique(own[weights > 0]):
            centers[i] = np.average(points[own == i], axis=0, weights=weights[own == i])
    return centers


def _first_centroids(packed: DataFrame, width: int, k: int, starts: int, seed: int) -> np.ndarray:
    """k centroids for every start, from random rows that are weighted by how many rows are near them."""
    chosen = np.empty((starts, 0, width))
    for turn in range(3):
        drawn = _drawn(packed, width, chosen, 2 * k, seed + turn)
        if not turn and not len(drawn[0]):
            raise ValueError("there are no rows to find centroids for")
        # Where fewer distinct rows are left, known ones fill the gap.
        fill = [rows if len(rows) else old[:1] for rows, old in zip(drawn, chosen)]
        chosen = np.concatenate([chosen, [np.resize(rows, (2 * k, width)) for rows in fill]], axis=1)
    weights = _step(packed, chosen)[0]
    return np.array([_spread(p, w, k, np.random.default_rng([seed, i])) for i, (p, w) in enumerate(zip(chosen, weights))])


def fit_centroids(
    z_df: DataFrame,
    zcols: Sequence[str],
    k: int,
    restarts: int,
    seed: int = 0,
    max_iter: int = 20,
) -> Centroids:
    """k centroids over the standardized rows in ``z_df`` (columns ``zcols``), the best of ``restarts`` random starts.

    ``z_df`` may be packed. All starts are moved in the same passes over the rows, at most ``max_iter``
    times, so their number hardly adds to the reading.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if k == 1:
        return mean_centroid(z_df, zcols)
    packed = z_df if z_df.columns == [_PACKED] else pack_rows(z_df, zcols)
    centers = _first_centroids(packed, len(zcols), k, restarts, seed)
    for _ in range(max_iter):
        n, totals, _ = _step(packed, centers)
        moved = np.where(n[:, :, None] > 0, totals / np.maximum(n, 1)[:, :, None], centers)
        still = ((moved - centers) ** 2).sum(axis=2).max() <= 1e-12
        centers = moved
        if still:
            break
    best = centers[_step(packed, centers)[2].sum(axis=1).argmin()]
    return refine(packed, zcols, tuple(tuple(map(float, center)) for center in best))


def summarize(z_df: DataFrame, zcols: Sequence[str], centroids: Centroids) -> list[ClusterSummary]:
    """Per centroid: how many rows are nearest to it, and the sum of their squared distances."""
    found = _cluster_sums(z_df, zcols, centroids)
    return [
        ClusterSummary(i, c, found[i]["n"], found[i]["cost"]) if i in found else ClusterSummary(i, c, 0, 0.0)
        for i, c in enumerate(centroids)
    ]
