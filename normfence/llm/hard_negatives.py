"""Hard negatives of labelled vectors, found by scanning dimensions instead of rows.

Vectors are stored in blocks with one array per dimension. An anchor reads the dimensions in the order
of its own largest magnitudes, and after every few of them drops the rows whose best or worst possible
score can no longer matter. Only the rows that are left are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normfence.operators.ordering import number_rows
from normfence.session import materialize, run_folder

_STEP = 8  # dimensions read between two rounds of pruning
_LIMIT = 2**27  # largest component, so that scores of up to 512 dimensions fit 63 bits
_BLOCK = "ids binary, labels binary, cells binary, lows binary, highs binary"
_PARTNERS = "anchor long, window int, partner_id long, score long"
_ANY = (-(2**62), 2**62)


def vertical_scan(
    cells: np.ndarray, lows: np.ndarray, highs: np.ndarray, anchor: np.ndarray, rows: np.ndarray,
    windows: Sequence[tuple[int, int]], wanted: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the ``wanted`` best of a score window, and their exact scores.

    ``cells`` holds one array per dimension, ``lows`` and ``highs`` its range, ``rows`` the candidates.
    The rest of a score lies between the least and the most that the unread dimensions can add. A row
    goes once its whole range misses every window or lies below ``wanted`` sure members of each.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order, None] * np.stack([lows[order], highs[order]], axis=1)
    least = np.append(np.cumsum(ends.min(axis=1)[::-1])[::-1], 0)
    most = np.append(np.cumsum(ends.max(axis=1)[::-1])[::-1], 0)
    score = np.zeros(len(rows), dtype=np.int64)
    for at in range(0, len(order), _STEP):
        step = order[at : at + _STEP]
        score += anchor[step] @ cells[np.ix_(step, rows)]
        read = at + len(step)
        worst, best = score + least[read], score + most[read]
        alive = np.zeros(len(rows), dtype=bool)
        for low, high in windows:
            sure = worst[(worst >= low) & (best <= high)]
            if len(sure) > wanted:
                low = max(low, np.partition(sure, -wanted)[-wanted])
            alive |= (best >= low) & (worst <= high)
        rows, score = rows[alive], score[alive]
    return rows, score


def _best(scores: np.ndarray, ids: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the ``wanted`` highest scores; equal scores go by the smaller id."""
    return np.lexsort((ids, -scores))[:wanted]


def _scan(blocks: DataFrame, anchors: list[tuple], same_label: bool, wanted: int) -> DataFrame:
    """The ``wanted`` best partners of each anchor and score window: ``anchor, window, partner_id, score``.

    ``anchors`` hold number, id, label, vector and windows. Each task keeps only the best so far, which
    also raise the bar for its later blocks; what the tasks found is then ranked per anchor.
    """

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
        kept = {(a[0], w): none for a in anchors for w in range(len(a[4]))}
        for frame in frames:
            for block in frame.itertuples():
                ids, labels, lows, highs = (
                    np.frombuffer(b, dtype=np.int64) for b in (block.ids, block.labels, block.lows, block.highs)
                )
                cells = np.frombuffer(block.cells, dtype=np.int32).reshape(-1, len(ids)).astype(np.int64)
                for number, vec_id, label, vector, windows in anchors:
                    rows = np.flatnonzero(((labels == label) == same_label) & (ids != vec_id))
                    bars = []
                    for w, (low, high) in enumerate(windows):
                        scores = kept[number, w][0]
                        bars.append((max(low, scores[-1]) if len(scores) == wanted else low, high))
                    anchor = np.zeros(len(cells), dtype=np.int64)
                    shared = min(len(anchor), len(vector))
                    anchor[:shared] = vector[:shared]
                    rows, scores = vertical_scan(cells, lows, highs, anchor, rows, bars, wanted)
                    for w, (low, high) in enumerate(bars):
                        fits = (scores >= low) & (scores <= high)
                        if fits.any():
                            found = np.append(kept[number, w][0], scores[fits]), np.append(kept[number, w][1], ids[rows[fits]])
                            best = _best(*found, wanted)
                            kept[number, w] = found[0][best], found[1][best]
        for (number, w), (scores, ids) in kept.items():
            if len(ids):
                yield pd.DataFrame({"anchor": number, "window": w, "partner_id": ids, "score": scores})

    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "partner_id")
    return blocks.mapInPandas(task, _PARTNERS).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def vector_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Columnar blocks of ``vectors`` (vec_id, label, vector of whole numbers) with each dimension's range."""

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), block_rows):
                part = frame.iloc[start : start + block_rows]
                cells = np.zeros((max(map(len, part["vector"])), len(part)), dtype=np.int64)
                for i, vector in enumerate(part["vector"]):
                    cells[: len(vector), i] = vector
                whole = [part["vec_id"].to_numpy(np.int64), part["label"].to_numpy(np.int64)]
                yield pd.DataFrame(
                    [[*[a.tobytes() for a in whole], cells.astype(np.int32).tobytes(), cells.min(axis=1).tobytes(), cells.max(axis=1).tobytes()]],
                    columns=["ids", "labels", "cells", "lows", "highs"],
                )

    return vectors.select("vec_id", "label", "vector").mapInPandas(task, _BLOCK)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that can take part, with ``vector`` as whole numbers: each component times ``scale``, rounded down."""
    cells = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(cells, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    too_large = F.exists(cells, lambda x: F.abs(x) * scale >= _LIMIT)
    checked = F.when(too_large, F.raise_error(F.lit(f"components times {scale} must stay below {_LIMIT}"))).otherwise(
        F.transform(cells, lambda x: F.floor(x * scale).cast("int"))
    )
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    return known.where(usable & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), checked.alias("vector")
    )


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_rows: int = 8192,
    batch: int = 10_000,
) -> DataFrame:
    """For each anchor and positive, the most similar rows of other labels that are safely less similar.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Rows with a null among them, or with a
    null or non-finite component, take no part. Scores are inner products of the components times
    ``scale``, rounded down; equal scores go by the smaller id. An anchor's positives are its best
    ``positives`` other rows of its label. A negative's score must lie within ``share`` per cent of the
    positive's. Fewer partners give fewer rows, and none give none. Rows with the anchor's own id are
    never its partners; short vectors count as filled up with zeros.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Every anchor is compared with all rows. Anchors are taken in batches of at most ``batch``, and a
    batch is all that a task or the driver holds besides one block.
    """
    spark = vectors.sparkSession
    usable = materialize(whole_vectors(vectors, scale), "whole-vectors")
    blocks = materialize(vector_blocks(usable, block_rows), "vector-blocks")
    chosen = materialize(number_rows(usable.where(is_anchor), [F.col("vec_id"), F.col("label")], "anchor", "long"), "anchors")
    low_share, high_share = share
    path = run_folder(spark, "hard-negatives")
    for start in range(0, max(1, chosen.count()), batch):
        rows = chosen.where(F.col("anchor").between(start + 1, start + batch)).collect()
        anchors = {r["anchor"]: (r["anchor"], r["vec_id"], r["label"], np.array(r["vector"], dtype=np.int64)) for r in rows}
        near = _scan(blocks, [(*a, [_ANY]) for a in anchors.values()], True, positives).collect()
        windows: dict[int, dict[int, tuple[int, int]]] = {}
        for r in near:
            # whole scores s with low_share * p <= 100 * s <= high_share * p
            windows.setdefault(r["anchor"], {})[r["rank"]] = (-(-low_share * r["score"] // 100), high_share * r["score"] // 100)
        searched = [(*anchors[a], [w[k] for k in sorted(w)]) for a, w in windows.items()]
        pairs = spark.createDataFrame(
            [(r["anchor"], anchors[r["anchor"]][1], r["rank"] - 1, r["partner_id"], r["score"]) for r in near],
            "anchor long, anchor_id long, window int, positive_id long, positive_score long",
        )
        found = _scan(blocks, searched, False, negatives).withColumnRenamed("partner_id", "negative_id")
        found.withColumnRenamed("score", "negative_score").join(F.broadcast(pairs), ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
        ).write.mode("append").parquet(path)
    return spark.read.parquet(path)
