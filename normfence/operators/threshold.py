"""Rank statistics over a score column: the N-th largest score, exact or approximate.

The outlier threshold is the N-th largest baseline score, where equal scores count
separately, or the smallest score when there are fewer than N rows.

Exact method. A plain ``orderBy(desc).limit(N)`` keeps N rows per partition and
merges all of them in one task. To keep that merge small, one aggregation pass
first builds a KLL quantile sketch (bounded memory per task) together with the row
count, and reads from it a lower bound L a safe margin below the N-th largest
score. Only rows with score >= L take part in the top-N step. The bound is then
checked exactly: if fewer than N rows reach L, the step is repeated over all rows,
so the answer never depends on the sketch's accuracy.

Approximate method. One pass builds the sketch and reads the quantile at rank
n - N + 1 from it; its rank error is far below 0.1% of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# KLL sketch size: normalized rank error well under 0.1% at 99% confidence.
SKETCH_K = 4096
# Extra rows kept below the N-th largest score by the exact method, as a share of all rows.
BOUND_MARGIN = 0.002
# Candidate rows per task in the top-N step; bounds how many partial top-N lists are merged.
CANDIDATES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class RankResult:
    n_rows: int
    top_n: int
    threshold: float | None


def _check_top_n(top_n: int) -> None:
    if top_n < 1:
        raise ValueError(f"top_n must be at least 1, got {top_n}")


def _summary(values: DataFrame) -> tuple[int, float | None, bytes | None]:
    """(count, minimum, KLL sketch) of column ``v`` in one aggregation pass.

    The sketch has a fixed maximum size set by ``SKETCH_K`` (a few dozen KB), so
    bringing it to the driver is bounded whatever the row count.
    """
    row = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("lo"),
        F.kll_sketch_agg_double("v", SKETCH_K).alias("sketch"),
    ).first()
    n = int(row["n"])
    return n, (None if row["lo"] is None else float(row["lo"])), (None if n == 0 else bytes(row["sketch"]))


def _quantile(spark, sketch: bytes, rank: float) -> float:
    """The value at normalized ascending ``rank`` in a KLL sketch."""
    value = spark.range(1).select(F.kll_sketch_get_quantile_double(F.lit(bytearray(sketch)), F.lit(float(rank))))
    return float(value.first()[0])


def _lower_bound(spark, n: int, sketch: bytes, top_n: int) -> float:
    margin = math.ceil(n * BOUND_MARGIN) + 1
    return _quantile(spark, sketch, max(0.0, (n - top_n - margin) / n))


def _candidates(values: DataFrame, bound: float, n: int, top_n: int) -> DataFrame:
    """Rows at or above ``bound``, spread over as many tasks as their expected count needs.

    Each task of the top-N step sends at most N rows to the final merge, so the
    merge handles (tasks x N) rows; sizing the tasks by the candidates, not by
    the whole input, keeps that small however many partitions the input had.
    """
    expected = top_n + math.ceil(n * BOUND_MARGIN) + 1
    tasks = max(1, math.ceil(expected / CANDIDATES_PER_TASK))
    return values.where(F.col("v") >= F.lit(bound)).repartition(tasks)


def _values(scores: DataFrame, column: str) -> DataFrame:
    return scores.select(F.col(column).alias("v")).where(F.col("v").isNotNull())


def nth_largest(scores: DataFrame, column: str | Sequence[str], top_n: int) -> RankResult | list[RankResult]:
    """Exact N-th largest value of ``column`` (repeats count separately).

    Nulls are ignored. With fewer than N values the smallest value is returned;
    with none the threshold is None. For a few columns there is a list of results,
    all found in the same passes over the rows.
    """
    _check_top_n(top_n)
    if not isinstance(column, str):
        return _nth_largest_of(scores, column, top_n)
    values = _values(scores, column)
    n_rows, lo, sketch = _summary(values)
    if n_rows == 0:
        return RankResult(0, top_n, None)
    if n_rows <= top_n:
        return RankResult(n_rows, top_n, lo)
    bound = _lower_bound(scores.sparkSession, n_rows, sketch, top_n)
    top = _top_n_min(_candidates(values, bound, n_rows, top_n), top_n)
    if top[0] < top_n:
        top = _top_n_min(values, top_n)
    return RankResult(n_rows, top_n, top[1])


def _nth_largest_of(scores: DataFrame, columns: Sequence[str], top_n: int) -> list[RankResult]:
    """The exact method for several columns, each with a bound of its own."""
    wide = scores.select(*[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    totals = [(F.count(v), F.min(v), F.kll_sketch_agg_double(v, SKETCH_K)) for v in wide.columns]
    row = wide.agg(*[total.alias(f"{name}{i}") for i, found in enumerate(totals) for name, total in zip(("n", "lo", "sketch"), found)]).first()
    results = [RankResult(row[f"n{i}"], top_n, row[f"lo{i}"]) for i in range(len(columns))]
    bounds = {
        i: _lower_bound(scores.sparkSession, r.n_rows, bytes(row[f"sketch{i}"]), top_n) for i, r in enumerate(results) if r.n_rows > top_n
    }
    if not bounds:
        return results
    expected = sum(top_n + math.ceil(results[i].n_rows * BOUND_MARGIN) + 1 for i in bounds)
    cells = [F.struct(F.lit(i).alias("i"), F.when(F.col(f"v{i}") >= F.lit(bound), F.col(f"v{i}")).alias("v")) for i, bound in bounds.items()]
    candidates = wide.select(F.inline(F.array(*cells))).where("v is not null").repartition(math.ceil(expected / CANDIDATES_PER_TASK))
    place = F.row_number().over(Window.partitionBy("i").orderBy(F.desc("v")))
    top = candidates.withColumn("place", place).where(F.col("place") <= top_n).groupBy("i").agg(F.count("*").alias("c"), F.min("v").alias("m"))
    found = {r["i"]: (r["c"], r["m"]) for r in top.collect()}
    for i in bounds:
        count, least = found.get(i, (0, None))
        if count < top_n:
            least = _top_n_min(_values(wide, f"v{i}"), top_n)[1]
        results[i] = RankResult(results[i].n_rows, top_n, least)
    return results


def _top_n_min(values: DataFrame, top_n: int) -> tuple[int, float | None]:
    row = values.orderBy(F.desc("v")).limit(top_n).agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("m")).first()
    return int(row["c"]), (None if row["m"] is None else float(row["m"]))


def approx_nth_largest(scores: DataFrame, column: str, top_n: int) -> RankResult:
    """One-pass, bounded-memory estimate of the N-th largest value.

    The threshold is a value from the column whose rank error is bounded by the
    sketch; with fewer than N values it is the smallest value.
    """
    _check_top_n(top_n)
    n_rows, lo, sketch = _summary(_values(scores, column))
    if n_rows == 0:
        return RankResult(0, top_n, None)
    if n_rows <= top_n:
        return RankResult(n_rows, top_n, lo)
    # The N-th largest value has ascending rank n - N + 1; aim at the middle of that rank.
    return RankResult(n_rows, top_n, _quantile(scores.sparkSession, sketch, (n_rows - top_n + 0.5) / n_rows))


def sweep_thresholds(scores: DataFrame, column: str, ranks: list[int]) -> list[RankResult]:
    """N-th largest values for several N from one top-max(N) step.

    The largest N needs the most rows; smaller N read their answers from the same
    ordered candidates, collected as at most max(N) numbers.
    """
    for r in ranks:
        _check_top_n(r)
    biggest = max(ranks)
    values = _values(scores, column)
    n_rows, lo, sketch = _summary(values)
    if n_rows == 0:
        return [RankResult(0, r, None) for r in ranks]
    candidates = values
    if n_rows > biggest:
        bound = _lower_bound(scores.sparkSession, n_rows, sketch, biggest)
        candidates = _candidates(values, bound, n_rows, biggest)
    need = min(biggest, n_rows)
    top = [r["v"] for r in candidates.orderBy(F.desc("v")).limit(biggest).collect()]
    if len(top) < need:
        top = [r["v"] for r in values.orderBy(F.desc("v")).limit(biggest).collect()]
    return [RankResult(n_rows, r, float(top[min(r, n_rows) - 1])) for r in ranks]
