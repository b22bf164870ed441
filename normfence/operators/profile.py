"""Per-feature statistics in one aggregation pass.

Every statistic is a built-in aggregate with partial aggregation, so each task
reduces its rows to a few numbers per feature before the shuffle. Reports take
the long form: each row is unpivoted to one ``(feature_pos, name, x)`` row per
feature and grouped by ``feature_pos``. That keeps the generated code the size
of one feature's aggregates whatever the width, and the grouping has only as
many keys as there are features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from normfence.functions.vectors import INF, is_finite


@dataclass(frozen=True)
class Moments:
    n_rows: int
    means: tuple[float, ...]
    stddevs: tuple[float, ...]
    n_invalid: int = 0


def mean_of(x: Column) -> Column:
    """The mean, and exactly the value itself where all values are equal.

    Sums over several tasks are rounded, so a plain average of a constant may be off by a rounding
    error, which standardizing would blow up.
    """
    return F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x))


def deviation_of(x: Column) -> Column:
    """The population deviation, and exactly 0 where all values are equal."""
    return F.when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(F.stddev_pop(x))


def moments(
    df: DataFrame, xs: Sequence[Column], valid: Column | None = None, by: str | None = None
) -> Moments | dict[Any, Moments]:
    """Row count, means and population deviations of the given features, in one pass.

    A feature that is constant gets a deviation of exactly 0, however its rows are
    spread over tasks.
    With ``valid``, the rows where it is false are counted as ``n_invalid``.
    With ``by``, a column of few values, the result is a dict with the moments for each value.
    """
    exprs = [F.count(F.lit(1)).alias("n"), (F.lit(0) if valid is None else F.count_if(~valid)).alias("bad")]
    exprs += [mean_of(x).alias(f"m{j}") for j, x in enumerate(xs)]
    exprs += [deviation_of(x).alias(f"s{j}") for j, x in enumerate(xs)]

    def found(row: Row) -> Moments:
        if not row["n"]:
            return Moments(0, (), (), 0)
        means, stddevs = (tuple(float(row[f"{kind}{j}"]) for j in range(len(xs))) for kind in "ms")
        return Moments(int(row["n"]), means, stddevs, int(row["bad"]))

    if by is None:
        return found(df.agg(*exprs).first())
    return {row[by]: found(row) for row in df.groupBy(by).agg(*exprs).collect()}


def combined(a: Moments, b: Moments) -> Moments:
    """The moments of the rows of ``a`` and ``b`` together. A feature that is constant over both keeps a deviation of 0."""
    if not a.n_rows or not b.n_rows:
        return a if a.n_rows else b
    n = a.n_rows + b.n_rows
    share = b.n_rows / n
    means, stddevs = [], []
    for mean_a, mean_b, s_a, s_b in zip(a.means, b.means, a.stddevs, b.stddevs):
        gap = mean_b - mean_a
        means.append(mean_a + gap * share)
        stddevs.append(math.sqrt(s_a * s_a * (1 - share) + s_b * s_b * share + gap * gap * share * (1 - share)))
    return Moments(n, tuple(means), tuple(stddevs), a.n_invalid + b.n_invalid)


def unpivot(df: DataFrame, xs: Sequence[Column], names: Sequence[str]) -> DataFrame:
    """One row per input row and feature: ``feature_pos``, ``name``, ``x``."""
    cells = [
        F.struct(F.lit(j).cast("int").alias("feature_pos"), F.lit(name).alias("name"), x.cast("double").alias("x"))
        for j, (x, name) in enumerate(zip(xs, names))
    ]
    return df.select(F.inline(F.array(*cells)))


_TOTALS = {
    "sum": lambda x: F.sum(x),
    "sum_squares": lambda x: F.sum(x * x),
    "mean": mean_of,
    "stddev": deviation_of,
}


def feature_totals(df: DataFrame, xs: Sequence[Column], names: Sequence[str], statistic: str) -> DataFrame:
    """One row per feature: ``feature_pos``, ``name`` and ``value`` of one statistic.

    ``statistic`` is one of ``sum``, ``sum_squares`` (the true sum of squares),
    ``mean`` or ``stddev`` (population deviation).
    """
    make = _TOTALS[statistic]
    return (
        unpivot(df, xs, names)
        .groupBy("feature_pos", "name")
        .agg(make(F.col("x")).cast("double").alias("value"))
    )


def feature_profile(df: DataFrame, xs: Sequence[Column], names: Sequence[str]) -> DataFrame:
    """Presence, broken values, range, mean and spread of every feature.

    Counts cover all rows; ``min``/``max``/``mean``/``stddev`` use finite values
    only and are null when a feature has none.
    """
    x = F.col("x")
    finite_x = F.when(is_finite(x), x)
    return (
        unpivot(df, xs, names)
        .groupBy("feature_pos", "name")
        .agg(
            F.count_if(x.isNull()).cast("bigint").alias("n_null"),
            F.count_if(F.isnan(x)).cast("bigint").alias("n_nan"),
            F.count_if(F.abs(x) == F.lit(INF)).cast("bigint").alias("n_inf"),
            F.count_if(x == F.lit(0.0)).cast("bigint").alias("n_zero"),
            F.count(finite_x).cast("bigint").alias("n_finite"),
            F.min(finite_x).alias("min_value"),
            F.max(finite_x).alias("max_value"),
            mean_of(finite_x).alias("mean_value"),
            deviation_of(finite_x).alias("stddev_value"),
        )
    )


def feature_quantiles(
    df: DataFrame,
    xs: Sequence[Column],
    names: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of every feature in one bounded-memory pass.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per feature and task,
    so memory does not grow with the data; its rank error is at most
    ``n / accuracy``. The columns are named ``q`` followed by the percentage,
    e.g. ``q50``.
    """
    labels = [f"q{round(p * 100):d}" for p in probabilities]
    qs = F.percentile_approx(F.col("x"), list(probabilities), accuracy)
    return (
        unpivot(df, xs, names)
        .groupBy("feature_pos", "name")
        .agg(qs.alias("qs"))
        .select("feature_pos", "name", *[F.col("qs")[i].alias(label) for i, label in enumerate(labels)])
    )
