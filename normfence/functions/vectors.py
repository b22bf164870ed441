"""Column expressions over feature vectors.

Everything here builds built-in Spark expressions, so the work runs inside
whole-stage code generation with no Python in the row path. Vectors are either a
list of numeric columns or one ``ARRAY<DOUBLE>`` column; both are turned into a
list of per-position expressions and unrolled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(x: Column) -> Column:
    """True when ``x`` is a non-null number that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def column_features(names: Sequence[str]) -> list[Column]:
    """Per-position expressions for features stored as separate columns."""
    return [F.col(n).cast("double") for n in names]


def array_features(array_col: str | Column, width: int) -> list[Column]:
    """Per-position expressions for features stored in one array column.

    Elements are read only when the array has exactly ``width`` elements, so a
    short array yields nulls instead of an out-of-bounds error.
    """
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    ok = F.size(arr) == F.lit(width)
    return [F.when(ok, arr[j].cast("double")) for j in range(width)]


def all_finite(xs: Sequence[Column]) -> Column:
    """True when every value is present and finite.

    Written as ``sum(x * 0) = 0``: a null makes the sum null, and NaN or an
    infinity makes it NaN, so the test is true exactly when all values are
    finite. One short arithmetic chain generates far less code than a chain of
    per-value null, NaN and infinity tests, which keeps the generated method small
    enough for the JVM to compile.
    """
    total = reduce(lambda a, b: a + b, [x * F.lit(0.0) for x in xs])
    return F.coalesce(total == F.lit(0.0), F.lit(False))


def columns_valid(xs: Sequence[Column]) -> Column:
    """All features present and finite."""
    return all_finite(xs)


def array_valid(array_col: str | Column, width: int) -> Column:
    """A non-null array of exactly ``width`` elements, all present and finite."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.coalesce(F.when(F.size(arr) == F.lit(width), all_finite([arr[j] for j in range(width)])), F.lit(False))


def pack(xs: Sequence[Column]) -> Column:
    """Pack per-position expressions into one ``ARRAY<DOUBLE>`` in position order."""
    return F.array(*[x.cast("double") for x in xs])


def standardized(xs: Sequence[Column], means: Sequence[float], stddevs: Sequence[float]) -> list[Column]:
    """z_j = (x_j - mean_j) / sd_j, a zero deviation replaced by 1.

    A feature that was constant in the baseline therefore still counts when
    scoring, in raw units shifted by its mean.
    """
    return [
        (x - F.lit(float(m))) / F.lit(float(s) if s != 0 else 1.0)
        for x, m, s in zip(xs, means, stddevs)
    ]


def squared_distance(zs: Sequence[Column], centroid: Sequence[float]) -> Column:
    """Squared Euclidean distance from the vector ``zs`` to a fixed centroid."""
    terms = []
    for z, c in zip(zs, centroid):
        d = z - F.lit(float(c))
        terms.append(d * d)
    return reduce(lambda a, b: a + b, terms)


def with_nearest(
    df: DataFrame,
    zcols: Sequence[str],
    centroids: Sequence[Sequence[float]],
    keep: Sequence[str],
    cluster: str = "cluster",
    score: str = "score",
) -> DataFrame:
    """Add the nearest centroid and its squared distance to standardized columns ``zcols``.

    Built as successive projections (distances, then their minimum, then the
    index), so each distance is computed once per row; Catalyst does not inline a
    non-trivial column that is used several times. The lowest index wins ties.
    """
    zs = [F.col(c) for c in zcols]
    if len(centroids) == 1:
        return df.select(*keep, F.lit(0).alias(cluster), squared_distance(zs, centroids[0]).alias(score))
    dcols = [f"_d{i}" for i in range(len(centroids))]
    dist = df.select(*keep, *[squared_distance(zs, c).alias(d) for c, d in zip(centroids, dcols)])
    best = dist.select(*keep, *dcols, F.least(*[F.col(d) for d in dcols]).alias(score))
    index = F.when(F.col(dcols[0]) == F.col(score), F.lit(0))
    for i, d in enumerate(dcols[1:], start=1):
        index = index.when(F.col(d) == F.col(score), F.lit(i))
    return best.select(*keep, index.alias(cluster), score)
