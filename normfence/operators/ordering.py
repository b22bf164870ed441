"""Row numbers and running values in an order, without moving all rows of an order to one task.

For a global order, the rows are range-partitioned and sorted, written once with the
partition each row landed in, and counted per partition (one number per partition
reaches the driver). Each row's number is its position inside its partition plus the
number of rows in all earlier partitions. Orders within keys are cut into slabs, and
each slab starts from what the slabs before it add up to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normfence.session import materialize

_PART = "_part"


def place_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` sorted by ``order`` and stored, with the number of the partition that each row landed in."""
    return materialize(df.orderBy(*order).withColumn(name, F.spark_partition_id()), "ordered")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_no", kind: str = "int") -> DataFrame:
    """``df`` with ``name``: 1, 2, ... following ``order`` (which should be a total order).

    ``kind`` is the type of the numbers; take ``long`` where there may be over two billion rows.
    """
    placed = place_rows(df, order, _PART)
    sizes = {r[_PART]: r["n"] for r in placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = sorted(sizes)
    starts = dict(zip(parts, [0, *accumulate(sizes[p] for p in parts)]))
    offset = F.element_at(F.create_map(*[x for p in parts for x in (F.lit(p), F.lit(starts[p]))]), F.col(_PART)) if parts else F.lit(0)
    within = F.row_number().over(Window.partitionBy(_PART).orderBy(*order))
    return placed.select("*", (within + offset).cast(kind).alias(name)).drop(_PART)


_COMBINE = {
    "sum": (F.sum, lambda a, b: a + b),
    "max": (F.max, F.greatest),
    "xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b)),
}


def running_values(
    rows: DataFrame, keys: Sequence[str], slab: Column, order: Sequence[Column], values: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """``rows`` with running values over ``order`` within ``keys``, each row included.

    ``values`` maps a new column to its kind (``sum``, ``max`` or ``xor``) and what is taken. ``slab``
    must never fall along ``order``. Each task sorts single slabs, so a key that holds a large share
    of all rows is spread over many tasks; only one row per key and slab is ordered by key alone.
    ``order`` should be total, because rows that tie are taken in any order. Null keys form a key of
    their own, and a null slab comes first. ``rows`` is read twice, so pass a stored table where it
    is expensive.
    """
    cut = rows.withColumn("_slab", slab)
    inside = Window.partitionBy(*keys, "_slab").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_slab")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    names = [*keys, "_slab"]
    sums = cut.groupBy(*names).agg(*[_COMBINE[kind][0](c).alias(name) for name, (kind, c) in values.items()])
    carried = sums.select(
        *[F.col(k).alias(f"_carried_{k}") for k in names],
        F.row_number().over(earlier).alias("_nth"),
        *[_COMBINE[kind][0](name).over(before).alias(f"_before_{name}") for name, (kind, _) in values.items()],
    ).where("_nth > 1")
    same = [F.col(k).eqNullSafe(F.col(f"_carried_{k}")) for k in names]
    joined = cut.select("*", *[_COMBINE[kind][0](c).over(inside).alias(name) for name, (kind, c) in values.items()]).join(
        carried, same, "left"
    )
    total = lambda name, kind: (
        F.when(F.col(f"_before_{name}").isNull(), F.col(name))
        .when(F.col(name).isNull(), F.col(f"_before_{name}"))
        .otherwise(_COMBINE[kind][1](F.col(name), F.col(f"_before_{name}")))
    )
    return joined.select(*rows.columns, *[total(name, kind).alias(name) for name, (kind, _) in values.items()])
