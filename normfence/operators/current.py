"""Choosing one row per key: the latest revision, or the first delivery.

Both are a single hash-partitioned aggregation on the key. The winning row is the
``max`` (or ``min``) of a struct whose leading fields are the ordering columns,
followed by a hash of the row's content (for the archive: features and label) as
a deterministic tie-break, followed by the payload. Because struct comparison is a total order, the pick never depends
on row order, partitioning or task retries, and every report that asks for the
same key picks the same row.

Callers pass only the payload they need, and may compute derived values (a score,
a validity flag) before the shuffle so that only a few narrow columns cross it.
Partial aggregation before the exchange collapses repeated copies of a hot key on
the map side, so a key holding a large share of rows does not overload one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normfence.layout import CATEGORICAL_NAMES, FEATURE_NAMES

TIE = "_tie"
_ORDER = "_order"
_PICK = "_pick"
COPIES = "_copies"


def row_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The tie-break between distinct rows with equal order keys: a hash of ``columns``.

    By default every column of ``df`` is hashed. Callers pass the columns that the
    row's content is judged by (for the archive, its features and label), so that
    every report breaks a tie the same way and reads no other column for it; rows
    that still tie are equal in those columns and are ordered by the payload.
    """
    return F.xxhash64(*[F.col(c) for c in (columns if columns is not None else df.columns)])


def pick_rows(
    prepared: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
    latest: bool,
    count_copies: bool = False,
) -> DataFrame:
    """One row per ``key`` of a frame that already holds ``order``, ``_tie`` and ``payload`` columns.

    ``latest`` picks the greatest ``(order, _tie)``, otherwise the smallest. With
    ``count_copies`` a ``_copies`` column counts the rows seen for the key.
    """
    rec = F.struct(
        *[F.col(c).alias(f"{_ORDER}{i}") for i, c in enumerate(order)],
        F.col(TIE),
        *[F.col(name) for name in payload],
    )
    chooser = F.max if latest else F.min
    aggs = [chooser(F.col(_PICK)).alias(_PICK)]
    if count_copies:
        aggs.append(F.count(F.lit(1)).alias(COPIES))
    picked = prepared.select(F.col(key), rec.alias(_PICK)).groupBy(key).agg(*aggs)
    out = [F.col(key)] + [F.col(f"{_PICK}.{name}").alias(name) for name in payload if name != key]
    if count_copies:
        out.append(F.col(COPIES))
    return picked.select(*out)


def _prepare(df: DataFrame, key: str, order: Sequence[str], payload: Mapping[str, Column] | Sequence[str],
             tie_columns: Sequence[str] | Column | None = None):
    if not isinstance(payload, Mapping):
        payload = {name: F.col(name) for name in payload}
    tie = tie_columns if isinstance(tie_columns, Column) else row_hash(df, tie_columns)
    cols = [F.col(key), *[F.col(c) for c in order if c != key], tie.alias(TIE)]
    cols += [expr.alias(name) for name, expr in payload.items() if name != key and name not in order]
    names = [n for n in payload if n != key]
    return df.select(*cols), names


def latest_per_key(
    df: DataFrame,
    key: str,
    version: str,
    payload: Mapping[str, Column] | Sequence[str],
    count_copies: bool = False,
    tie_columns: Sequence[str] | Column | None = None,
) -> DataFrame:
    """One row per ``key``: the one with the greatest ``version``; exact copies collapse."""
    prepared, names = _prepare(df, key, [version], payload, tie_columns)
    return pick_rows(prepared, key, [version], names, latest=True, count_copies=count_copies)


def first_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Mapping[str, Column] | Sequence[str],
    tie_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the earliest by ``order`` (for example first delivery)."""
    prepared, names = _prepare(df, key, order, payload, tie_columns)
    return pick_rows(prepared, key, order, names, latest=False)


# The columns an archive row's content is judged by: its features and its label.
ARCHIVE_CONTENT = (*FEATURE_NAMES, "label")
# What else tells two rows apart; it only matters to reports that return one of these.
ARCHIVE_ORIGIN = ("sensor_id", "captured_at", *CATEGORICAL_NAMES)


def archive_tie(connections: DataFrame, returned: Iterable[str]) -> Column:
    """The tie-break between archive rows: by content, then by origin if the report returns any of it.

    The content decides first in both forms, so all reports agree on the row, and most of them need
    not read the origin columns.
    """
    content = row_hash(connections, ARCHIVE_CONTENT)
    origin = [c for c in ARCHIVE_ORIGIN if c in connections.columns]
    if set(origin).isdisjoint(returned):
        return content
    return F.struct(content.alias("content"), row_hash(connections, origin).alias("origin"))


def current_connections(connections: DataFrame, payload: Mapping[str, Column] | Sequence[str] | None = None,
                        count_copies: bool = False) -> DataFrame:
    """Merge re-sent and revised archive rows into one current row per ``conn_id``.

    The current row is the one with the latest ``ingested_at``; exact copies count
    once. Revisions with the same ``ingested_at`` are told apart by a hash of their
    features and label, then of their origin, the same way in every report. With no payload every
    column is kept, in the table's column order.
    """
    if payload is None:
        payload = [c for c in connections.columns if c != "conn_id"]
    return latest_per_key(connections, "conn_id", "ingested_at", payload, count_copies=count_copies,
                          tie_columns=archive_tie(connections, payload))


DELIVERY_ORDER = ("batch_seq", "arrived_at")


def first_deliveries(df: DataFrame, key: str, payload: Mapping[str, Column] | Sequence[str],
                     tie_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` from its first delivery: smallest ``batch_seq``, then ``arrived_at``."""
    return first_per_key(df, key, list(DELIVERY_ORDER), payload, tie_columns)
