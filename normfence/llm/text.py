"""Column expressions on document texts, and fixed-size membership filters for large key sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Bits of one bitmap row, fixed by Spark's bitmap functions.
_BITMAP_BITS = 32768


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased. All-ASCII texts take the faster built-in ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def row_key(id_column: Column, text: Column) -> Column:
    """A 128-bit key of a document row: rows share it only when both id and text are the same.

    Null ids and texts have keys of their own, so the key joins where a plain id would drop or
    multiply rows.
    """
    return F.md5(F.concat_ws("|", F.coalesce(id_column.cast("string"), F.lit("null")), F.coalesce(text, F.lit(""))))


def membership_filter(keys: DataFrame, hashed: Column, bitmaps: int = 1024) -> DataFrame:
    """A fixed-size filter of a key set of any size: at most ``bitmaps`` rows of 4 KB.

    A key's bit is always set, and other keys may share it, so a caller must still settle the
    rows that pass. Its size bound does not depend on the data, which makes it safe to broadcast.
    """
    slot = F.pmod(hashed, F.lit(bitmaps * _BITMAP_BITS)) + 1
    return (
        keys.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("filter_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("filter_bits"))
    )


def mark_members(rows: DataFrame, members: DataFrame, hashed: Column, name: str, bitmaps: int = 1024) -> DataFrame:
    """``rows`` with a boolean column ``name``: false only if the key is surely not in ``members``."""
    slot = F.pmod(hashed, F.lit(bitmaps * _BITMAP_BITS))
    keyed = rows.withColumn("filter_slot", slot).withColumn(
        "filter_bucket", F.bitmap_bucket_number(F.col("filter_slot") + 1)
    )
    position = F.col("filter_slot") % _BITMAP_BITS
    byte = F.conv(F.hex(F.substring("filter_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.floor(byte / F.pow(F.lit(2.0), (position % 8).cast("double"))) % 2 == 1
    return (
        keyed.join(F.broadcast(members), "filter_bucket", "left")
        .withColumn(name, F.coalesce(bit, F.lit(False)))
        .drop("filter_slot", "filter_bucket", "filter_bits")
    )


def without(rows: DataFrame, names: Sequence[str]) -> list[str]:
    """The columns of ``rows`` other than ``names``."""
    return [c for c in rows.columns if c not in set(names)]
