"""Exact de-duplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normfence.llm.text import lower_ascii, mark_members, membership_filter
from normfence.session import materialize


def exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_chars: int = 128,
    extras: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; the largest id of a group stays.

    Only lengths and hashed prefixes are compared first. The full text is lower-cased and hashed
    only where another text has the same length and prefix. Texts never cross the network, and a
    group of any size is reduced to one row per task before the shuffle.

    Returns one row per input row: ``id``, ``keep_id``, ``group_size``, ``kept`` and the ``extras``
    (expressions on the columns of ``docs``). A null text counts as empty, so null and empty texts
    form one group. Null ids sort below all others. If rows of one group repeat the largest id,
    exactly one of them is kept. An empty input gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    length = F.octet_length(text)
    prefix = F.xxhash64(lower_ascii(F.substring(text, 1, prefix_chars)))

    sketch = materialize(docs.select(length.alias("length"), prefix.alias("prefix")), "copy-sketch")
    lengths = membership_filter(sketch.groupBy("length").count().where("count > 1"), F.xxhash64("length"))
    same_length = mark_members(sketch, lengths, F.xxhash64("length"), "same_length").where("same_length")
    suspects = same_length.groupBy("length", "prefix").count().where("count > 1")
    filter_rows = membership_filter(suspects, F.xxhash64("length", "prefix"))

    extras = dict(extras or {})
    marked = mark_members(docs, filter_rows, F.xxhash64(length, prefix), "suspect_copy")
    hashed = materialize(
        marked.select(
            F.col(id_column).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.when(F.col("suspect_copy"), F.unhex(F.sha2(lower_ascii(text), 256))).alias("digest"),
            *[expression.alias(name) for name, expression in extras.items()],
        ),
        "copy-hashes",
    )
    groups = (
        hashed.where("digest is not null")
        .groupBy("digest")
        .agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    compared = hashed.where("digest is not null").join(groups, "digest", "left")
    alone = hashed.where("digest is null").select(
        "*", F.lit(None).cast(groups.schema["keep"].dataType).alias("keep"), F.lit(None).cast("long").alias("group_size")
    )
    return compared.unionByName(alone).select(
        "id",
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep").isNull() | (F.col("keep.row") == F.col("row"))).alias("kept"),
        *extras,
    )
