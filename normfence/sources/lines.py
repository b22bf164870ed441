"""Delivered text lines: reading them, and turning them into typed records.

A delivered line is headerless, unquoted, comma-separated text with 42 fields.
One trailing carriage return is not part of the line. A line is valid when it
splits into exactly 42 fields and the numeric fields (0 and 4-40), trimmed of
spaces, are plain finite decimal numbers. Invalid lines are kept aside with a
reason rather than failing the job.

Parsing is a single projection of built-in string functions (``split``,
``trim``, ``rlike``, ``try_cast``), so it runs in generated code and applies
unchanged to batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normfence.functions.vectors import all_finite
from normfence.layout import CATEGORICAL_FIELDS, FEATURE_FIELDS, LABEL_FIELD, N_FIELDS

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NUMBER = PLAIN_NUMBER.removeprefix("^").removesuffix(r"\z")
# All 38 numeric tokens of a record, comma-joined, each a plain decimal number.
ALL_NUMBERS = f"^{_NUMBER}(,{_NUMBER}){{{len(FEATURE_FIELDS) - 1}}}\\z"


def without_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


PARSED_COLUMNS = ["n_fields", "reason", "protocol_type", "service", "flag", "features", "label"]


def parse_lines(df: DataFrame, keep: Sequence[str], line: str = "line") -> DataFrame:
    """``keep`` columns plus the typed parts of each delivered line.

    Adds ``n_fields``, ``reason`` (null when valid, else ``field_count`` or
    ``bad_number``), ``protocol_type``, ``service``, ``flag`` (fields 1-3 as is),
    ``features`` (38 doubles, null when invalid) and ``label`` (field 41 as is,
    null when empty). Built as successive projections so that the split and each
    trimmed token are computed once per line.
    """
    split = df.select(*keep, F.split(without_trailing_cr(F.col(line)), ",", -1).alias("_fields"))
    fields = F.col("_fields")
    right_count = F.size(fields) == F.lit(N_FIELDS)
    tcols = [f"_t{k}" for k in range(len(FEATURE_FIELDS))]
    tokens = split.select(
        *keep,
        F.size(fields).cast("int").alias("n_fields"),
        *[F.when(right_count, fields[i]).alias(name) for name, i in zip(("protocol_type", "service", "flag"), CATEGORICAL_FIELDS)],
        F.when(right_count, F.nullif(fields[LABEL_FIELD], F.lit(""))).alias("label"),
        *[F.when(right_count, F.trim(fields[i])).alias(t) for t, i in zip(tcols, FEATURE_FIELDS)],
    )
    vcols = [f"_v{k}" for k in range(len(FEATURE_FIELDS))]
    carry = [*keep, "n_fields", "protocol_type", "service", "flag", "label"]
    # One regular expression checks the syntax of all numeric tokens at once: they are
    # joined with commas, which no valid token contains.
    joined = F.concat_ws(",", *[F.col(t) for t in tcols])
    values = tokens.select(
        *carry,
        *[F.col(t).try_cast("double").alias(v) for t, v in zip(tcols, vcols)],
        joined.rlike(ALL_NUMBERS).alias("_syntax_ok"),
    )
    checked = values.select(
        *carry,
        *vcols,
        (F.col("n_fields") == F.lit(N_FIELDS)).alias("_count_ok"),
        F.coalesce(F.col("_syntax_ok") & all_finite([F.col(v) for v in vcols]), F.lit(False)).alias("_numbers_ok"),
    )
    return checked.select(
        *keep,
        "n_fields",
        F.when(~F.col("_count_ok"), F.lit("field_count")).when(~F.col("_numbers_ok"), F.lit("bad_number")).alias("reason"),
        "protocol_type",
        "service",
        "flag",
        F.when(F.col("_count_ok") & F.col("_numbers_ok"), F.array(*[F.col(v) for v in vcols])).alias("features"),
        "label",
    )


def last_field(line: Column) -> tuple[Column, Column]:
    """(label, n_fields): the text after the last comma (null if none or empty) and the field count."""
    text = without_trailing_cr(line)
    fields = F.split(text, ",", -1)
    n = F.size(fields)
    label = F.when(n > F.lit(1), F.nullif(F.element_at(fields, -1), F.lit("")))
    return label, n.cast("int")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of delivered text files, one row per line, in parallel splits.

    Only a newline ends a line; one trailing carriage return is then removed, so
    a line ending in CR LF and one ending in LF read the same. Empty lines are
    kept as empty values.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(without_trailing_cr(F.col("value")).alias("value"))
