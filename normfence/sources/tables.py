"""Reading the archive's tables and the record layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normfence.layout import FEATURE_NAMES
from normfence.session import tune_batches, tune_codegen, tune_splits


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``, read with the session tuned for wide scoring code, long texts and compact files."""
    tune_codegen(spark)
    tune_batches(spark)
    tune_splits(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def feature_names_from_specs(feature_specs: DataFrame) -> tuple[str, ...]:
    """Feature column names in feature-vector order, from a record layout table.

    The feature vector holds the numeric fields in field order, so features are
    ordered by ``field_index``; a missing ``feature_pos`` does not matter. The
    layout table has one row per record field (a few dozen rows), so bringing the
    feature rows to the driver is bounded by the record width.
    """
    rows = (
        feature_specs.where(F.col("role") == F.lit("feature"))
        .select("field_index", "name")
        .dropDuplicates(["field_index"])
        .orderBy("field_index")
        .collect()
    )
    return tuple(r["name"] for r in rows)


def layout_feature_names(spark: SparkSession, folder: str | None = None) -> tuple[str, ...]:
    """Feature names from ``<folder>/feature_specs.parquet``, or the built-in layout."""
    if folder is None:
        return FEATURE_NAMES
    return feature_names_from_specs(read_table(spark, folder, "feature_specs"))
