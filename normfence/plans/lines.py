"""Jobs over delivered text lines: ingest, quarantine, label split and training.

Delivery is at-least-once: a line may arrive again with the same ``line_id``.
Each ``line_id`` counts once, from its first delivery (smallest ``batch_seq``,
then ``arrived_at``). Lines are parsed before the shuffle that picks the first
delivery, so the shuffle carries typed values, not raw text.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normfence.layout import DEFAULT_TOP_N, FEATURE_NAMES, NORMAL_LABEL
from normfence.operators.current import DELIVERY_ORDER, TIE, first_deliveries, pick_rows, row_hash
from normfence.plans.archive import is_normal
from normfence.plans.model import OutlierModel, fit
from normfence.session import materialize
from normfence.sources.lines import PARSED_COLUMNS, last_field, parse_lines

RECORD_COLUMNS = ["line_id", "sensor_id", "batch_seq", "protocol_type", "service", "flag", "features", "label"]
QUARANTINE_COLUMNS = ["line_id", "batch_seq", "reason", "n_fields"]


def first_parsed_lines(lines: DataFrame) -> DataFrame:
    """One parsed row per ``line_id``, from its first delivery."""
    keep = ["line_id", "sensor_id", *DELIVERY_ORDER, TIE]
    prepared = lines.select("line_id", "sensor_id", *DELIVERY_ORDER, row_hash(lines, ["line"]).alias(TIE), "line")
    parsed = parse_lines(prepared, keep)
    return pick_rows(parsed, "line_id", list(DELIVERY_ORDER), ["sensor_id", "batch_seq", *PARSED_COLUMNS], latest=False)


def records(parsed: DataFrame) -> DataFrame:
    """Typed records of the valid parsed lines."""
    return parsed.where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid parsed lines with their reason and field count."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_records(lines: DataFrame) -> DataFrame:
    """One typed record per valid ``line_id``, from its first delivery."""
    return records(first_parsed_lines(lines))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """One row per invalid ``line_id`` (first delivery): ``line_id, batch_seq, reason, n_fields``."""
    return quarantined(first_parsed_lines(lines))


def split_label(lines: DataFrame, normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Per ``line_id`` (first delivery): trailing label, field count and whether the label is normal."""
    label, n_fields = last_field(F.col("line"))
    first = first_deliveries(lines, "line_id", {"label": label, "n_fields": n_fields}, ["line"])
    return first.select("line_id", "label", "n_fields", is_normal(F.col("label"), normal_label).alias("is_normal"))


def ingest_to_tables(lines: DataFrame, records_path: str, quarantine_path: str) -> None:
    """Write valid records and quarantined lines as two Parquet tables.

    The parsed first deliveries are materialized once, so the input is read and
    shuffled once for both tables.
    """
    parsed = materialize(first_parsed_lines(lines))
    records(parsed).write.mode("overwrite").parquet(records_path)
    quarantined(parsed).write.mode("overwrite").parquet(quarantine_path)


def train_from_lines(
    lines: DataFrame,
    feature_names: Sequence[str] = FEATURE_NAMES,
    quarantine_path: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    normal_label: str = NORMAL_LABEL,
) -> OutlierModel:
    """Fit a one-centroid model on the valid normal lines of a delivery.

    Invalid lines are written to ``quarantine_path`` when given. An empty baseline
    raises before anything is stored.
    """
    parsed = first_parsed_lines(lines)
    if quarantine_path is not None:
        parsed = materialize(parsed, "parsed-lines")
        quarantined(parsed).write.mode("overwrite").parquet(quarantine_path)
    baseline = records(parsed).where(is_normal(F.col("label"), normal_label)).select("features")
    return fit(baseline, "features", feature_names=feature_names, top_n=top_n, k=1)


def train_and_store(
    lines: DataFrame,
    feature_names: Sequence[str],
    model_dir: str,
    quarantine_path: str,
    top_n: int = DEFAULT_TOP_N,
    normal_label: str = NORMAL_LABEL,
) -> DataFrame:
    """Training job: fit on delivered lines, quarantine bad lines, store the model as one typed row.

    Each run writes a new version folder ``<model_dir>/version=<n>`` only after
    fitting succeeded; the highest version is the current model, so a failed run
    leaves the current model in place and a finished one replaces it. Returns the
    stored row read back.
    """
    model = train_from_lines(lines, feature_names, quarantine_path, top_n, normal_label)
    spark = lines.sparkSession
    version = time.time_ns() // 1000
    path = f"{model_dir.rstrip('/')}/version={version}"
    model.fit_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def current_trained_model(spark: SparkSession, model_dir: str) -> DataFrame:
    """The model row of the highest version stored under ``model_dir``."""
    versions = spark.read.parquet(model_dir)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(latest)).drop("version")
