"""The model registry: versions, legacy text form, centroid listing.

The registry is a Parquet table with one row per trained model version. Several
versions share a ``model_name``; the latest ``trained_at`` (ties: larger
``model_id``) is current. New versions are appended, never overwritten.

Legacy model files hold one line: 38 centroid coordinates then the threshold,
comma-separated, either bracketed (``[c0,...,c37],t``) or plain (``c0,...,t``).
They carry no scaling statistics.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normfence.layout import NORMAL_LABEL, WIDTH
from normfence.plans.model import REGISTRY_SCHEMA, OutlierModel, current_versions
from normfence.sources.lines import PLAIN_NUMBER


def model_versions(models: DataFrame) -> DataFrame:
    """The current version of every model and what scoring needs from it."""
    cur = current_versions(models)
    return cur.select(
        "model_name",
        "model_id",
        "trained_at",
        F.size("centroids").cast("int").alias("k"),
        F.size("feature_names").cast("int").alias("width"),
        "top_n",
        "threshold",
        (F.col("means").isNotNull() & F.col("stddevs").isNotNull()).alias("has_scaling"),
    )


def list_centroids(models: DataFrame) -> DataFrame:
    """Every centroid coordinate of every stored model as ``(model_id, cluster, feature_pos, feature_name, value)``."""
    per_cluster = models.select("model_id", "feature_names", F.posexplode("centroids").alias("cluster", "centroid"))
    per_value = per_cluster.select(
        "model_id", "feature_names", "cluster", F.posexplode("centroid").alias("feature_pos", "value")
    )
    return per_value.select(
        "model_id",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("feature_pos").cast("int").alias("feature_pos"),
        F.try_element_at("feature_names", F.col("feature_pos") + 1).alias("feature_name"),
        "value",
    )


def version_changes(models: DataFrame) -> DataFrame:
    """How each version of a model differs from the one before it, per centroid and feature.

    Versions are ordered by ``trained_at``, then ``model_id``. Older centroids are restated in the
    newer version's units and matched to the nearest one. Without scaling statistics on both sides,
    centroids are compared as stored and the changes of means and deviations are null.
    """
    fields = ["model_id", "means", "stddevs", "centroids"]
    order = Window.partitionBy("model_name").orderBy("trained_at", "model_id")
    versions = models.withColumn("old", F.lag(F.struct(*fields)).over(order)).where("old is not null")
    scaled = [F.col(f"{side}{name}").isNotNull() for side in ("", "old.") for name in ("means", "stddevs")]
    both_scaled = scaled[0] & scaled[1] & scaled[2] & scaled[3]

    def unit(deviations: str, at: Column) -> Column:
        value = F.get(F.col(deviations), at)
        return F.when(value == 0, 1.0).otherwise(value)

    def restated(value: Column, at: Column) -> Column:
        raw = value * unit("old.stddevs", at) + F.get(F.col("old.means"), at)
        return (raw - F.get(F.col("means"), at)) / unit("stddevs", at)

    older = F.when(both_scaled, F.transform("old.centroids", lambda c: F.transform(c, restated))).otherwise(
        F.col("old.centroids")
    )
    clusters = versions.select("*", older.alias("older"), F.posexplode("centroids").alias("cluster", "centroid"))
    distances = F.transform(
        "older",
        lambda c: F.aggregate(
            F.zip_with(c, F.col("centroid"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d
        ),
    )
    matched = clusters.withColumn("distances", distances).withColumn(
        "prev_cluster", (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
    )
    values = matched.select("*", F.posexplode("centroid").alias("feature_pos", "value"))
    at = F.col("feature_pos")
    change = lambda name: F.when(both_scaled, F.get(F.col(name), at) - F.get(F.col(f"old.{name}"), at))
    return values.select(
        "model_id",
        F.col("old.model_id").alias("prev_model_id"),
        "model_name",
        F.col("cluster").cast("int").alias("cluster"),
        "prev_cluster",
        at.cast("int").alias("feature_pos"),
        F.get(F.col("feature_names"), at).alias("feature_name"),
        change("means").alias("mean_change"),
        change("stddevs").alias("stddev_change"),
        (F.col("value") - F.get(F.get(F.col("older"), F.col("prev_cluster")), at)).alias("centroid_change"),
    )


def import_text_models(model_lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Legacy one-line model files into ``(file_name, centroid, threshold, ok)``.

    Only a file's line with the smallest ``line_no`` counts. It is trimmed of
    spaces and line breaks; a leading ``[`` and the first ``]`` are removed; the
    rest must be exactly ``width + 1`` plain finite decimal numbers.
    """
    first = model_lines.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("first"))
    text = F.expr("trim(BOTH ' \\r\\n' FROM first.line)")
    # Drop the leading bracket, then the first closing bracket after it, if any.
    after_bracket = F.regexp_replace(F.expr("substring(trim(BOTH ' \\r\\n' FROM first.line), 2)"), r"^([^\]]*)\]", "$1")
    unbracketed = F.when(text.startswith("["), after_bracket).otherwise(text)
    parts = F.split(unbracketed, ",", -1)
    numbers = F.transform(parts, lambda p: p.try_cast("double"))
    ok = (
        (F.size(parts) == F.lit(width + 1))
        & F.forall(parts, lambda p: p.rlike(PLAIN_NUMBER))
        & F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    )
    ok = F.coalesce(ok, F.lit(False))
    return first.select(
        "file_name",
        F.when(ok, F.slice(numbers, 1, width)).alias("centroid"),
        F.when(ok, F.element_at(numbers, -1)).alias("threshold"),
        ok.alias("ok"),
    )


def export_text_models(models: DataFrame) -> DataFrame:
    """Each stored model's first centroid and threshold as one legacy line ``[c0,...],t``.

    Numbers are written in Java's round-trip decimal form, so reading
    the line back gives the same doubles bit for bit.
    """
    coords = F.array_join(F.transform(F.col("centroids")[0], lambda v: v.cast("string")), ",")
    line = F.concat(F.lit("["), coords, F.lit("],"), F.col("threshold").cast("string"))
    return models.select("model_id", line.alias("line"))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """All versions stored under a registry folder; none where nothing has been stored yet."""
    try:
        return spark.read.schema(REGISTRY_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in REGISTRY_SCHEMA])


def append_version(
    spark: SparkSession,
    registry_path: str,
    model: OutlierModel,
    model_name: str,
    normal_label: str = NORMAL_LABEL,
    trained_at: dt.datetime | None = None,
) -> OutlierModel:
    """Store ``model`` as a new version of ``model_name``; earlier versions stay as they are.

    The new ``model_id`` is random, so trainings that finish together do not share one. The row is
    written by one append job: Spark's file commit makes the new file visible only
    when the job succeeds, so a failed run leaves the registry unchanged.
    """
    when = trained_at or dt.datetime.now(dt.timezone.utc)
    stored = OutlierModel(
        feature_names=model.feature_names,
        n_rows=model.n_rows,
        means=model.means,
        stddevs=model.stddevs,
        centroids=model.centroids,
        top_n=model.top_n,
        threshold=model.threshold,
        model_id=uuid.uuid4().int >> 65,
        model_name=model_name,
        trained_at=when,
        normal_label=normal_label,
    )
    stored.to_frame(spark).coalesce(1).write.mode("append").parquet(registry_path)
    return stored
