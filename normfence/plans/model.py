"""The outlier model: baseline scaling, centroids and a distance threshold.

A model is small (one number per feature per centroid) and is held on the driver
as plain Python values. Scoring turns it into literals inside one projection, so
constant folding removes the zero-deviation branch and the whole score runs in
generated code with no join, broadcast or Python on the row path. The same
``transform`` serves batch DataFrames and streaming DataFrames.

Stored form: one row of the model registry table
``model_id, model_name, trained_at, normal_label, feature_names, n_rows, means,
stddevs, centroids, top_n, threshold``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from normfence.functions.vectors import (
    array_features,
    array_valid,
    column_features,
    columns_valid,
    squared_distance,
    standardized,
    with_nearest,
)
from normfence.layout import DEFAULT_RESTARTS, DEFAULT_TOP_N, NORMAL_LABEL
from normfence.operators import clustering, profile, threshold
from normfence.session import materialize, small_frame

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("normal_label", T.StringType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("n_rows", T.LongType()),
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("stddevs", T.ArrayType(T.DoubleType())),
        T.StructField("centroids", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("top_n", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

REGISTRY_COLUMNS = [(f.name, f.dataType.simpleString()) for f in REGISTRY_SCHEMA.fields]

FIT_COLUMNS = ["feature_names", "n_rows", "means", "stddevs", "centroids", "top_n", "threshold"]


class EmptyBaselineError(ValueError):
    """The baseline selected for fitting has no rows."""


class InvalidBaselineError(ValueError):
    """The baseline holds missing, non-finite or wrong-width feature vectors."""


class MissingScalingError(ValueError):
    """The model carries no scaling statistics and none were supplied."""


@dataclass(frozen=True)
class OutlierModel:
    feature_names: tuple[str, ...]
    n_rows: int | None
    means: tuple[float, ...] | None
    stddevs: tuple[float, ...] | None
    centroids: tuple[tuple[float, ...], ...]
    top_n: int
    threshold: float
    model_id: int | None = None
    model_name: str | None = None
    trained_at: dt.datetime | None = None
    normal_label: str = NORMAL_LABEL

    @property
    def width(self) -> int:
        return len(self.feature_names)

    @property
    def has_scaling(self) -> bool:
        return self.means is not None and self.stddevs is not None

    # ----- scoring -------------------------------------------------------
    def standardize(self, xs: Sequence[Column]) -> list[Column]:
        if not self.has_scaling:
            raise MissingScalingError(
                f"model {self.model_name or ''} has no scaling statistics; use with_scaling() first"
            )
        return standardized(xs, self.means, self.stddevs)

    def flag(self, score: Column) -> Column:
        """Outlier when the score is strictly above the threshold."""
        return score > F.lit(float(self.threshold))

    def features_of(self, df: DataFrame, features: str | Sequence[str] | None = None) -> tuple[list[Column], Column]:
        """(per-position expressions, validity) for a feature array column or feature columns."""
        if features is None:
            features = list(self.feature_names)
        if isinstance(features, str):
            return array_features(features, self.width), array_valid(features, self.width)
        xs = column_features(features)
        return xs, columns_valid(xs)

    def score_frame(
        self,
        df: DataFrame,
        xs: Sequence[Column],
        valid: Column,
        keep: Sequence[str],
        fixed_cluster: int | None = None,
    ) -> DataFrame:
        """``keep`` columns plus ``valid``, ``cluster`` and ``score`` for raw features ``xs``.

        Standardized values, distances and the nearest centroid are computed in
        successive projections, so each is evaluated once per row. ``cluster`` and
        ``score`` are null when ``valid`` is false. With ``fixed_cluster`` the score
        is the distance to that one centroid.
        """
        zcols = [f"_z{j}" for j in range(len(xs))]
        # Rows with a missing value are masked below; reading nulls as 0 lets the
        # arithmetic skip null checks, which keeps the generated code compact.
        present = [F.coalesce(x, F.lit(0.0)) for x in xs]
        staged = df.select(*keep, valid.alias("valid"), *[z.alias(c) for z, c in zip(self.standardize(present), zcols)])
        carry = [*keep, "valid"]
        if fixed_cluster is None:
            near = with_nearest(staged, zcols, self.centroids, carry)
        else:
            dist = squared_distance([F.col(c) for c in zcols], self.centroids[fixed_cluster])
            near = staged.select(*carry, F.lit(fixed_cluster).alias("cluster"), dist.alias("score"))
        return near.select(
            *carry,
            F.when(F.col("valid"), F.col("cluster")).cast("int").alias("cluster"),
            F.when(F.col("valid"), F.col("score")).alias("score"),
        )

    def transform(self, df: DataFrame, features: str | Sequence[str] | None = None, prefix: str = "") -> DataFrame:
        """Add ``cluster``, ``score`` and ``is_outlier`` to every row of ``df``.

        ``prefix`` starts the three names, to keep the results of several models apart. Columns of
        ``df`` with the same names are replaced.

        Rows whose features are missing, non-finite or of the wrong width get null
        in all three. Runs no action, so it also works on streaming DataFrames.
        """
        xs, valid = self.features_of(df, features)
        found = {
            f"{prefix}cluster": F.col("cluster"),
            f"{prefix}score": F.col("score"),
            f"{prefix}is_outlier": F.when(F.col("valid"), self.flag(F.col("score"))),
        }
        held = {f"_held_{c}": c for c in df.columns if c not in found}
        rows = df.select("*", *[F.col(c).alias(h) for h, c in held.items()])
        scored = self.score_frame(rows, xs, valid, list(held))
        return scored.select(*[F.col(h).alias(c) for h, c in held.items()], *[v.alias(c) for c, v in found.items()])

    # ----- storage -------------------------------------------------------
    def with_scaling(self, means: Sequence[float], stddevs: Sequence[float]) -> OutlierModel:
        return replace(self, means=tuple(means), stddevs=tuple(stddevs))

    def registry_row(self) -> tuple:
        return (
            self.model_id,
            self.model_name,
            self.trained_at,
            self.normal_label,
            list(self.feature_names),
            self.n_rows,
            None if self.means is None else list(self.means),
            None if self.stddevs is None else list(self.stddevs),
            [list(c) for c in self.centroids],
            self.top_n,
            self.threshold,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The model as one registry row (exact round trip through Parquet)."""
        return small_frame(spark, [self.registry_row()], REGISTRY_COLUMNS)

    def fit_frame(self, spark: SparkSession) -> DataFrame:
        """Only the fitted fields, as one row."""
        return self.to_frame(spark).select(*FIT_COLUMNS)

    @classmethod
    def from_row(cls, row) -> OutlierModel:
        d = row.asDict()
        return cls(
            feature_names=tuple(d["feature_names"]),
            n_rows=d.get("n_rows"),
            means=None if d.get("means") is None else tuple(d["means"]),
            stddevs=None if d.get("stddevs") is None else tuple(d["stddevs"]),
            centroids=tuple(tuple(c) for c in d["centroids"]),
            top_n=int(d["top_n"]),
            threshold=float(d["threshold"]),
            model_id=d.get("model_id"),
            model_name=d.get("model_name"),
            trained_at=d.get("trained_at"),
            normal_label=d.get("normal_label") or NORMAL_LABEL,
        )


# ----- registry ------------------------------------------------------------
def current_versions(models: DataFrame) -> DataFrame:
    """One registry row per ``model_name``: latest ``trained_at``, ties to the larger ``model_id``."""
    latest = F.max(F.struct("trained_at", "model_id", *[c for c in models.columns if c not in ("trained_at", "model_id")]))
    picked = models.groupBy("model_name").agg(latest.alias("m"))
    return picked.select(*[F.col(f"m.{c}").alias(c) if c != "model_name" else F.col(c) for c in models.columns])


def load_model(models: DataFrame, model_name: str) -> OutlierModel:
    """The current version of one named model, brought to the driver (one row)."""
    rows = (
        models.where(F.col("model_name") == F.lit(model_name))
        .orderBy(F.desc("trained_at"), F.desc("model_id"))
        .limit(1)
        .collect()
    )
    if not rows:
        raise LookupError(f"no stored model named {model_name!r}")
    return OutlierModel.from_row(rows[0])


# ----- fitting -------------------------------------------------------------
def fit(
    baseline: DataFrame,
    features: str | Sequence[str],
    feature_names: Sequence[str] | None = None,
    width: int | None = None,
    top_n: int = DEFAULT_TOP_N,
    k: int = 1,
    restarts: int = DEFAULT_RESTARTS,
    seed: int = 0,
) -> OutlierModel:
    """Fit scaling statistics, centroids and the top-N threshold on ``baseline``.

    ``features`` is a list of numeric columns or the name of one array column (give
    ``width`` or ``feature_names`` for arrays). The baseline must be non-empty and
    every vector complete and finite; otherwise this raises with a clear message.

    The baseline is computed once and written as a table; then one pass computes
    the statistics (and counts invalid rows), and the threshold takes a sketch pass
    and a top-N pass. For one centroid the k-means optimum is the mean of the
    standardized rows, which is zero in every position, so no pass is needed.
    """
    if top_n < 1:
        raise ValueError(f"top_n must be at least 1, got {top_n}")
    if isinstance(features, str):
        if width is None:
            if feature_names is None:
                raise ValueError("give width or feature_names for an array feature column")
            width = len(feature_names)
        xs = array_features(features, width)
        valid = array_valid(features, width)
        names = tuple(feature_names) if feature_names is not None else tuple(f"x{j}" for j in range(width))
    else:
        xs = column_features(features)
        valid = columns_valid(xs)
        names = tuple(feature_names) if feature_names is not None else tuple(features)
        width = len(xs)

    xcols = [f"x{j}" for j in range(width)]
    base = materialize(baseline.select(valid.alias("_valid"), *[x.alias(c) for x, c in zip(xs, xcols)]), "baseline")
    stats = profile.moments(base, [F.col(c) for c in xcols], valid=F.col("_valid"))
    if stats.n_rows == 0:
        raise EmptyBaselineError("the baseline is empty: no rows to fit on")
    if stats.n_invalid:
        raise InvalidBaselineError(
            f"{stats.n_invalid} baseline rows have missing, non-finite or wrong-width features"
        )

    zcols = [f"z{j}" for j in range(width)]
    zs = standardized([F.col(c) for c in xcols], stats.means, stats.stddevs)
    z_df = base.select(*[z.alias(c) for z, c in zip(zs, zcols)])
    if k == 1:
        # The mean of the standardized baseline is (mean - mean) / sd = 0 in every position.
        centroids = (tuple(0.0 for _ in zcols),)
    else:
        z_df = materialize(z_df, "standardized")
        centroids = clustering.fit_centroids(z_df, zcols, k=k, restarts=restarts, seed=seed)
    scores = with_nearest(z_df, zcols, centroids, keep=[])
    rank = threshold.nth_largest(scores, "score", top_n)
    return OutlierModel(
        feature_names=names,
        n_rows=stats.n_rows,
        means=stats.means,
        stddevs=stats.stddevs,
        centroids=centroids,
        top_n=top_n,
        threshold=rank.threshold,
    )
