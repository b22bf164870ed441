"""Jobs over the scoring stream's observations: labelled raw feature vectors.

An observation may be delivered more than once; each ``obs_id`` counts once, from
its first delivery (smallest ``batch_seq``, then ``arrived_at``). A vector is
valid when it is non-null, has exactly the model width, and every element is
present and finite. Per-row work (validity, scaling, scores) happens before the
shuffle that picks the first delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normfence.functions.vectors import all_finite, array_features, array_valid, pack, standardized
from normfence.layout import WIDTH
from normfence.operators import profile
from normfence.operators.current import DELIVERY_ORDER, TIE, first_deliveries, pick_rows, row_hash
from normfence.plans.model import OutlierModel
from normfence.session import materialize

# The columns an observation's content is judged by.
OBSERVATION_CONTENT = ("features", "label")


def vector_problem(features: Column, width: int = WIDTH) -> Column:
    """Why a vector cannot be scored, or null when it can.

    The first that applies: ``null_vector``, ``wrong_width``, ``null_element``,
    ``non_finite``.
    """
    n = F.size(features)
    has_null = F.size(F.array_compact(features)) != n
    return (
        F.when(features.isNull(), F.lit("null_vector"))
        .when(n != F.lit(width), F.lit("wrong_width"))
        .when(has_null, F.lit("null_element"))
        .when(~all_finite([features[j] for j in range(width)]), F.lit("non_finite"))
    )


def feature_width(observations: DataFrame, width: int = WIDTH) -> DataFrame:
    """Over every delivered row: vector widths, missing vectors, ragged vectors and bad elements."""
    f = F.col("features")
    n = F.size(f)
    bad_element = F.when(n == F.lit(width), ~all_finite([f[j] for j in range(width)]))
    return observations.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(f.isNull()).cast("bigint").alias("n_null"),
        F.min(F.when(f.isNotNull(), n)).cast("int").alias("min_width"),
        F.max(F.when(f.isNotNull(), n)).cast("int").alias("max_width"),
        F.count_if(f.isNotNull() & (n != F.lit(width))).cast("bigint").alias("n_ragged"),
        F.count_if(F.coalesce(bad_element, F.lit(False))).cast("bigint").alias("n_bad_element"),
    )


def quarantine_bad_vectors(observations: DataFrame, width: int = WIDTH) -> DataFrame:
    """First deliveries whose vector cannot be scored: ``obs_id, batch_seq, reason, width``."""
    f = F.col("features")
    first = first_deliveries(
        observations,
        "obs_id",
        {"batch_seq": F.col("batch_seq"), "reason": vector_problem(f, width), "width": F.size(f).cast("int")},
        OBSERVATION_CONTENT,
    )
    return first.where(F.col("reason").isNotNull()).select(
        "obs_id", "batch_seq", "reason", F.when(F.col("reason") != "null_vector", F.col("width")).alias("width")
    )


def valid_first_vectors(observations: DataFrame, width: int = WIDTH, extra: tuple[str, ...] = ()) -> DataFrame:
    """``obs_id``, ``features`` and extras of valid first deliveries."""
    payload = {"valid": array_valid("features", width), "features": F.col("features")}
    payload.update({c: F.col(c) for c in extra})
    first = first_deliveries(observations, "obs_id", payload, OBSERVATION_CONTENT)
    return first.where(F.col("valid")).select("obs_id", "features", *extra)


def standardize_fit(observations: DataFrame, width: int = WIDTH) -> DataFrame:
    """Z-score valid first-delivered vectors with their own means and population deviations."""
    vectors = materialize(valid_first_vectors(observations, width))
    xs = array_features("features", width)
    stats = profile.moments(vectors, xs)
    if stats.n_rows == 0:
        return vectors.select("obs_id", F.lit(None).cast("array<double>").alias("z")).limit(0)
    return vectors.select("obs_id", pack(standardized(xs, stats.means, stats.stddevs)).alias("z"))


def _prepared(observations: DataFrame, extra: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    keep = ["obs_id", *DELIVERY_ORDER, TIE, *[c for c in extra if c not in ("obs_id", *DELIVERY_ORDER)]]
    prepared = observations.select(*[c for c in keep if c != TIE], row_hash(observations, OBSERVATION_CONTENT).alias(TIE), "features")
    return prepared, keep


def standardize_apply(observations: DataFrame, model: OutlierModel) -> DataFrame:
    """Z-score valid first-delivered vectors with the model's stored baseline statistics."""
    prepared, keep = _prepared(observations, ("label",))
    xs = array_features("features", model.width)
    zcols = [f"_z{j}" for j in range(model.width)]
    staged = prepared.select(
        *keep, array_valid("features", model.width).alias("valid"),
        *[z.alias(c) for z, c in zip(model.standardize(xs), zcols)],
    )
    packed = staged.select(*keep, "valid", F.when(F.col("valid"), pack([F.col(c) for c in zcols])).alias("z"))
    first = pick_rows(packed, "obs_id", list(DELIVERY_ORDER), ["valid", "z", "label"], latest=False)
    return first.where(F.col("valid")).select("obs_id", "z", "label")


def score_observations(observations: DataFrame, model: OutlierModel, fixed_cluster: int | None = None,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid first deliveries with ``cluster`` and ``score`` (nearest centroid, or one fixed centroid)."""
    prepared, keep = _prepared(observations, extra)
    xs = array_features("features", model.width)
    scored = model.score_frame(prepared, xs, array_valid("features", model.width), keep, fixed_cluster)
    payload = ["valid", "cluster", "score", *[c for c in extra if c not in ("obs_id",)]]
    first = pick_rows(scored, "obs_id", list(DELIVERY_ORDER), payload, latest=False)
    return first.where(F.col("valid")).select("obs_id", "cluster", "score", *[c for c in extra if c != "obs_id"])


def late_arrival_impact(observations: DataFrame, model: OutlierModel, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC capture hour: scored and flagged observations, and how many of each arrived late.

    An observation is late when it arrived more than ``late_after_seconds`` after
    it was captured. The late counts show how long results per capture hour keep
    changing after the hour has passed.
    """
    scored = score_observations(observations, model, extra=("captured_at", "arrived_at"))
    late = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("captured_at"))) > F.lit(late_after_seconds * 1_000_000)
    flagged = model.flag(F.col("score"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("captured_at")) / F.lit(3600)) * F.lit(3600))
    return scored.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scored"),
        F.count_if(flagged).cast("bigint").alias("n_flagged"),
        F.count_if(late).cast("bigint").alias("n_late"),
        F.count_if(late & flagged).cast("bigint").alias("n_late_flagged"),
    )
