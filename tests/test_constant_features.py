"""A feature that never changes must not count in scores, however its rows are spread over tasks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from normfence.layout import FEATURE_NAMES
from normfence.operators.profile import feature_totals
from normfence.plans import observations, reviews
from normfence.plans.model import fit

MONDAY = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def rows(spark):
    """22 rows in seven tasks: one feature is always 0.1, one is 0 or 1, and the rest are 0."""
    named = [F.lit(0.1 if n == "duration" else 0.0).alias(n) for n in FEATURE_NAMES if n != "src_bytes"]
    return spark.range(22).repartition(7).select(
        F.col("id").alias("conn_id"), F.lit(1).cast("long").alias("sensor_id"), F.lit(MONDAY).alias("ingested_at"),
        F.when(F.col("id") < 20, F.lit(MONDAY)).otherwise(F.lit(MONDAY + dt.timedelta(days=7))).alias("captured_at"),
        F.lit("normal.").alias("label"), (F.col("id") % 2).cast("double").alias("src_bytes"), *named,
    )


def test_fit_and_totals(rows):
    model = fit(rows, ["duration", "src_bytes"], top_n=1)
    assert (model.means, model.stddevs, model.threshold) == ((0.1, 0.5), (0.0, pytest.approx(0.5)), pytest.approx(1))
    for statistic, value in (("mean", 0.1), ("stddev", 0.0)):
        assert feature_totals(rows, [F.col("duration")], ["duration"], statistic).first()["value"] == value


def test_vectors_standardized_with_their_own_statistics(rows):
    vectors = rows.select(
        F.col("conn_id").alias("obs_id"), F.lit(0).alias("batch_seq"), F.lit(MONDAY).alias("arrived_at"), "label",
        F.array(*FEATURE_NAMES).alias("features"),
    )
    zs = [r["z"] for r in observations.standardize_fit(vectors).collect()]
    assert {z[0] for z in zs} == {0.0} and all(abs(z[1]) == pytest.approx(1) for z in zs)


def test_models_per_sensor_and_week(rows, scratch):
    reviews.sensor_outliers(rows, scratch).count()
    model = rows.sparkSession.read.parquet(f"{scratch}/models").first()
    assert (model["means"][0], model["stddevs"][0], model["threshold"]) == (0.1, 0.0, pytest.approx(1))
    (week,) = reviews.rolling_backtest(rows).collect()
    assert (week["n_train"], week["n_scored"], week["threshold"]) == (20, 2, pytest.approx(1))
