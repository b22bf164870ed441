"""Hand-worked cases: empty clusters, numbers with line breaks, missing totals, and model versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from normfence.operators.clustering import fit_centroids, refine, summarize
from normfence.plans.registry import version_changes
from normfence.sources.lines import PLAIN_NUMBER
from normfence.streaming.observations import hourly_counts


def test_no_centroid_stays_empty(spark):
    values = [0.0] * 50 + [1.0] * 30 + [2.0] * 5 + [40.0, 1e9]
    rows = spark.createDataFrame([(v,) for v in values], "z double")
    for found in (fit_centroids(rows, ["z"], k=4, restarts=2), refine(rows, ["z"], ((0.0,),) * 4)):
        clusters = summarize(rows, ["z"], found)
        assert all(c.n for c in clusters)
        for c in found:
            own = [v for v in values if min(found, key=lambda other: abs(other[0] - v)) == c]
            assert c[0] == pytest.approx(sum(own) / len(own), abs=1e-6)


def test_a_number_ends_with_its_last_digit(spark):
    tokens = spark.createDataFrame([("0.5",), ("0.5\r",), ("0.5\n",), ("-1e3",)], "t string")
    assert [r[0] for r in tokens.select(F.col("t").rlike(PLAIN_NUMBER)).collect()] == [True, False, False, True]


def test_missing_totals_are_an_error(spark, scratch):
    assert hourly_counts(spark, scratch).count() == 0
    spark.range(0).selectExpr("current_timestamp() window_start", "id n_scored", "id n_flagged").write.parquet(f"{scratch}/hourly/batches=3-3")
    with pytest.raises(ValueError, match="before 3"):
        hourly_counts(spark, scratch)


def test_version_changes(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    rows = [
        (1, "m", day(1), ["a", "b"], [1.0, 0.0], [2.0, 0.0], [[1.0, 5.0], [0.0, 0.0]]),
        (2, "m", day(2), ["a", "b"], [3.0, 1.0], [1.0, 4.0], [[-2.0, 0.0]]),
        (3, "m", day(3), ["a", "b"], None, None, [[-2.0, 1.0]]),
        (9, "other", day(1), ["a"], [0.0], [1.0], [[0.0]]),
    ]
    models = spark.createDataFrame(
        rows, "model_id long, model_name string, trained_at timestamp, feature_names array<string>, "
        "means array<double>, stddevs array<double>, centroids array<array<double>>",
    )
    found = sorted(tuple(r) for r in version_changes(models).collect())
    # version 1 restated in units of version 2: [0, 1] and [-2, -0.25]
    assert found == [
        (2, 1, "m", 0, 1, 0, "a", 2.0, -1.0, 0.0),
        (2, 1, "m", 0, 1, 1, "b", 1.0, 4.0, 0.25),
        (3, 2, "m", 0, 0, 0, "a", None, None, 0.0),
        (3, 2, "m", 0, 0, 1, "b", None, None, 1.0),
    ]


def test_more_starts_share_their_passes_over_the_rows(spark):
    rows = spark.createDataFrame([(100.0 * (i % 4) + i % 3,) for i in range(240)], "z double")
    jobs = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    found = fit_centroids(rows, ["z"], k=4, restarts=16)
    assert jobs() - before < 80
    assert sorted(c[0] for c in found) == pytest.approx([1.0, 101.0, 201.0, 301.0])
