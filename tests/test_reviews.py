"""Reviews of models and flags: against reference SQL, and on small rows worked out by hand."""

import datetime as dt
import random
import statistics

import pytest
from compare import assert_same
from conftest import scale_folder

from normfence import jobs
from normfence.layout import FEATURE_NAMES
from normfence.plans import reviews, reviews_sql
from normfence.plans.model import OutlierModel

MONDAY = dt.datetime(2026, 3, 2)


def _connections(spark, rows):
    """Rows of ``(conn_id, sensor_id, captured_at, duration, src_bytes, label)``; other features are 0."""
    others = [n for n in FEATURE_NAMES if n not in ("duration", "src_bytes")]
    fields = ", ".join(f"{n} double" for n in others)
    schema = "conn_id long, sensor_id long, captured_at timestamp, duration double, src_bytes double, label string, "
    data = [(*row, row[2], *[0.0] * len(others)) for row in rows]
    return spark.createDataFrame(data, f"{schema} ingested_at timestamp, {fields}")


@pytest.mark.parametrize(
    "job, sql, key",
    [
        (jobs.explain_outliers, reviews_sql.EXPLAIN_OUTLIERS_SQL, ["conn_id", "rank"]),
        (jobs.version_switch_job, reviews_sql.VERSION_SWITCH_SQL, ["model_name", "conn_id"]),
        (jobs.sensor_models_job, reviews_sql.SENSOR_MODELS_SQL, ["conn_id"]),
        (jobs.rolling_backtest_job, reviews_sql.ROLLING_BACKTEST_SQL, ["week_start"]),
    ],
)
def test_matches_reference_sql(spark, job, sql, key):
    folder = scale_folder("sf0.001")
    assert_same(job(spark, folder), folder, sql, key=key, rel=1e-6)


def test_reasons_name_the_farthest_features(spark):
    sds = tuple(2.0 if n == "duration" else 0.0 for n in FEATURE_NAMES)
    model = OutlierModel(FEATURE_NAMES, 9, (1.0,) * 38, sds, ((0.0,) * 38,), 1, 50.0)
    rows = _connections(spark, [(1, 1, MONDAY, 21.0, 4.0, "x"), (2, 1, MONDAY, 1.0, 1.0, "x"), (3, 1, MONDAY, None, 99.0, "x")])
    found = [tuple(r)[:6] for r in reviews.explain_outliers(rows, model).orderBy("rank").collect()]
    assert found[:2] == [(1, 1, 0, "duration", 21.0, 1.0), (1, 2, 1, "src_bytes", 4.0, 1.0)]
    assert len(found) == 3 and found[2][2] == 2  # of equal distances, the lower position


def test_sensors_do_not_affect_each_other(spark, scratch):
    normal = [(k, 1, MONDAY, float(k % 2), 0.0, "normal.") for k in range(10)]
    rows = [*normal, (20, 1, MONDAY, 9.0, 0.0, None), (30, 2, MONDAY, 5.0, 0.0, "normal."), (40, 3, MONDAY, 5.0, 0.0, "smurf.")]
    found = reviews.sensor_outliers(_connections(spark, rows), scratch).collect()
    assert [tuple(r) for r in found] == [(20, 1, None, 289.0, 1.0)]  # mean 0.5 and deviation 0.5
    assert {r["sensor_id"]: r["n_rows"] for r in spark.read.parquet(f"{scratch}/models").collect()} == {1: 10, 2: 1}
    assert [r[0] for r in spark.read.parquet(f"{scratch}/sensors_without_baseline").collect()] == [3]


def test_a_week_is_judged_by_earlier_weeks_only(spark):
    week = dt.timedelta(days=7)
    rows = [(1, 1, MONDAY, 0.0, 0.0, "normal."), (2, 1, MONDAY + week - dt.timedelta(seconds=1), 2.0, 0.0, "normal.")]
    rows += [(3, 1, MONDAY + week, 2.0, 0.0, "smurf."), (4, 1, MONDAY + week, 4.0, 0.0, "normal."), (5, 1, MONDAY + week, 9.0, 0.0, None)]
    found = [tuple(r) for r in reviews.rolling_backtest(_connections(spark, rows), top_n=1).collect()]
    assert found == [(dt.date(2026, 3, 9), 2, 1.0, 3, 2, 2, 1)]


def _weekly_rows(n_weeks):
    """Made-up traffic: every week some normal rows and an attack; the fourth week has attacks only."""
    rows, drawn = [], random.Random(7)
    for week in range(n_weeks):
        at = MONDAY + dt.timedelta(days=7 * week, hours=5)
        labels = ["smurf.", None] if week == 3 else ["normal."] * 5 + ["smurf."]
        rows += [(10 * week + i, 1, at, drawn.uniform(0, 9), 1e6 + week, label) for i, label in enumerate(labels)]
    return rows


def test_every_week_equals_a_model_of_its_own(spark):
    rows, expected = _weekly_rows(11), []
    for week in range(1, 11):
        start = MONDAY + dt.timedelta(days=7 * week)
        train = [r[3:5] for r in rows if r[2] < start and r[5] == "normal."]
        own = [r for r in rows if start <= r[2] < start + dt.timedelta(days=7)]
        fits = [(statistics.fmean(x), statistics.pstdev(x) or 1.0) for x in zip(*train)]
        score = lambda values: sum(((v - m) / s) ** 2 for v, (m, s) in zip(values, fits))
        limit = sorted(map(score, train))[-3]
        flagged = [r[5] for r in own if score(r[3:5]) > limit * (1 + 1e-9)]
        attacks = lambda labels: sum(label != "normal." for label in labels)
        expected.append((start.date(), len(train), pytest.approx(limit), len(own), attacks(r[5] for r in own), len(flagged), attacks(flagged)))
    assert [tuple(r) for r in reviews.rolling_backtest(_connections(spark, rows), top_n=3).orderBy("week_start").collect()] == expected


def test_more_weeks_take_no_more_passes(spark):
    sc, jobs_run = spark.sparkContext, []
    for n_weeks in (2, 8):
        rows = _connections(spark, _weekly_rows(n_weeks))
        sc.setJobGroup(f"backtest of {n_weeks} weeks", "")
        reviews.rolling_backtest(rows)
        jobs_run.append(len(sc.statusTracker().getJobIdsForGroup(f"backtest of {n_weeks} weeks")))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs_run[0] == jobs_run[1] > 0


def test_no_rows(spark, scratch):
    empty = _connections(spark, [])
    assert reviews.sensor_outliers(empty, scratch).count() == 0
    assert reviews.rolling_backtest(empty).count() == 0
