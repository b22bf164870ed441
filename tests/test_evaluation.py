"""Choosing models and counting connections in time, against brute-force versions on small made-up rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from normfence.layout import FEATURE_NAMES
from normfence.plans import context, evaluation
from normfence.plans.model import REGISTRY_SCHEMA, OutlierModel

MONDAY = dt.datetime(2026, 3, 2)
AT = lambda seconds: MONDAY + dt.timedelta(seconds=seconds)


def _connections(spark, rows):
    """Rows of ``(conn_id, sensor_id, seconds, duration, src_bytes, label, service)``; other features are 0."""
    others = [n for n in FEATURE_NAMES if n not in ("duration", "src_bytes")]
    schema = "conn_id long, sensor_id long, captured_at timestamp, duration double, src_bytes double, label string, service string"
    data = [(c, s, AT(at), *rest) for c, s, at, *rest in rows]
    return spark.createDataFrame(data, schema).select(
        "*", F.col("captured_at").alias("ingested_at"), *[F.lit(0.0).alias(n) for n in others],
        F.lit("tcp").alias("protocol_type"), F.lit(None).cast("string").alias("flag"),
    )


def _model(threshold=1.0, model_id=1, name="m", trained=0, scale=1.0):
    """Scores a connection by the square of ``src_bytes / scale``."""
    at = FEATURE_NAMES.index("src_bytes")
    stddevs = [scale if j == at else math.inf for j in range(len(FEATURE_NAMES))]
    zeros = (0.0,) * len(FEATURE_NAMES)
    return OutlierModel(FEATURE_NAMES, 1, zeros, tuple(stddevs), (zeros,), 1, threshold, model_id, name, AT(trained))


def test_versions_equal_a_count_of_all_pairs(spark, scratch):
    drawn = random.Random(1)
    rows = [(i, 1, 0, 0.0, float(drawn.randrange(6)), drawn.choice(["normal.", "normal.", "x", None]), "a") for i in range(80)]
    models = spark.createDataFrame([_model().registry_row(), _model(model_id=2, scale=-2.0).registry_row()], REGISTRY_SCHEMA)
    found = {r["model_id"]: r for r in evaluation.compare_versions(_connections(spark, rows), models, scratch).collect()}
    for model_id, scale in ((1, 1.0), (2, 2.0)):
        scored = [((r[4] / scale) ** 2, r[5] != "normal.") for r in rows]
        attacks, normals = [s for s, bad in scored if bad], [s for s, bad in scored if not bad]
        auc = sum((a > n) + (a == n) / 2 for a, n in product(attacks, normals)) / len(attacks) / len(normals)
        precision = lambda least: sum(a >= least for a in attacks) / sum(s >= least for s, _ in scored)
        f1 = lambda t: 2 * sum(a > t for a in attacks) / (sum(s > t for s, _ in scored) + len(attacks))
        got = found[model_id]
        assert got["roc_auc"] == pytest.approx(auc) and got["avg_precision"] == pytest.approx(sum(map(precision, attacks)) / len(attacks))
        assert got["best_f1"] == pytest.approx(max(f1(t) for t in [-1, *(s for s, _ in scored)])) == pytest.approx(f1(got["best_threshold"]))
    curves = spark.read.parquet(f"{scratch}/curves")
    assert curves.count() == 12 and curves.agg(F.max("recall"), F.max("false_positive_rate")).first() == (1.0, 1.0)


def test_a_version_stored_twice_keeps_its_measures(spark, scratch):
    rows = _connections(spark, [(i, 1, 0, 0.0, float(i % 5), "x" if i % 3 else "normal.", "a") for i in range(30)])
    once = spark.createDataFrame([_model().registry_row()], REGISTRY_SCHEMA)
    (expected,) = evaluation.compare_versions(rows, once, f"{scratch}/once").collect()
    assert evaluation.compare_versions(rows, once.union(once), f"{scratch}/twice").collect() == [expected, expected]
    assert spark.read.parquet(f"{scratch}/twice/curves").agg(F.max("recall"), F.max("false_positive_rate")).first() == (1.0, 1.0)


def test_totals_do_not_read_the_steps_again(spark, scratch):
    steps, current = f"{scratch}/steps", f"{scratch}/current"
    spark.createDataFrame([(1, 2.0, 1, 0, 0), (1, 1.0, 1, 2, 0)], "model_id long, score double, attacks long, normals long, part int").write.parquet(steps)
    spark.createDataFrame([(False,), (False,), (True,), (True,)], "normal boolean").write.parquet(current)
    models = spark.createDataFrame([(1,)], "model_id long")
    curves = evaluation._curves(spark.read.parquet(steps), spark.read.parquet(current), models)
    found = curves.orderBy("score").select("score", "false_positive_rate", "precision", "recall").collect()
    assert [tuple(r) for r in found] == [(1.0, 1.0, 0.5, 1.0), (2.0, 0.0, 1.0, 0.5)]
    plan = curves._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Relation " in line and "attacks#" in line for line in plan) == 2


def test_versions_without_attacks(spark, scratch):
    models = spark.createDataFrame([_model().registry_row()], REGISTRY_SCHEMA)
    (row,) = evaluation.compare_versions(_connections(spark, [(1, 1, 0, 0.0, 1.0, "normal.", "a")]), models, scratch).collect()
    assert tuple(row) == (1, "m", None, None, None, None)


def test_subtotals_are_not_nulls(spark):
    rows = [(i, 1, 0, 0.0, float(i % 3), "x", [None, "a", "a ", "A"][i % 4]) for i in range(24)]
    found = [tuple(r) for r in evaluation.flag_rates(_connections(spark, rows), _model()).collect()]
    expected = []
    for fields in product([True, False], repeat=3):
        key = lambda r: tuple(v if used else None for v, used in zip(("tcp", r[6], None), fields))
        n, flagged = Counter(map(key, rows)), Counter(key(r) for r in rows if r[4] > 1)
        expected += [(*fields, *k, n[k], flagged[k], flagged[k] / n[k]) for k in n]
    assert Counter(found) == Counter(expected)


def test_more_centroids_never_cost_more(spark):
    drawn = random.Random(6)
    rows = [(i, 1, 0, drawn.gauss(20 * (i % 5), 1), drawn.gauss(0, 1), "normal.", "a") for i in range(200)]
    rows += [(900, 1, 0, 4000.0, 0.0, "x", "a"), (901, 1, 0, 41.0, 0.0, None, "a")]
    found = sorted(evaluation.compare_cluster_counts(_connections(spark, rows), top_n=1, restarts=2).collect())
    costs = [r["cost"] for r in found]
    assert [r["k"] for r in found] == [len(r["centroids"]) for r in found] == [1, 2, 4, 8]
    assert costs == sorted(costs, reverse=True) and costs[0] == pytest.approx(400) and costs[3] < 150
    assert all((r["n_flagged"], r["n_true"]) == (1, 1) for r in found)


def _timed(seed):
    drawn = random.Random(seed)
    hour = 3600
    times = [drawn.choice([0, 10, hour, 2 * hour, 24 * hour, 24 * hour + 10, drawn.randrange(30 * hour)]) for _ in range(150)]
    durations = [None, math.nan, math.inf, -5.0, 0.0, 10.0, 0.5, float(hour), 26.0 * hour, 1e300]
    return [(i, drawn.choice([1, 1, 1, 2]), t, drawn.choice(durations[: 9 + (i == 7)]), drawn.choice([0.0, 3.0]), "x", "a") for i, t in enumerate(times)]


def _end(row):
    usable = row[3] is not None and math.isfinite(row[3]) and row[3] > 0
    return row[2] + (row[3] if usable else 0)


def test_peak_load_equals_brute_force(spark):
    rows, sensors = _timed(3), defaultdict(list)
    for r in rows:
        sensors[r[1]].append(r)
    expected = []
    for sensor, own in sensors.items():
        peak, earlier = max((sum(o[2] <= r[2] <= _end(o) for o in own), -r[2]) for r in own)
        expected.append((sensor, len(own), peak, AT(-earlier)))
    assert sorted(map(tuple, context.peak_load(_connections(spark, rows)).collect())) == sorted(expected)


def test_alert_context_equals_brute_force(spark):
    rows = _timed(4)
    alerts = [r for r in rows if r[4] > 1 and r[3] is not None and math.isfinite(r[3])]
    expected = []
    for c, s, t, _, score, *_ in alerts:
        own = [r for r in rows if r[1] == s]
        hour, day = (sum(t - back < r[2] <= t for r in own) for back in (3600, 86400))
        before = [r[2] for r in alerts if r[1] == s and r[2] < t]
        opened = sum(r[2] <= t <= _end(r) for r in own)
        expected.append((c, s, AT(t), score**2, opened, hour, day, 24 * hour / day, AT(max(before)) if before else None))
    assert sorted(map(tuple, context.alert_context(_connections(spark, rows), _model()).collect())) == sorted(expected)


def test_rows_get_the_version_in_force(spark):
    rows = _timed(5)
    versions = [_model(model_id=i, trained=t, scale=float(i)) for i, t in ((4, 10), (2, 3600), (3, 3600), (5, 90000))]
    others = [_model(model_id=9, name="other", trained=0), OutlierModel(FEATURE_NAMES, None, None, None, _model().centroids, 1, 1.0, 8, "m", AT(20))]
    models = spark.createDataFrame([m.registry_row() for m in versions + others], REGISTRY_SCHEMA)
    found = {r["conn_id"]: (r["model_id"], r["score"]) for r in context.score_in_force(_connections(spark, rows), models, "m").collect()}
    expected = {}
    for c, _, t, duration, size, *_ in rows:
        if duration is not None and math.isfinite(duration):
            known = max(((m.trained_at, m.model_id) for m in versions if m.trained_at <= AT(t)), default=(None, None))[1]
            expected[c] = (known, known and (size / known) ** 2)
    assert found == expected
