"""Archive jobs: current rows, consistency between reports, dirty data, and plan shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import scale_folder
from normfence import jobs
from normfence.layout import FEATURE_NAMES
from normfence.operators.current import current_connections
from normfence.plans import archive
from normfence.plans.model import load_model

T0 = dt.datetime(2026, 3, 2)


def _conn(spark, rows):
    """Rows of (conn_id, minutes after T0, duration, label); the other features are 0."""
    cols = ["conn_id", "sensor_id", "captured_at", "ingested_at", "duration", "protocol_type", "service", "flag",
            *FEATURE_NAMES[1:], "label"]
    data = []
    for cid, minutes, duration, label in rows:
        data.append((cid, 1, T0, T0 + dt.timedelta(minutes=minutes), duration, "tcp", "http", "SF",
                     *([0.0] * (len(FEATURE_NAMES) - 1)), label))
    schema = ", ".join(
        f"{c} {'BIGINT' if c in ('conn_id', 'sensor_id') else 'TIMESTAMP' if c in ('captured_at', 'ingested_at') else 'STRING' if c in ('protocol_type', 'service', 'flag', 'label') else 'DOUBLE'}"
        for c in cols
    )
    return spark.createDataFrame(data, schema)


def test_latest_revision_wins_and_copies_collapse(spark):
    rows = [(1, 0, 1.0, "normal."), (1, 5, 2.0, "attack."), (1, 5, 2.0, "attack."), (2, 0, 3.0, "normal."), (2, 0, 3.0, "normal.")]
    cur = {r["conn_id"]: (r["duration"], r["label"]) for r in current_connections(_conn(spark, rows)).collect()}
    assert cur == {1: (2.0, "attack."), 2: (3.0, "normal.")}


def test_later_non_normal_revision_leaves_the_baseline(spark):
    rows = [(1, 0, 1.0, "normal."), (1, 9, 1.0, "attack."), (2, 0, 2.0, "normal."), (3, 0, float("nan"), "normal.")]
    base = archive.select_baseline(_conn(spark, rows))
    assert [r["conn_id"] for r in base.collect()] == [2]


def test_same_time_revisions_pick_the_same_row_in_every_report(spark):
    rows = [(1, 0, 1.0, "normal."), (1, 0, float("nan"), "normal."), (2, 0, 4.0, "normal."), (2, 0, 5.0, "attack.")]
    con = _conn(spark, rows)
    picks = []
    for parts in (1, 3, 8):
        df = con.repartition(parts)
        full = {r["conn_id"]: (repr(r["duration"]), r["label"]) for r in current_connections(df).collect()}
        picks.append(full)
        counts = archive.record_count(df).first()
        valid = sum(1 for d, _ in full.values() if d != "nan")
        normal = sum(1 for d, label in full.values() if d != "nan" and label == "normal.")
        assert (counts["n_valid"], counts["n_baseline"]) == (valid, normal)
    assert picks[0] == picks[1] == picks[2]


def test_reports_agree_on_dirty_data(spark):
    folder = scale_folder("odd")
    counts = jobs.record_count(spark, folder).first()
    scored = jobs.outlier_counts(spark, folder).first()
    summary = jobs.detection_summary(spark, folder).first()
    by_label = jobs.detection_by_label(spark, folder).agg(F.sum("n"), F.sum("n_flagged")).first()
    by_sensor = jobs.outliers_by_sensor(spark, folder).agg(F.sum("n_scored"), F.sum("n_flagged"), F.sum("n_true")).first()
    assert counts["n_valid"] == scored["n_scored"] == summary["n_scored"] == by_label[0] == by_sensor[0]
    assert scored["n_flagged"] == summary["n_flagged"] == by_label[1] == by_sensor[1]
    assert scored["n_true"] == summary["true_pos"] == by_sensor[2]
    assert summary["true_pos"] + summary["false_pos"] == summary["n_flagged"]
    assert summary["true_pos"] + summary["false_neg"] == summary["n_attack"]
    assert jobs.select_baseline(spark, folder).count() == counts["n_baseline"]


def test_fit_does_not_depend_on_partitioning(spark):
    con = spark.read.parquet(f"{scale_folder('odd')}/connections.parquet")
    a = archive.fit_baseline_model(con.repartition(1))
    b = archive.fit_baseline_model(con.repartition(9, "sensor_id"))
    assert a.n_rows == b.n_rows
    for x, y in zip(a.means + a.stddevs + (a.threshold,), b.means + b.stddevs + (b.threshold,)):
        assert x == pytest.approx(y, rel=1e-9, abs=1e-12)


def test_threshold_laws(spark):
    folder = scale_folder("sf0.01")
    sweep = jobs.threshold_sweep(spark, folder).orderBy("top_n").collect()
    thresholds = [r["threshold"] for r in sweep]
    flagged = [r["n_flagged"] for r in sweep]
    assert thresholds == sorted(thresholds, reverse=True)
    assert flagged == sorted(flagged)
    fitted = jobs.fit_model(spark, folder).first()
    detected = jobs.fit_and_detect(spark, folder)
    normal_flagged = detected.where(F.col("label") == "normal.").count()
    assert normal_flagged <= fitted["top_n"] - 1


def test_feature_statistics_are_exact_for_constant_and_flag_features(spark):
    folder = scale_folder("sf0.01")
    sums = {r["name"]: r["value"] for r in jobs.feature_sums(spark, folder).collect()}
    squares = {r["name"]: r["value"] for r in jobs.feature_sum_squares(spark, folder).collect()}
    deviations = {r["name"]: r["value"] for r in jobs.feature_stddevs(spark, folder).collect()}
    assert squares["logged_in"] == sums["logged_in"]
    assert deviations["num_outbound_cmds"] == 0.0


def test_scoring_plan_has_no_python_and_one_shuffle(spark):
    folder = scale_folder("sf0.001")
    model = load_model(spark.read.parquet(f"{folder}/models.parquet"), "edge_baseline")
    df = archive.outlier_counts(spark.read.parquet(f"{folder}/connections.parquet"), model)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert plan.count("hashpartitioning(conn_id") == 1


def test_top_n_uses_bounded_top_k(spark):
    df = spark.range(100).select(F.col("id").cast("double").alias("v"))
    plan = df.orderBy(F.desc("v")).limit(5).agg(F.min("v"))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_approx_quantiles_meet_the_rank_bound(spark):
    import math

    folder = scale_folder("sf0.01")
    baseline = [r["features"] for r in jobs.select_baseline(spark, folder).collect()]
    n = len(baseline)
    e = 0.001 * n
    for row in jobs.approx_feature_quantiles(spark, folder).collect():
        values = sorted(v[row["feature_pos"]] for v in baseline)
        for p, q in ((0.5, row["q50"]), (0.9, row["q90"]), (0.99, row["q99"])):
            r = math.ceil(p * n)
            below = sum(1 for v in values if v < q)
            at_or_below = sum(1 for v in values if v <= q)
            assert q in values
            assert below <= r - 1 + e and at_or_below >= r - e


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_threshold_meets_the_rank_bound(spark, scale):
    folder = scale_folder(scale)
    model = load_model(spark.read.parquet(f"{folder}/models.parquet"), "edge_baseline")
    con = spark.read.parquet(f"{folder}/connections.parquet")
    scores = [r["score"] for r in archive._baseline_scores(con, model, FEATURE_NAMES).collect()]
    got = jobs.approx_top_n_threshold(spark, folder).first()
    n, top_n = len(scores), got["top_n"]
    e = max(1, 0.001 * n)
    assert got["n_baseline"] == n and got["threshold"] in scores
    assert sum(1 for s in scores if s > got["threshold"]) <= top_n + e
    assert sum(1 for s in scores if s >= got["threshold"]) >= min(top_n, n) - e


def test_mean_baseline_score_counts_the_non_constant_features(spark):
    con = spark.read.parquet(f"{scale_folder('sf0.01')}/connections.parquet")
    model = archive.fit_baseline_model(con)
    base = archive.baseline_rows(con)
    scored = model.transform(base, list(FEATURE_NAMES))
    mean_score = scored.agg(F.avg("score")).first()[0]
    assert mean_score == pytest.approx(sum(1 for s in model.stddevs if s != 0), rel=1e-9)


def test_row_numbers_are_consecutive_across_partitions(spark):
    from normfence.operators.ordering import number_rows

    rows = [(i % 7, f"k{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "a INT, b STRING").repartition(5)
    numbered = number_rows(df, [F.asc("a"), F.asc("b")], "n").collect()
    expected = sorted(rows)
    got = sorted((r["n"], r["a"], r["b"]) for r in numbered)
    assert [g[0] for g in got] == list(range(1, 201))
    assert [(g[1], g[2]) for g in got] == expected


def test_fitted_centroids_obey_the_k_means_laws(spark):
    import numpy as np

    folder = scale_folder("sf0.01")
    rows = jobs.fit_centroids(spark, folder).orderBy("cluster").collect()
    base = np.array([r["features"] for r in jobs.select_baseline(spark, folder).collect()])
    means, sds = base.mean(axis=0), base.std(axis=0)
    z = (base - means) / np.where(sds == 0, 1.0, sds)
    centroids = np.array([r["centroid"] for r in rows])
    d = ((z[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    assert [r["cluster"] for r in rows] == list(range(jobs.SEGMENT_K))
    assert sum(r["n"] for r in rows) == len(base)
    for r in rows:
        members = z[nearest == r["cluster"]]
        assert r["n"] == len(members) > 0
        assert np.allclose(members.mean(axis=0), r["centroid"], atol=1e-6)
        assert r["cost"] == pytest.approx(d[nearest == r["cluster"], r["cluster"]].sum(), rel=1e-6)


def test_command_line_runner_writes_the_job_result(spark, scratch):
    from normfence.cli import available_jobs, main

    assert "fit_and_detect" in available_jobs()
    out = f"{scratch}/counts"
    assert main(["outlier_counts", scale_folder("sf0.001"), out]) == 0
    written = spark.read.parquet(out).first()
    assert written.asDict() == jobs.outlier_counts(spark, scale_folder("sf0.001")).first().asDict()


def test_current_rows_match_a_brute_force_pick(spark):
    import random

    rng = random.Random(5)
    rows = []
    for cid in range(300):
        versions = rng.sample(range(1, 50), rng.choice([1, 1, 1, 2, 3]))
        for minutes in versions:
            duration = rng.choice([0.0, 1.0, 7.5, float("nan"), None])
            label = rng.choice(["normal.", "normal", None, "synstorm."])
            copies = rng.choice([1, 1, 2])
            rows.extend([(cid, minutes, duration, label)] * copies)
    rng.shuffle(rows)
    con = _conn(spark, rows).repartition(6)
    latest = {}
    for cid, minutes, duration, label in rows:
        if cid not in latest or minutes > latest[cid][0]:
            latest[cid] = (minutes, duration, label)
    got = {r["conn_id"]: (r["ingested_at"], r["duration"], r["label"]) for r in current_connections(con).collect()}
    assert set(got) == set(latest)
    for cid, (minutes, duration, label) in latest.items():
        g_at, g_duration, g_label = got[cid]
        assert g_at == T0 + dt.timedelta(minutes=minutes) and g_label == label
        assert repr(g_duration) == repr(duration)
    counts = archive.record_count(con).first()
    valid = [v for v in latest.values() if v[1] is not None and v[1] == v[1]]
    assert counts["n_rows"] == len(rows) and counts["n_connections"] == len(latest)
    assert counts["n_valid"] == len(valid)
    assert counts["n_baseline"] == sum(1 for v in valid if v[2] == "normal.")


def test_cluster_inspection_writes_centroids_and_report(spark, scratch):
    con = spark.read.parquet(f"{scale_folder('sf0.01')}/connections.parquet")
    counts = archive.inspect_clusters(con, scratch).collect()
    assert [(r["cluster"], r["label"]) for r in counts] == [(0, "normal.")]
    n = counts[0]["n"]
    centroids = spark.read.parquet(f"{scratch}/centroids").orderBy("feature_pos").collect()
    assert [r["feature_name"] for r in centroids] == list(FEATURE_NAMES)
    assert all(abs(r["value"]) < 1e-9 for r in centroids)
    report = spark.read.parquet(f"{scratch}/report").collect()
    assert [(r["line_no"], r["line"]) for r in report] == [(1, "0" + "normal.".rjust(18) + str(n).rjust(8))]


def test_preview_merges_only_the_connections_it_shows(spark, monkeypatch):
    rows = [(None, 0, 9.0, "normal."), *[(cid, minutes, float(minutes), None) for cid in range(50) for minutes in (1, 2, 2)]]
    merged = []
    monkeypatch.setattr(archive, "current_connections", lambda con, *args: merged.append(con.count()) or current_connections(con, *args))
    shown = archive.preview(_conn(spark, rows), 3).collect()
    assert [(r["conn_id"], r["features"][0], r["label"]) for r in shown] == [(None, 9.0, "normal."), (0, 2.0, None), (1, 2.0, None)]
    assert merged == [7]
