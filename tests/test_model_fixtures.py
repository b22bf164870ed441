"""Hand-computed cases for fitting, scoring, thresholds and model storage."""

import math

import pytest
from pyspark.sql import functions as F

from normfence.operators.threshold import approx_nth_largest, nth_largest, sweep_thresholds
from normfence.plans.model import EmptyBaselineError, InvalidBaselineError, OutlierModel, fit
from normfence.plans.registry import export_text_models, import_text_models

BASELINE = [2, 4, 4, 4, 5, 5, 7, 9]
SCORES = [2.25, 0.25, 0.25, 0.25, 0.0, 0.0, 1.0, 4.0]


@pytest.fixture()
def baseline(spark):
    rows = [(i, float(x), 5.0, "normal.") for i, x in enumerate(BASELINE, start=1)]
    return spark.createDataFrame(rows, "id BIGINT, x0 DOUBLE, x1 DOUBLE, label STRING")


def test_statistics_centroid_and_threshold(baseline):
    model = fit(baseline, ["x0", "x1"], top_n=2)
    assert model.n_rows == 8
    assert model.means == (5.0, 5.0)
    assert model.stddevs == (2.0, 0.0)
    assert model.centroids == ((0.0, 0.0),)
    assert model.threshold == 2.25


@pytest.mark.parametrize("top_n,expected", [(1, 4.0), (2, 2.25), (3, 1.0), (4, 0.25), (5, 0.25), (6, 0.25), (2000, 0.0)])
def test_threshold_counts_repeats_separately(baseline, top_n, expected):
    assert fit(baseline, ["x0", "x1"], top_n=top_n).threshold == expected


def test_baseline_scores_in_row_order(baseline):
    model = fit(baseline, ["x0", "x1"], top_n=2)
    scored = model.transform(baseline, ["x0", "x1"]).orderBy("id")
    assert [r["score"] for r in scored.collect()] == SCORES


def test_scoring_new_rows(spark, baseline):
    model = fit(baseline, ["x0", "x1"], top_n=2)
    rows = [(11, 5.0, 5.0, "normal."), (12, 8.0, 5.0, "normal."), (13, 9.0, 5.0, "normal."),
            (14, 5.0, 8.0, "attack."), (15, 6.0, 5.0, "attack."), (16, 15.0, 5.0, "attack.")]
    new = spark.createDataFrame(rows, "id BIGINT, x0 DOUBLE, x1 DOUBLE, label STRING")
    out = {r["id"]: (r["score"], r["is_outlier"]) for r in model.transform(new, ["x0", "x1"]).collect()}
    assert out == {11: (0.0, False), 12: (2.25, False), 13: (4.0, True), 14: (9.0, True), 15: (0.25, False), 16: (25.0, True)}
    flagged = model.transform(new, ["x0", "x1"]).where("is_outlier")
    assert flagged.count() == 3
    assert flagged.where(F.col("label") != "normal.").count() == 2


def test_invalid_rows_score_null(spark, baseline):
    model = fit(baseline, ["x0", "x1"], top_n=2)
    rows = [(1, None, 5.0), (2, float("nan"), 5.0), (3, float("inf"), 5.0), (4, 9.0, 5.0)]
    new = spark.createDataFrame(rows, "id BIGINT, x0 DOUBLE, x1 DOUBLE")
    out = {r["id"]: (r["score"], r["is_outlier"]) for r in model.transform(new, ["x0", "x1"]).collect()}
    assert out[1] == (None, None) and out[2] == (None, None) and out[3] == (None, None)
    assert out[4] == (4.0, True)


def test_array_features_and_wrong_width(spark, baseline):
    model = fit(baseline.select(F.array("x0", "x1").alias("f")), "f", width=2, top_n=2)
    assert model.threshold == 2.25
    new = spark.createDataFrame([(1, [9.0, 5.0]), (2, [9.0]), (3, None), (4, [9.0, None])], "id BIGINT, f ARRAY<DOUBLE>")
    out = {r["id"]: r["score"] for r in model.transform(new, "f").collect()}
    assert out == {1: 4.0, 2: None, 3: None, 4: None}


def test_empty_baseline_fails(baseline):
    with pytest.raises(EmptyBaselineError):
        fit(baseline.where("false"), ["x0", "x1"])


def test_bad_top_n_fails(baseline):
    with pytest.raises(ValueError):
        fit(baseline, ["x0", "x1"], top_n=0)


@pytest.mark.parametrize("bad", [None, float("nan"), float("inf")])
def test_invalid_baseline_fails(spark, baseline, bad):
    extra = spark.createDataFrame([(99, bad, 5.0, "normal.")], baseline.schema)
    with pytest.raises(InvalidBaselineError):
        fit(baseline.unionByName(extra), ["x0", "x1"])


def test_one_row_baseline(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x0 DOUBLE, x1 DOUBLE")
    model = fit(one, ["x0", "x1"], top_n=2000)
    assert model.stddevs == (0.0, 0.0) and model.threshold == 0.0
    other = spark.createDataFrame([(1.0, 2.5)], "x0 DOUBLE, x1 DOUBLE")
    assert model.transform(other, ["x0", "x1"]).first()["is_outlier"] is True


def test_two_clusters(spark):
    rows = [(-7.0, -1.0), (-1.0, -7.0), (7.0, 1.0), (1.0, 7.0)]
    df = spark.createDataFrame(rows, "x0 DOUBLE, x1 DOUBLE")
    model = fit(df, ["x0", "x1"], k=2, restarts=10, top_n=1)
    got = sorted(tuple(round(v, 9) for v in c) for c in model.centroids)
    assert got == [(-0.8, -0.8), (0.8, 0.8)]
    scores = [r["score"] for r in model.transform(df, ["x0", "x1"]).collect()]
    assert all(math.isclose(s, 0.72, rel_tol=1e-9) for s in scores)
    assert math.isclose(sum(scores), 2.88, rel_tol=1e-9)


def test_tie_goes_to_lowest_cluster(spark):
    model = OutlierModel(("x0", "x1"), 4, (0.0, 0.0), (5.0, 5.0), ((-0.8, -0.8), (0.8, 0.8)), 1, 0.72)
    row = spark.createDataFrame([(0.0, 0.0)], "x0 DOUBLE, x1 DOUBLE")
    out = model.transform(row, ["x0", "x1"]).first()
    assert out["cluster"] == 0 and math.isclose(out["score"], 1.28, rel_tol=1e-12)


def test_model_round_trip(spark, baseline, scratch):
    model = fit(baseline, ["x0", "x1"], feature_names=["x0", "x1"], top_n=2)
    path = f"{scratch}/model"
    model.to_frame(spark).write.parquet(path)
    back = OutlierModel.from_row(spark.read.parquet(path).first())
    assert back == model
    row = spark.read.parquet(path).select("feature_names", "n_rows", "means", "stddevs", "centroids", "top_n", "threshold").first()
    assert row.asDict() == {"feature_names": ["x0", "x1"], "n_rows": 8, "means": [5.0, 5.0], "stddevs": [2.0, 0.0],
                            "centroids": [[0.0, 0.0]], "top_n": 2, "threshold": 2.25}


def test_text_model_both_forms(spark):
    rows = [("a.txt", 1, "[0.0,1.0E-20],2.25"), ("b.txt", 1, "0.0,1.0E-20,2.25"), ("c.txt", 1, " [0.0,1.0E-20],2.25\n"),
            ("d.txt", 1, ""), ("d.txt", 2, "0.0,1.0E-20,2.25"), ("e.txt", 1, "[0.0,1.0E-2"), ("f.txt", 1, "0.0,NA,2.25")]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")
    got = {r["file_name"]: (r["centroid"], r["threshold"], r["ok"]) for r in import_text_models(lines, width=2).collect()}
    good = ([0.0, 1e-20], 2.25, True)
    assert got["a.txt"] == good and got["b.txt"] == good and got["c.txt"] == good
    assert got["d.txt"] == (None, None, False)
    assert got["e.txt"] == (None, None, False)
    assert got["f.txt"] == (None, None, False)


def test_text_export_round_trips_bit_for_bit(spark):
    values = [0.1, -3.4e-16, 1e-20, 2.0 / 3.0, 123456789.123456789, 5e-324, 0.0]
    models = spark.createDataFrame([(1, [values], 17.0 / 7.0)], "model_id BIGINT, centroids ARRAY<ARRAY<DOUBLE>>, threshold DOUBLE")
    line = export_text_models(models).first()["line"]
    lines = spark.createDataFrame([("m", 1, line)], "file_name STRING, line_no INT, line STRING")
    back = import_text_models(lines, width=len(values)).first()
    assert back["ok"] and back["centroid"] == values and back["threshold"] == 17.0 / 7.0


def test_nth_largest_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    values = [float(rng.randint(0, 50)) for _ in range(3000)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "s DOUBLE").repartition(7)
    finite = sorted((v for v in values if v is not None), reverse=True)
    for n in (1, 2, 10, 500, 2999, 3000, 3001, 10000):
        expected = finite[n - 1] if n <= len(finite) else finite[-1]
        assert nth_largest(df, "s", n).threshold == expected
        assert nth_largest(df, "s", n).threshold == expected
    sweep = sweep_thresholds(df, "s", [1, 10, 100, 5000])
    assert [r.threshold for r in sweep] == [finite[0], finite[9], finite[99], finite[-1]]


def test_nth_largest_of_several_columns_equals_each_alone(spark):
    rows = [(float(i % 977), None if i % 3 else float(-i), 5.0, None) for i in range(5000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    for n in (1, 100, 1666, 1667, 4000):
        assert nth_largest(df, df.columns, n) == [nth_largest(df, c, n) for c in df.columns]


def test_approx_nth_largest_rank_bound(spark):
    import random

    rng = random.Random(3)
    values = [rng.random() * 100 for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "s DOUBLE").repartition(5)
    n, top_n = len(values), 2000
    result = approx_nth_largest(df, "s", top_n)
    e = max(1, 0.001 * n)
    greater = sum(1 for v in values if v > result.threshold)
    at_least = sum(1 for v in values if v >= result.threshold)
    assert result.threshold in values
    assert greater <= top_n + e and at_least >= min(top_n, n) - e


def test_legacy_model_needs_scaling_from_the_caller(spark):
    from normfence.plans.model import MissingScalingError

    legacy = OutlierModel(("x0", "x1"), None, None, None, ((0.0, 0.0),), 2000, 2.25)
    rows = spark.createDataFrame([(9.0, 5.0)], "x0 DOUBLE, x1 DOUBLE")
    with pytest.raises(MissingScalingError):
        legacy.transform(rows, ["x0", "x1"])
    scored = legacy.with_scaling((5.0, 5.0), (2.0, 0.0)).transform(rows, ["x0", "x1"]).first()
    assert scored["score"] == 4.0 and scored["is_outlier"] is True


def test_self_standardized_vectors_have_zero_mean_and_unit_spread(spark):
    import datetime as dt

    from normfence.plans.observations import standardize_fit

    t0 = dt.datetime(2026, 3, 2)
    rows = [(i, 0, t0, [float(i), 3.0, float(i % 3)], "x") for i in range(1, 40)]
    rows += [(100, 0, t0, [1.0, None, 2.0], "x"), (101, 0, t0, [float("nan"), 3.0, 1.0], "x"), (1, 5, t0, [9.0, 9.0, 9.0], "x")]
    obs = spark.createDataFrame(rows, "obs_id BIGINT, batch_seq INT, arrived_at TIMESTAMP, features ARRAY<DOUBLE>, label STRING")
    z = [r["z"] for r in standardize_fit(obs, width=3).collect()]
    assert len(z) == 39
    for j in range(3):
        column = [v[j] for v in z]
        mean = sum(column) / len(column)
        spread = (sum((v - mean) ** 2 for v in column) / len(column)) ** 0.5
        assert abs(mean) < 1e-9
        assert spread == pytest.approx(0.0 if j == 1 else 1.0, abs=1e-9)


def test_bad_vectors_get_the_first_reason_that_applies(spark):
    import datetime as dt

    from normfence.plans.observations import feature_width, quarantine_bad_vectors

    t0 = dt.datetime(2026, 3, 2)
    rows = [
        (1, 0, [1.0, 2.0]), (2, 0, None), (3, 0, [1.0]), (4, 0, [1.0, 2.0, 3.0]), (5, 0, [None, float("nan")]),
        (6, 0, [float("nan"), 1.0]), (7, 0, [1.0, float("-inf")]), (2, 1, [1.0, 2.0]),
    ]
    obs = spark.createDataFrame([(i, s, t0, f, "x") for i, s, f in rows],
                                "obs_id BIGINT, batch_seq INT, arrived_at TIMESTAMP, features ARRAY<DOUBLE>, label STRING")
    got = {r["obs_id"]: (r["reason"], r["width"]) for r in quarantine_bad_vectors(obs, width=2).collect()}
    assert got == {2: ("null_vector", None), 3: ("wrong_width", 1), 4: ("wrong_width", 3), 5: ("null_element", 2),
                   6: ("non_finite", 2), 7: ("non_finite", 2)}
    widths = feature_width(obs, width=2).first().asDict()
    assert widths == {"n_rows": 8, "n_null": 1, "min_width": 1, "max_width": 3, "n_ragged": 2, "n_bad_element": 3}


def test_current_version_ties_go_to_the_larger_id(spark):
    import datetime as dt

    from normfence.plans.model import REGISTRY_SCHEMA, load_model
    from normfence.plans.registry import list_centroids, model_versions

    t = dt.datetime(2026, 2, 1)
    rows = [
        (1, "edge", t, "normal.", ["a", "b"], 5, [0.0, 0.0], [1.0, 1.0], [[0.0, 0.0]], 10, 1.0),
        (2, "edge", t, "normal.", ["a", "b"], 6, [0.0, 0.0], [1.0, 1.0], [[0.0, 0.0], [1.0, 1.0]], 10, 2.0),
        (3, "edge", t - dt.timedelta(days=1), "normal.", ["a", "b"], 7, [0.0, 0.0], [1.0, 1.0], [[0.0, 0.0]], 10, 3.0),
        (4, "legacy", t, "normal.", ["a"], None, None, None, [[0.5, 0.5]], 10, 4.0),
    ]
    models = spark.createDataFrame(rows, REGISTRY_SCHEMA)
    current = {r["model_name"]: r.asDict() for r in model_versions(models).collect()}
    assert current["edge"]["model_id"] == 2 and current["edge"]["k"] == 2 and current["edge"]["has_scaling"] is True
    assert current["legacy"]["has_scaling"] is False and current["legacy"]["width"] == 1
    assert load_model(models, "edge").threshold == 2.0
    listed = {(r["model_id"], r["cluster"], r["feature_pos"]): r["feature_name"] for r in list_centroids(models).collect()}
    assert listed[(4, 0, 0)] == "a" and listed[(4, 0, 1)] is None
    assert len(listed) == 2 + 4 + 2 + 2
