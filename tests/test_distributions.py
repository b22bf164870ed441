"""Categories in the score, drift, attack profiles and weekly reach, against brute-force versions on made-up rows."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from normfence.layout import FEATURE_NAMES
from normfence.plans import categories, distributions, reach
from normfence.plans.model import EmptyBaselineError, OutlierModel

MONDAY = dt.datetime(2026, 3, 2)
WIDTH = len(FEATURE_NAMES)
AT = FEATURE_NAMES.index("src_bytes")


def _connections(spark, rows):
    """Rows of ``(conn_id, sensor_id, hours, src_bytes, label, service)``; other features are 0.1."""
    schema = "conn_id long, sensor_id long, captured_at timestamp, src_bytes double, label string, service string"
    data = [(c, s, MONDAY + dt.timedelta(hours=at), *rest) for c, s, at, *rest in rows]
    return spark.createDataFrame(data, schema).repartition(3).select(
        "*", F.col("captured_at").alias("ingested_at"), F.lit("tcp").alias("protocol_type"), F.lit(None).cast("string").alias("flag"),
        *[F.lit(0.1).alias(n) for n in FEATURE_NAMES if n != "src_bytes"],
    )


def _observations(spark, rows):
    """Rows of ``(obs_id, hours, src_bytes, label)``."""
    schema = "obs_id long, batch_seq int, arrived_at timestamp, captured_at timestamp, sensor_id long, features array<double>, label string"
    vector = lambda x: [x if j == AT else 0.1 for j in range(WIDTH)]
    moment = lambda at: MONDAY + dt.timedelta(hours=at)
    return spark.createDataFrame([(i, 0, moment(at), moment(at), 1, vector(x), label) for i, at, x, label in rows], schema)


def test_rare_categories_raise_the_score(spark, scratch):
    drawn = random.Random(1)
    service = lambda: drawn.choice(["http", " HTTP ", "http", "smtp", None])
    rows = [(i, 1, 0, float(drawn.randrange(9)), "normal.", service()) for i in range(60)]
    rows += [(60, 1, 0, 4.0, "x", "never seen"), (61, 1, 0, 4.0, "x", "http"), (62, 1, 0, 4.0, None, None), (63, 1, 0, float("nan"), "x", "a")]
    found = categories.detect_with_categories(_connections(spark, rows), scratch, top_n=5).collect()

    fold = lambda s: s and s.strip(" ").lower()
    normal = [r for r in rows if r[4] == "normal."]
    counts, values = Counter(fold(r[5]) for r in normal), [r[3] for r in normal]
    mean, deviation = statistics.fmean(values), statistics.pstdev(values)
    rarity = lambda s: len(normal) / counts.get(fold(s), 1) - 1
    # No baseline row has another protocol or status, so those two add nothing.
    score = lambda r: ((r[3] - mean) / deviation) ** 2 + rarity(r[5])
    limit = sorted(map(score, normal))[-5]
    expected = {r[0]: (rarity(r[5]), score(r)) for r in rows[:63] if score(r) > limit + 1e-9}
    assert {r["conn_id"]: (r["service_rarity"], pytest.approx(r["score"])) for r in found if r["score"] > limit + 1e-9} == expected
    assert 60 in expected and 61 not in expected and {(r["protocol_rarity"], r["flag_rarity"]) for r in found} == {(0.0, 0.0)}
    assert spark.read.parquet(f"{scratch}/categories").where("field = 'service'").count() == len(counts)


def test_categories_need_a_baseline(spark, scratch):
    with pytest.raises(EmptyBaselineError):
        categories.detect_with_categories(_connections(spark, [(1, 1, 0, 1.0, "x", "a")]), scratch)


def test_drift_equals_a_comparison_at_every_value(spark):
    drawn = random.Random(2)
    archived = [(i, 1, 0, float(drawn.choice([-3, 0, 0.5, 7, 1e6, drawn.randrange(50)])), "normal.", "a") for i in range(90)]
    seen = [(i, 100 * (i % 4), float(drawn.choice([0, 2, 7, 5e5, drawn.randrange(90)])), "normal.") for i in range(80)]
    seen += [(99, 0, 1.0, "attack"), (98, 0, float("inf"), "normal.")]
    result = distributions.feature_drift(_observations(spark, seen), _connections(spark, archived)).collect()

    share = lambda values, at: sum(v <= at for v in values) / len(values)
    base, weeks = [r[3] for r in archived], defaultdict(list)
    for _, at, x, label in seen[:80]:
        weeks[(MONDAY + dt.timedelta(days=at // 24 // 7 * 7)).date()].append(x)
    expected = {w: (len(xs), pytest.approx(max(abs(share(base, v) - share(xs, v)) for v in base + xs))) for w, xs in weeks.items()}
    assert {r["week_start"]: (r["n"], r["drift"]) for r in result if r["name"] == "src_bytes"} == expected
    assert len(result) == WIDTH * len(weeks) and all(r["drift"] == 0 for r in result if r["name"] != "src_bytes")
    assert distributions.feature_drift(_observations(spark, seen), _connections(spark, archived).limit(0)).isEmpty()


def test_attacks_are_named_by_the_nearest_median(spark):
    drawn = random.Random(3)
    labels = ["flood.", "probe.", "scan.", " Normal. ", "normal.", None]
    rows = [(i, 1, 0, float(drawn.randrange(1000)), drawn.choice(labels), "a") for i in range(101)]
    profiles = distributions.attack_profiles(_connections(spark, rows))
    medians = {a: statistics.median_low([r[3] for r in rows if r[4] == a]) for a in labels[:3]}
    assert {r["attack"]: r["medians"][AT] for r in profiles.collect()} == medians

    zeros = (0.0,) * WIDTH
    deviations = tuple(0.0 if j == AT - 1 else 2.0 for j in range(WIDTH))
    model = OutlierModel(FEATURE_NAMES, 1, zeros, deviations, (zeros,), 1, 100.0)
    seen = [(i, 0, float(40 * i), "x") for i in range(25)]
    found = distributions.name_attacks(_observations(spark, seen), model, profiles).collect()
    nearest = lambda x: min((((x - m) / 2) ** 2, a) for a, m in medians.items())
    assert {r["obs_id"]: (r["distance"], r["attack"]) for r in found} == {i: nearest(x) for i, _, x, _ in seen if (x / 2) ** 2 > 100}
    assert distributions.name_attacks(_observations(spark, seen), model, profiles.limit(0)).isEmpty()


def test_weekly_reach_counts_new_and_gone(spark):
    drawn = random.Random(4)
    hours = [drawn.randrange(400) for _ in range(200)] + [1400]  # three weeks, and one after a gap
    rows = [(i, drawn.randrange(30), at, float(drawn.randrange(40)), None, drawn.choice(["", "a", " a", None])) for i, at in enumerate(hours)]
    summaries = reach.daily_summaries(_connections(spark, rows + rows[:50]))
    found = {(r["week_start"], r["item"]): tuple(r)[2:] for r in reach.weekly_reach(summaries).collect()}
    sets = defaultdict(set)
    for _, sensor, at, x, _, service in rows:
        week = (MONDAY + dt.timedelta(days=at // 24 // 7 * 7)).date()
        sets[week, "sensor"].add(sensor)
        sets[week, "pattern"].add(x)
        sets[week, "service"] |= {service} - {None}
    before = lambda key: sets.get((key[0] - dt.timedelta(days=7), key[1]), set())
    assert found == {key: (len(s), len(s - before(key)), len(before(key) - s)) for key, s in list(sets.items())}
    period = reach.distinct_between(summaries, MONDAY.date(), MONDAY.date() + dt.timedelta(days=1))
    assert {r["item"]: r["n_distinct"] for r in period.collect()}["sensor"] == len({r[1] for r in rows if r[2] < 48})
