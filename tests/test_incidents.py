"""Incidents on a stream, and sinks that compact themselves, on rows made up for these tests."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from normfence.operators.incidents import merge_incidents, slot_incidents
from normfence.plans.model import OutlierModel
from normfence.streaming import incidents as incident_stream
from normfence.streaming import lines as line_stream
from normfence.streaming import observations as obs_stream
from normfence.streaming.delivery import arrival_files
from normfence.streaming.sinks import SinkWriter, read_sink

T0 = dt.datetime(2026, 3, 2)
MODEL = OutlierModel(tuple(f"f{j}" for j in range(38)), 1, (0.0,) * 38, (1.0,) * 38, ((0.0,) * 38,), 1, 1.0)


def by_hand(events):
    """Incidents of ``(sensor, seconds, label, score)`` events with a gap of 30 minutes."""
    found, sensors = [], defaultdict(list)
    for event in events:
        sensors[event[0]].append(event)
    for sensor, rows in sensors.items():
        rows.sort(key=lambda e: e[1])
        for k, (_, at, label, score) in enumerate(rows):
            if not k or at - rows[k - 1][1] >= 1800:
                found.append([sensor, at, at, 0, 0, 0.0])
            now = found[-1]
            now[2], now[3], now[4], now[5] = at, now[3] + 1, now[4] + (label != "normal."), max(now[5], score)
    return sorted((s, T0 + dt.timedelta(seconds=a), T0 + dt.timedelta(seconds=b), *rest) for s, a, b, *rest in found)


def test_parts_merge_to_the_same_incidents(spark):
    drawn = random.Random(2)
    events = [(drawn.choice([1, 1, 2, None]), drawn.choice([900, 1799, 1800, 1801]) * drawn.randrange(60), drawn.choice(["normal.", "x", None]), float(k)) for k in range(300)]
    rows = spark.createDataFrame(
        [(s, T0 + dt.timedelta(seconds=a), label, score) for s, a, label, score in events],
        "sensor_id long, captured_at timestamp, label string, score double",
    )
    attack = F.coalesce(F.col("label") != "normal.", F.lit(True))
    parts = [merge_incidents(slot_incidents(rows.where(F.col("score") % 3 == k), attack, 1800), 1800) for k in range(3)]
    merged = merge_incidents(parts[0].unionByName(parts[1]).unionByName(parts[2]), 1800).collect()
    found = sorted((-1 if r[0] is None else r[0], *r[1:]) for r in map(tuple, merged))
    assert found == by_hand([(-1 if s is None else s, *rest) for s, *rest in events])


def _deliver(spark, landing, batch, rows):
    data = [(k, s, batch, T0 + dt.timedelta(seconds=at), T0, v and [float(v), *[0.0] * 37], label) for k, s, at, v, label in rows]
    spark.createDataFrame(data, obs_stream.OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_late_rows_join_incidents_across_a_stop(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")

    def run():
        stream = arrival_files(spark, landing, obs_stream.OBSERVATION_SCHEMA)
        incident_stream.start_incidents(stream, MODEL, out, f"{out}/_checkpoint", compact_every=2).awaitTermination()
        return sorted(tuple(r) for r in incident_stream.incidents(spark, out).collect())

    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    _deliver(spark, landing, 0, [(1, 7, 0, 3, "x"), (2, 7, 1800, 2, "normal."), (3, 7, 10, 1, "x"), (4, 7, 5, None, "x"), (5, 8, 900, 2, None)])
    _deliver(spark, landing, 1, [(6, 7, 9000, 2, "x")])
    apart = [(7, at(0), at(0), 1, 1, 9.0), (7, at(1800), at(1800), 1, 0, 4.0), (7, at(9000), at(9000), 1, 1, 4.0), (8, at(900), at(900), 1, 1, 4.0)]
    assert run() == apart
    _deliver(spark, landing, 2, [(1, 7, 0, 3, "x")])  # the first comes again after the stop
    assert run() == apart
    _deliver(spark, landing, 3, [(9, 7, 900, 5, "x")])  # late, and joins the first two
    _deliver(spark, landing, 4, [(10, 8, 60000, 2, "x")])
    assert run() == [(7, at(0), at(1800), 3, 2, 25.0), apart[2], apart[3], (8, at(60000), at(60000), 1, 1, 4.0)]
    quarantined = read_sink(spark, f"{out}/quarantine", obs_stream.QUARANTINE).collect()
    assert [(r["obs_id"], r["reason"]) for r in quarantined] == [(4, "null_vector")]


def test_compaction_keeps_all_rows_and_few_parts(spark, scratch):
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    writer = SinkWriter(scratch, {"counts": total}, compact_every=3)
    for batch in range(20):
        rows = spark.createDataFrame([(batch % 2, 1), (5, batch)], "k long, n long")
        for sink in ("rows", "counts"):
            writer.write(rows, sink, batch)
        if batch in (9, 10):  # a replay, by a run that knows nothing of the first one
            writer = SinkWriter(scratch, {"counts": total}, compact_every=3)
            writer.write(rows, "rows", batch)
    assert sorted(map(tuple, read_sink(spark, f"{scratch}/rows", "k long, n long").collect())) == sorted(
        [(b % 2, 1) for b in range(20)] + [(5, b) for b in range(20)]
    )
    counts = read_sink(spark, f"{scratch}/counts", "k long, n long")
    assert sorted(map(tuple, total(counts).collect())) == [(0, 10), (1, 10), (5, 190)]
    assert counts.count() < 16
    with pytest.raises(ValueError):
        SinkWriter(scratch, compact_every=1)


def test_ingest_resumes_without_doubling(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    text = f"1,tcp,http,SF,{','.join(['0'] * 37)},normal."

    def run(batch, keys):
        rows = [(k, 1, batch, T0, text if k else "broken") for k in keys]
        spark.createDataFrame(rows, line_stream.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        line_stream.start_ingest(arrival_files(spark, landing, line_stream.LINE_SCHEMA), out, f"{out}/_checkpoint").awaitTermination()
        return sorted(r["line_id"] for r in line_stream.records(spark, out).collect()), line_stream.quarantined(spark, out).count()

    assert run(0, [0, 1, 2]) == ([1, 2], 1)
    assert run(1, [0, 2, 3]) == ([1, 2, 3], 1)


def test_line_validation_resumes_without_doubling(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    line = lambda duration: f"{duration},tcp,http,SF,{','.join(['0'] * 37)},x"

    def run(batch, rows):
        rows = [(k, 1, batch, T0, line(d)) for k, d in rows]
        spark.createDataFrame(rows, line_stream.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = arrival_files(spark, landing, line_stream.LINE_SCHEMA)
        line_stream.start_validation(stream, MODEL, out, f"{out}/_checkpoint").awaitTermination()
        return sorted((r["line_id"], r["score"]) for r in line_stream.flagged(spark, out).collect())

    assert run(0, [(1, 3), (2, 1)]) == [(1, 9.0)]
    assert run(1, [(1, 3), (3, 2)]) == [(1, 9.0), (3, 4.0)]
