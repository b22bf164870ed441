"""Delivered-line parsing, first-delivery rules and the streaming jobs (including restart)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from normfence.layout import FEATURE_NAMES
from normfence.plans.lines import ingest_records, quarantine_bad_lines, split_label
from normfence.plans.model import OutlierModel
from normfence.sources.lines import read_text_lines
from normfence.streaming import lines as line_stream
from normfence.streaming import observations as obs_stream
from normfence.streaming.delivery import arrival_files

# The first training record of the classic connection data, with placeholder symbolic fields.
RECORD = "0,tcp,http,SF,215,45076,0,0,0,0,0,1,0,0,0,0,0,0,0,0,0,0,1,1,0,0,0,0,1,0,0,0,0,0,0,0,0,0,0,0,0,normal."
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _lines(spark, rows):
    data = [(lid, 7, seq, T0 + dt.timedelta(seconds=i), text) for i, (lid, seq, text) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id BIGINT, sensor_id BIGINT, batch_seq INT, arrived_at TIMESTAMP, line STRING")


def test_parses_the_first_record(spark):
    rec = ingest_records(_lines(spark, [(1, 0, RECORD)])).first()
    expected = [0.0] * 38
    expected[1], expected[2] = 215.0, 45076.0
    for j in (8, 19, 20, 25):
        expected[j] = 1.0
    assert rec["features"] == expected
    assert (rec["protocol_type"], rec["service"], rec["flag"], rec["label"]) == ("tcp", "http", "SF", "normal.")


def test_bad_lines_get_a_reason(spark):
    fields = RECORD.split(",")
    non_numeric = ",".join(fields[:5] + ["NA"] + fields[6:])
    empty = ",".join(fields[:5] + [""] + fields[6:])
    rows = [
        (1, 0, RECORD + "\r"),
        (2, 0, ",".join(fields[:-1])),
        (3, 0, RECORD + ",extra"),
        (4, 0, RECORD + ","),
        (5, 0, non_numeric),
        (6, 0, empty),
        (7, 0, ""),
        (8, 0, ",".join(FEATURE_NAMES[:1] + ("protocol_type", "service", "flag") + FEATURE_NAMES[1:] + ("label",))),
        (9, 0, ",".join(fields[:4] + [" 215.0 ", "1.0E-20"] + fields[6:])),
        (10, 0, ",".join(fields[:4] + ["1e999"] + fields[5:])),
        (11, 0, RECORD[:-len("normal.")]),
    ]
    lines = _lines(spark, rows)
    reasons = {r["line_id"]: (r["reason"], r["n_fields"]) for r in quarantine_bad_lines(lines).collect()}
    assert reasons == {
        2: ("field_count", 41), 3: ("field_count", 43), 4: ("field_count", 43), 5: ("bad_number", 42),
        6: ("bad_number", 42), 7: ("field_count", 1), 8: ("bad_number", 42), 10: ("bad_number", 42),
    }
    good = {r["line_id"]: r for r in ingest_records(lines).collect()}
    assert set(good) == {1, 9, 11}
    assert good[9]["features"][1] == 215.0 and good[9]["features"][2] == 1e-20
    assert good[1]["label"] == "normal." and good[11]["label"] is None


def test_first_delivery_wins_and_labels_are_exact(spark):
    rows = [(1, 3, RECORD), (1, 1, RECORD), (2, 0, RECORD.replace("normal.", "normal")), (3, 0, RECORD.replace("normal.", "Normal.")),
            (4, 0, RECORD.replace("normal.", "normal. ")), (5, 0, "no comma here")]
    lines = _lines(spark, rows)
    rec = {r["line_id"]: r["batch_seq"] for r in ingest_records(lines).collect()}
    assert rec[1] == 1
    labels = {r["line_id"]: (r["label"], r["is_normal"]) for r in split_label(lines).collect()}
    assert labels == {1: ("normal.", True), 2: ("normal", False), 3: ("Normal.", False), 4: ("normal. ", False), 5: (None, False)}


def test_text_scan_keeps_empty_lines_and_strips_one_carriage_return(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w", newline="") as f:
        f.write("a,b\r\n\nc\r\r\nlast")
    got = [r["value"] for r in read_text_lines(spark, path).collect()]
    assert got == ["a,b", "", "c\r", "last"]


def _model_f3():
    return OutlierModel(("x0", "x1"), 8, (5.0, 5.0), (2.0, 0.0), ((0.0, 0.0),), 2, 2.25)


def _write_batch(spark, folder, seq, rows):
    data = [(oid, 1, seq, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=seq), feats, label) for oid, h, feats, label in rows]
    df = spark.createDataFrame(data, obs_stream.OBSERVATION_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch_seq={seq}"))
    for root, _, files in os.walk(os.path.join(folder, f"batch_seq={seq}")):
        for name in files:
            os.utime(os.path.join(root, name), (1_700_000_000 + seq, 1_700_000_000 + seq))


def test_stream_scoring_restart_repeats_and_loses_nothing(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    model = _model_f3()
    _write_batch(spark, landing, 0, [(11, 0, [5.0, 5.0], "normal."), (12, 0, [8.0, 5.0], "normal.")])
    _write_batch(spark, landing, 1, [(13, 0, [9.0, 5.0], "normal."), (14, 1, [5.0, 8.0], "attack."), (17, 1, None, "attack.")])
    stream = arrival_files(spark, landing, obs_stream.OBSERVATION_SCHEMA, 1)
    obs_stream.start_scoring(stream, model, out, os.path.join(out, "_checkpoint")).awaitTermination()
    # A re-delivery of 13 arrives with the last batch; it must not be counted again.
    _write_batch(spark, landing, 2, [(15, 2, [6.0, 5.0], "attack."), (16, 2, [15.0, 5.0], "attack."), (13, 0, [9.0, 5.0], "normal.")])
    stream = arrival_files(spark, landing, obs_stream.OBSERVATION_SCHEMA, 1)
    obs_stream.start_scoring(stream, model, out, os.path.join(out, "_checkpoint")).awaitTermination()

    flagged = sorted((r["obs_id"], r["batch_seq"]) for r in obs_stream.flagged(spark, out).collect())
    assert flagged == [(13, 1), (14, 1), (16, 2)]
    counts = {r["batch_seq"]: (r["n_scored"], r["n_flagged"]) for r in obs_stream.batch_counts(spark, out).collect()}
    assert counts == {0: (2, 0), 1: (2, 2), 2: (2, 1)}
    hourly = {r["window_start"].hour: (r["n_scored"], r["n_flagged"]) for r in obs_stream.hourly_counts(spark, out).collect()}
    assert hourly == {0: (3, 1), 1: (1, 1), 2: (2, 1)}
    assert [(r["obs_id"], r["reason"]) for r in obs_stream.quarantined(spark, out).collect()] == [(17, "null_vector")]


def test_stream_several_batches_per_trigger_gives_the_same_result(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _write_batch(spark, landing, 0, [(11, 0, [5.0, 5.0], "normal."), (13, 0, [9.0, 5.0], "late copy")])
    _write_batch(spark, landing, 1, [(13, 0, [9.0, 5.0], "normal."), (16, 1, [15.0, 5.0], "attack.")])
    stream = arrival_files(spark, landing, obs_stream.OBSERVATION_SCHEMA, 10)
    obs_stream.start_scoring(stream, _model_f3(), out, os.path.join(out, "_checkpoint")).awaitTermination()
    flagged = sorted((r["obs_id"], r["batch_seq"], r["label"]) for r in obs_stream.flagged(spark, out).collect())
    assert flagged == [(13, 0, "late copy"), (16, 1, "attack.")]
    counts = {r["batch_seq"]: (r["n_scored"], r["n_flagged"]) for r in obs_stream.batch_counts(spark, out).collect()}
    assert counts == {0: (2, 1), 1: (1, 1)}


def test_line_stream_ingest_equals_batch_ingest(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    rows = [(1, 0, RECORD), (2, 0, RECORD + ","), (1, 1, RECORD), (3, 1, RECORD.replace("normal.", "attack."))]
    lines = _lines(spark, rows)
    lines.repartition("batch_seq").write.partitionBy("batch_seq").parquet(landing)
    stream = arrival_files(spark, landing, line_stream.LINE_SCHEMA, 1)
    line_stream.start_ingest(stream, out, os.path.join(out, "_checkpoint")).awaitTermination()
    streamed = sorted(tuple(r) for r in line_stream.records(spark, out).collect())
    batch = sorted(tuple(r) for r in ingest_records(lines).collect())
    assert streamed == batch and len(batch) == 2
    assert [r["line_id"] for r in line_stream.quarantined(spark, out).collect()] == [2]



def test_capture_hours_are_utc_in_any_session_time_zone(spark):
    from normfence.streaming.observations import utc_hour

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.range(1).select(F.timestamp_seconds(F.lit(1_700_000_000 + 1234)).alias("ts"))
        got = df.select(F.unix_seconds(utc_hour(F.col("ts")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == (1_700_001_234 // 3600) * 3600


def test_training_stores_versions_and_keeps_the_current_model_on_failure(spark, scratch):
    from normfence.plans.lines import current_trained_model, train_and_store
    from normfence.plans.model import EmptyBaselineError

    model_dir = os.path.join(scratch, "model")
    lines = _lines(spark, [(1, 0, RECORD), (2, 0, RECORD.replace(",215,", ",300,"))])
    first = train_and_store(lines, FEATURE_NAMES, model_dir, os.path.join(scratch, "q1"), top_n=1).first()
    assert first["n_rows"] == 2
    attacks = _lines(spark, [(3, 0, RECORD.replace("normal.", "attack."))])
    try:
        train_and_store(attacks, FEATURE_NAMES, model_dir, os.path.join(scratch, "q2"), top_n=1)
        raise AssertionError("an empty baseline must fail")
    except EmptyBaselineError:
        pass
    assert current_trained_model(spark, model_dir).first()["n_rows"] == 2
    train_and_store(lines.where("line_id = 1"), FEATURE_NAMES, model_dir, os.path.join(scratch, "q3"), top_n=1)
    assert current_trained_model(spark, model_dir).first()["n_rows"] == 1


def test_stream_scoring_runs_on_a_processing_time_trigger(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _write_batch(spark, landing, 0, [(11, 0, [5.0, 5.0], "normal."), (16, 0, [15.0, 5.0], "attack.")])
    stream = arrival_files(spark, landing, obs_stream.OBSERVATION_SCHEMA, 1)
    query = obs_stream.start_scoring(stream, _model_f3(), out, os.path.join(out, "_checkpoint"),
                                     available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
        _write_batch(spark, landing, 1, [(13, 1, [9.0, 5.0], "normal.")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r["obs_id"] for r in obs_stream.flagged(spark, out).collect()) == [13, 16]
