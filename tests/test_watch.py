"""Training, storing and watching by model name, and the rules around them, on small rows."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from normfence import session
from normfence.layout import CATEGORICAL_NAMES, FEATURE_NAMES
from normfence.operators.current import current_connections
from normfence.plans.model import EmptyBaselineError, OutlierModel, load_model
from normfence.plans.registry import read_registry
from normfence.streaming import observations as obs_stream
from normfence.streaming.delivery import arrival_files
from normfence.streaming.watch import train_version, watch

T0 = dt.datetime(2026, 3, 2)


def _lines(spark, durations, label="normal."):
    texts = [f"{d},tcp,http,SF,{','.join(['0'] * 37)},{label}" for d in durations]
    rows = [(k, 1, 0, T0, text) for k, text in enumerate([*texts, "broken"])]
    return spark.createDataFrame(rows, "line_id long, sensor_id long, batch_seq int, arrived_at timestamp, line string")


def _deliver(spark, landing, batch, rows):
    data = [(k, 1, batch, T0, T0, v and [float(v), *[0.0] * 37], "x") for k, v in rows]
    spark.createDataFrame(data, obs_stream.OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_train_store_load_and_watch(spark, scratch):
    registry, landing, out = (os.path.join(scratch, name) for name in ("models", "landing", "out"))
    first = train_version(_lines(spark, [0, 2]), registry, "edge", f"{scratch}/bad")
    assert (first.means[0], first.stddevs[0], first.threshold) == (1.0, 1.0, 1.0)
    assert [r["line_id"] for r in spark.read.parquet(f"{scratch}/bad").collect()] == [2]
    with pytest.raises(EmptyBaselineError):
        train_version(_lines(spark, [0, 9], label="smurf."), registry, "edge")
    assert load_model(read_registry(spark, registry), "edge").model_id == first.model_id

    second = train_version(_lines(spark, [0, 4]), registry, "edge")
    assert read_registry(spark, registry).count() == 2 and second.model_id != first.model_id

    def run():
        watch(arrival_files(spark, landing, obs_stream.OBSERVATION_SCHEMA), registry, "edge", out).awaitTermination()
        return sorted(tuple(r) for r in obs_stream.alerts(spark, out).collect())

    _deliver(spark, landing, 0, [(1, 8), (2, 3), (3, None)])
    alerts = [(1, 0, "x", 9.0, 1.0, second.model_id)]
    assert run() == alerts
    assert [r["obs_id"] for r in obs_stream.quarantined(spark, out).collect()] == [3]
    _deliver(spark, landing, 1, [(1, 8), (4, 6)])  # the first comes again after the stop
    assert run() == [*alerts, (4, 1, "x", 4.0, 1.0, second.model_id)]


def test_two_models_score_one_table(spark):
    one = OutlierModel(("a",), 1, (0.0,), (1.0,), ((0.0,),), 1, 10.0)
    two = OutlierModel(("a",), 1, (1.0,), (0.0,), ((0.0,), (3.0,)), 1, 0.5)
    rows = spark.createDataFrame([(4.0, "kept")], "a double, valid string")
    found = two.transform(one.transform(rows), prefix="new_").first().asDict()
    assert found == {
        "a": 4.0, "valid": "kept", "cluster": 0, "score": 16.0, "is_outlier": True,
        "new_cluster": 1, "new_score": 0.0, "new_is_outlier": False,
    }
    assert two.transform(one.transform(rows)).first()["score"] == 0.0


def test_reports_agree_on_tied_rows(spark):
    tied = spark.range(40).select(
        F.lit(1).alias("conn_id"), F.lit(T0).alias("ingested_at"), F.lit(T0).alias("captured_at"), F.lit("x").alias("label"),
        F.col("id").alias("sensor_id"), *[(F.col("id") % 7).cast("string").alias(c) for c in CATEGORICAL_NAMES],
        *[F.lit(0.0).alias(n) for n in FEATURE_NAMES],
    )
    whole = current_connections(tied).first()
    assert current_connections(tied, ["sensor_id"]).first()["sensor_id"] == whole["sensor_id"]
    assert current_connections(tied, ["label", "service"]).first()["service"] == whole["service"]


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(
        master="spark://head:7077", getCheckpointDir=lambda: None, getConf=lambda: SimpleNamespace(get=lambda key, default: default)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(SimpleNamespace(sparkContext=context))
