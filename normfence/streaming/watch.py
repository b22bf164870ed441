"""From training to alerts: store a model under a name, and score arriving files with the newest one.

    python -m normfence.streaming.watch train /landing/lines /models edge_baseline /out/bad-lines
    python -m normfence.streaming.watch score /landing/observations /models edge_baseline /out/alerts --every "3 seconds"
    python -m normfence.streaming.watch ingest /landing/lines /out/records

``score`` and ``ingest`` process what has arrived and stop, or go on with ``--every``. Started again
with the same output folder, they resume where they stopped.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from normfence.layout import DEFAULT_TOP_N, FEATURE_NAMES
from normfence.plans.lines import train_from_lines
from normfence.plans.model import OutlierModel, load_model
from normfence.plans.registry import append_version, read_registry
from normfence.streaming import lines as line_stream
from normfence.streaming import observations as obs_stream
from normfence.streaming.delivery import arrival_files


def train_version(
    lines: DataFrame,
    registry: str,
    model_name: str,
    quarantine_path: str | None = None,
    feature_names: Sequence[str] = FEATURE_NAMES,
    top_n: int = DEFAULT_TOP_N,
) -> OutlierModel:
    """Train on delivered lines and store the model as the newest version of ``model_name``.

    Earlier versions stay. The registry changes only after the training succeeded.
    """
    model = train_from_lines(lines, feature_names, quarantine_path, top_n)
    return append_version(lines.sparkSession, registry, model, model_name)


def watch(
    stream: DataFrame, registry: str, model_name: str, out: str, processing_time: str | None = None
) -> StreamingQuery:
    """Score a stream of observations with the newest version of ``model_name``; sinks lie under ``out``.

    Without ``processing_time`` the query stops once it has processed everything that has arrived.
    """
    model = load_model(read_registry(stream.sparkSession, registry), model_name)
    return obs_stream.start_scoring(
        stream, model, out, f"{out}/_checkpoint", available_now=processing_time is None, processing_time=processing_time
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Train a named model, score arriving observations, or ingest arriving lines.")
    commands = parser.add_subparsers(dest="command", required=True)
    for command, folders in {
        "train": ("lines", "registry", "model_name", "quarantine"),
        "score": ("arrivals", "registry", "model_name", "out"),
        "ingest": ("arrivals", "out"),
    }.items():
        options = commands.add_parser(command)
        for folder in folders:
            options.add_argument(folder)
        if command != "train":
            options.add_argument("--every", help='time between micro-batches, such as "3 seconds"')
            options.add_argument("--files", type=int, default=8, help="arrival files per micro-batch")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"normfence-{args.command}").getOrCreate()
    if args.command == "train":
        train_version(spark.read.parquet(args.lines), args.registry, args.model_name, args.quarantine)
    elif args.command == "score":
        stream = arrival_files(spark, args.arrivals, obs_stream.OBSERVATION_SCHEMA, args.files)
        watch(stream, args.registry, args.model_name, args.out, args.every).awaitTermination()
    else:
        stream = arrival_files(spark, args.arrivals, line_stream.LINE_SCHEMA, args.files)
        line_stream.start_ingest(stream, args.out, f"{args.out}/_checkpoint", args.every is None, args.every).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
