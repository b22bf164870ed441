"""Run one job from the command line and write its result as Parquet.

    python -m normfence.cli fit_and_detect /data/network /out/flagged
    spark-submit --py-files normfence.zip normfence/cli.py fit_and_detect /data/network /out/flagged

With spark-submit, ``normfence.zip`` holds the package so executors and the
script can import it. The job reads the tables under the input folder; the result is written to the
output path (which must not exist yet). Session settings come from spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from normfence import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(description="Run a normfence job and write its result as Parquet.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="path to write the result to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"normfence-{args.job}").getOrCreate()
    known[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
