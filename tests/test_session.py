"""Intermediate tables, deleted only by the run that wrote them, and how much of a table one task reads."""

import os

import pytest

from normfence import jobs
from normfence.session import discard, materialize, small_splits
from normfence.sources.tables import read_table


def test_only_own_tables_are_discarded(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/given")
    given, stored = spark.read.parquet(f"{scratch}/given"), materialize(spark.range(5))
    path = os.path.dirname(stored.inputFiles()[0].removeprefix("file:").replace("///", "/"))
    assert stored.count() == 5 and os.path.isdir(path)
    discard(stored)
    assert not os.path.exists(path)
    for table in (given, stored):
        with pytest.raises(KeyError):
            discard(table)
    assert given.count() == 3


def test_large_tables_are_read_in_small_pieces(spark, scratch):
    session = spark.newSession()
    session.range(3).write.parquet(f"{scratch}/connections.parquet")
    key = "spark.sql.files.maxPartitionBytes"
    read_table(session, scratch, "connections")
    assert session.conf.get(key) == "32m"
    session.conf.set(key, "64m")
    read_table(session, scratch, "connections")
    assert session.conf.get(key) == "64m"


def test_archive_jobs_combine_shuffled_rows_into_small_tasks(spark, scratch):
    session = spark.newSession()
    session.range(3).write.parquet(f"{scratch}/connections.parquet")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    jobs._connections(session, scratch)
    assert session.conf.get(key) == "16m"
    session.conf.set(key, "128m")
    jobs._connections(session, scratch)
    assert session.conf.get(key) == "128m"


def test_picking_records_reads_smaller_pieces(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        for set_to, inside in (("32m", "8m"), ("134217728b", "8m"), ("5m", "5m"), ("64m", "64m")):
            spark.conf.set(name, set_to)
            with small_splits(spark):
                assert spark.conf.get(name) == inside
            assert spark.conf.get(name) == set_to
    finally:
        spark.conf.set(name, before)
