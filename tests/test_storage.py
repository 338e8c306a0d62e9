"""Tests for versioned tables and scratch storage."""

import os
from contextlib import suppress
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from shelflists.session import run_in_parallel
from shelflists.sources import files, scratch
from shelflists.sources.versioned import Batch, ConcurrentWriteError, VersionedTable
from tests.support import to_multiset, collect_multiset, create_df

SCHEMA = "month string, loans long"


def add_up(rows):
    return rows.groupBy("month").agg(F.sum("loans").alias("loans"))


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, part=F.col("month"))


def test_merge_rewrites_only_affected_partitions(spark, table):
    assert table.read().isEmpty()
    table.merge(
        create_df(spark, [("may", 1), ("june", 2)], SCHEMA), add_up, Batch("feed", 0)
    )
    table.merge(
        create_df(spark, [("june", 3), ("july", 4)], SCHEMA), add_up, Batch("feed", 1)
    )
    assert collect_multiset(table.read()) == to_multiset(
        [("may", 1), ("june", 5), ("july", 4)]
    )
    assert collect_multiset(table.read(version=1)) == to_multiset(
        [("may", 1), ("june", 2)]
    )
    assert table.manifest(1).parts["may"] == table.manifest(2).parts["may"]


def test_merge_is_idempotent_per_batch(spark, table):
    for batch in (Batch("feed", 1), Batch("feed", 1), Batch("feed", 0), Batch("other")):
        table.merge(create_df(spark, [("may", 1)], SCHEMA), add_up, batch)
    assert collect_multiset(table.read()) == to_multiset([("may", 2)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, [("may", 1)], SCHEMA))
    loans = F.when(F.col("id") < 999, F.col("id")).otherwise(F.raise_error("disk full"))
    failing_df = (
        spark.range(1000, numPartitions=4)
        .select(F.lit("may"), loans)
        .toDF("month", "loans")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace(failing_df, batch=Batch("feed"))
    assert collect_multiset(table.read()) == to_multiset([("may", 1)])
    assert not table.manifest().has(Batch("feed"))


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, table):
    def simulate_concurrent_write(stored_df):
        table.replace(create_df(spark, [("may", 1)], SCHEMA))
        return stored_df

    with pytest.raises(ConcurrentWriteError):
        table.update(simulate_concurrent_write)
    assert collect_multiset(table.read()) == to_multiset([("may", 1)])


def test_manifest_defaults_to_latest_version(table):
    for version in range(10):
        assert table.manifest().version == version
        table.update(lambda df: df)


def test_old_versions_are_reported_but_never_deleted(spark, table):
    for loans in (1, 2):
        table.replace(create_df(spark, [("may", loans)], SCHEMA))
    [unused_path] = table.unused_folders()
    assert collect_multiset(spark.read.parquet(unused_path), "loans") == to_multiset(
        [(1,)]
    )


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="june"):
        table.replace(create_df(spark, [("june", 1)], SCHEMA), parts=["may"])


def test_existing_files_are_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.write_text_atomically(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, path, "second")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        scratch.write_table(spark.range(1), str(tmp_path))
    assert files.read_text(spark, path) == "première"


def test_exactly_one_concurrent_writer_succeeds(spark, tmp_path):
    def try_write(path, text):
        with suppress(FileExistsError):
            files.write_text_atomically(spark, path, text)
            return text

    for attempt in range(20):
        path = str(tmp_path / f"{attempt}.json")
        successful_writes = filter(
            None, run_in_parallel(spark, partial(try_write, path), "abcdef")
        )
        assert list(successful_writes) == [files.read_text(spark, path)]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.scratch_scope(spark):
        path = scratch.scratch_path(spark, "passing")
        scratch.write_table(spark.range(3), path)
        assert path.startswith(scratch.shared_folder(spark))
    assert not os.path.exists(path)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
