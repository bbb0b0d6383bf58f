"""Test result table storage and the checkpoint and scratch folders."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from marketheat import paths, runtime
from marketheat.errors import MarketHeatError, MissingTableError
from marketheat.sources.tables import BucketedTable, Table
from tests.support import data_files, run_sql, sorted_tuples

SCHEMA = "part int, name string"


def rows(spark, *values):
    return runtime.literal_table(spark, values, SCHEMA)


def test_missing_table_raises_on_read_but_not_on_read_or_empty(results):
    table = results.table("absent", SCHEMA)
    assert table.read_or_empty().dtypes == [("part", "int"), ("name", "string")]
    with pytest.raises(MissingTableError):
        table.read()


def test_upsert_replaces_by_key_and_is_idempotent(spark, results):
    table = results.keyed_table("keyed", SCHEMA)
    assert table.upsert(rows(spark)).isEmpty()
    table.upsert(rows(spark, (1, "old"), (2, "kept")))
    for _ in range(2):
        result_df = table.upsert(rows(spark, (1, "new"), (3, "added")))
        assert sorted_tuples(result_df) == [(1, "new"), (2, "kept"), (3, "added")]


def test_upsert_rewrites_only_affected_bucket(spark, results):
    table = results.keyed_table("keyed", SCHEMA)
    table.upsert(rows(spark, *((key, "old") for key in range(200))))
    files_before = data_files(results.folder)
    assert table.upsert(rows(spark, (7, "new"))).count() == 200
    assert len(files_before) == table.buckets
    assert len(files_before ^ data_files(results.folder)) == 2


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_overwrite_preserves_existing_rows_on_task_failure(
    spark, results, partition_by
):
    table = results.table("kept", SCHEMA, *partition_by)
    table.overwrite(rows(spark, (1, "old")))
    failing_df = spark.range(2).selectExpr(
        "int(id) AS part", "string(raise_error('stop')) AS name"
    )
    with pytest.raises(SparkRuntimeException):
        table.overwrite(failing_df)
    assert sorted_tuples(table.read()) == [(1, "old")]
    assert sorted_tuples(
        table.overwrite(table.read().withColumn("name", F.lit("new")))
    ) == [(1, "new")]
    assert len(data_files(results.folder)) == 1


@pytest.mark.parametrize("renames_done", [0, 1, 2])
def test_overwrite_interrupted_during_publish_loses_no_data(
    spark, results, monkeypatch, renames_done
):
    table = results.table("parted", SCHEMA, "part")
    table.replace_partitions(rows(spark, (1, "expired"), (2, "kept")))
    failing_rename = Mock(
        wraps=paths.rename, side_effect=[*[DEFAULT] * renames_done, OSError("stop")]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stop"):
        patch.setattr(paths, "rename", failing_rename)
        table.overwrite(table.read().filter("part > 1"))
    assert sorted_tuples(table.read()) == [(2, "kept")]
    table.replace_partitions(rows(spark, (3, "next")))
    assert sorted_tuples(spark.read.parquet(table.path), "part", "name") == [
        (2, "kept"),
        (3, "next"),
    ]
    assert sorted_tuples(table.overwrite(rows(spark, (4, "anew")))) == [(4, "anew")]


def test_overwrite_publishes_staged_files_without_copying(spark, results, monkeypatch):
    table = results.table("rerun", SCHEMA)
    original_write = Table._write
    staged_inodes = []
    table.overwrite(rows(spark, (1, "old")))

    def spy_write(self, df, location):
        original_write(self, df, location)
        staged_inodes.extend(path.stat().st_ino for path in data_files(location))

    monkeypatch.setattr(Table, "_write", spy_write)
    assert sorted_tuples(table.overwrite(rows(spark, (2, "new")))) == [(2, "new")]
    assert [path.stat().st_ino for path in data_files(results.folder)] == staged_inodes


def test_bucketed_table_is_fully_overwritten_and_readable_without_catalog_entry(
    spark, tmp_path
):
    table = BucketedTable(
        spark, f"{tmp_path}/it's 100%", SCHEMA, lookup_key="name", buckets=4
    )
    assert table.overwrite(rows(spark)).collect() == []
    table.overwrite(rows(spark, *((0, f"n{key}") for key in range(300))))
    assert table.overwrite(table.read().withColumn("part", F.lit(1))).count() == 300
    for catalog_table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {catalog_table.name}")
    assert sorted_tuples(table.read().filter("name = 'n7'")) == [(1, "n7")]
    assert len(data_files(tmp_path)) == 4


def test_bloom_filters_exclude_files_without_lookup_key(spark, results):
    table = BucketedTable(
        spark, f"{results.folder}/t", SCHEMA, lookup_key="name", buckets=4
    )
    table.overwrite(rows(spark, *((0, f"n{key}") for key in range(2000))))
    probe_sql = f"FROM parquet_bloom_probe('{table.path}/*.parquet', 'name', 'n1234')"
    excluded = run_sql(probe_sql, results.folder)["bloom_filter_excludes"].to_pylist()
    assert sorted(excluded) == [False, True, True, True]
    assert max(path.stat().st_size for path in data_files(table.path)) < 10_000


def test_materialized_data_and_scratch_paths_use_checkpoint_folder(spark):
    materialized_df = runtime.materialize(spark.range(3))
    checkpoint_path = (
        materialized_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    assert checkpoint_path.startswith(runtime.get_checkpoint_folder(spark))
    assert runtime.new_scratch_path(spark, "x").startswith(
        runtime.get_checkpoint_folder(spark)
    )


def make_fake_session(master: str, conf: dict):
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_requires_configured_checkpoint_folder():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.get_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(MarketHeatError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_folder(make_fake_session("yarn", {}))


def test_local_mode_creates_and_reuses_temporary_checkpoint_folder():
    session = make_fake_session("local[2]", {})
    folder = runtime.get_checkpoint_folder(session)
    assert Path(folder).is_dir()
    assert runtime.get_checkpoint_folder(session) == folder
