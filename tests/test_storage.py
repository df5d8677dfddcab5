"""Tests for table writes, snapshots and scratch storage, including failure recovery and cleanup."""

from __future__ import annotations

import os
import time
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from kerbline.plans.lake import Lake
from kerbline.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from kerbline.sources.tables import (
    append_rows,
    compact_table,
    insert_missing,
    read_table,
    replace_table,
    table_location,
    table_version,
)
from kerbline.sources.versions import list_superseded_versions
from tests.comparison import collect_rows, utc
from tests.sessions import changed_settings

EVENTS_SCHEMA = "key STRING, at TIMESTAMP, state STRING"
MARCH = utc("2025-03-04T10:00")
APRIL = utc("2025-04-01T10:00")
LONG_AGO = utc("1969-12-01T00:00")


def local(path: str) -> Path:
    return Path(urlparse(path).path)


def test_replace_table_supports_reading_from_target_and_schema_changes(spark, lake):
    table = lake.table("numbers")
    replace_table(spark.range(3), table)
    replace_table(read_table(spark, table).where("id > 0"), table)
    assert collect_rows(spark.table(table)) == [(1,), (2,)]
    replace_table(
        read_table(spark, table).select((F.col("id") * 2).alias("twice")), table
    )
    assert collect_rows(spark.table(table), "twice") == [(2,), (4,)]
    assert len(list_superseded_versions(spark, table_location(spark, table))) == 2


def test_failed_replace_leaves_table_unchanged(spark, lake):
    table = lake.table("numbers")
    replace_table(spark.range(3), table)
    with pytest.raises(PySparkException):
        replace_table(
            spark.range(100).where(F.assert_true(F.col("id") < 99).isNull()), table
        )
    assert (
        collect_rows(read_table(spark, table))
        == collect_rows(spark.table(table))
        == [(0,), (1,), (2,)]
    )
    replace_table(spark.range(1), table)
    assert collect_rows(read_table(spark, table)) == [(0,)]


def test_reopened_lake_discovers_tables_from_files(spark, lake):
    replace_table(
        spark.createDataFrame([("a", MARCH, "x")], EVENTS_SCHEMA),
        lake.history,
        by_week_of="at",
    )
    reopened = Lake.open(spark, lake.root, f"{lake.database}_again")
    assert collect_rows(spark.table(reopened.history)) == collect_rows(
        read_table(spark, lake.history)
    )


def test_externally_created_table_allows_read_and_merge_but_not_replace(spark, lake):
    table = lake.table("foreign")
    spark.range(2).write.format("orc").saveAsTable(table)
    with pytest.raises(ValueError, match="not created by this library"):
        replace_table(spark.range(5), table)
    assert collect_rows(read_table(spark, table)) == [(0,), (1,)]
    for _ in range(2):
        insert_missing(spark.range(1, 3), table, ["id"])
    assert collect_rows(read_table(spark, table)) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("threshold", ["-1", "3k", "10m"])
def test_insert_missing_is_idempotent_and_preserves_existing_rows(
    spark, lake, threshold
):
    keys = [("a", MARCH), (None, MARCH), ("a", None), (None, None), ("a", LONG_AGO)]
    existing_rows = [(*key, "old") for key in keys]
    new_rows = [("a", APRIL, "new"), ("", MARCH, "new"), ("A", None, "new")]
    incoming_df = materialize(
        spark.createDataFrame(
            [(key, ts, "new") for key, ts, _ in existing_rows] + new_rows, EVENTS_SCHEMA
        ).coalesce(1)
    )
    insert_missing(
        spark.createDataFrame(existing_rows, EVENTS_SCHEMA),
        lake.history,
        ["at", "key"],
        by_week_of="at",
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for _ in range(2):
            insert_missing(incoming_df, lake.history, ["at", "key"])
    assert collect_rows(spark.table(lake.history)) == collect_rows(
        spark.createDataFrame(existing_rows + new_rows, EVENTS_SCHEMA)
    )


def test_insert_missing_after_partial_write_adds_only_missing_rows(spark, lake):
    df = spark.createDataFrame([("a", MARCH, "x"), ("b", APRIL, "y")], EVENTS_SCHEMA)
    insert_missing(df, lake.history, ["at", "key"], by_week_of="at")
    version_dir = local(table_version(spark, lake.history).path)
    committed_file = next(version_dir.glob("*/*.parquet"))
    # Simulate a killed job: the task finished, but the job never committed its output file.
    uncommitted_file = (
        version_dir
        / "_temporary/0/task_202503040000_0001_m_000000"
        / committed_file.relative_to(version_dir)
    )
    uncommitted_file.parent.mkdir(parents=True)
    committed_file.rename(uncommitted_file)
    assert read_table(spark, lake.history).count() == 1
    insert_missing(df, lake.history, ["at", "key"])
    assert collect_rows(read_table(spark, lake.history)) == collect_rows(df)


@pytest.mark.parametrize("by_week_of, files", [(None, 1), ("at", 2)])
def test_compaction_merges_files_and_preserves_rows_and_metadata(
    spark, lake, by_week_of, files
):
    df = spark.createDataFrame([("a", MARCH, "x"), (None, None, "y")], EVENTS_SCHEMA)
    replace_table(df, lake.history, by_week_of, origin="test")
    append_rows(df, lake.history)
    compact_table(spark, lake.history)
    assert collect_rows(spark.table(lake.history)) == collect_rows(df.union(df))
    assert len(spark.table(lake.history).inputFiles()) == files
    assert table_version(spark, lake.history).manifest["origin"] == "test"


def test_sorted_compaction_range_partitions_files(spark, lake):
    df = spark.range(4_000).select(
        F.greatest(F.col("id") * 37 % 1_000, F.lit(600)).alias("n"), "id"
    )
    replace_table(df.withColumn("at", F.lit(MARCH)), lake.history, by_week_of="at")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        compact_table(spark, lake.history, sort_by=["n"])
    paths = map(local, spark.table(lake.history).inputFiles())
    values_per_file = sorted(
        pq.ParquetFile(path).read()["n"].to_pylist() for path in paths
    )
    assert [(n,) for values in values_per_file for n in values] == collect_rows(df, "n")
    assert max(map(len, values_per_file)) < 2_000


def test_scratch_scope_uses_shared_root_and_deletes_only_its_own_files(spark):
    outer_path = local(create_scratch_folder(spark))
    with scratch_scope():
        inner_path = local(materialize(spark.range(3)).inputFiles()[0])
        assert inner_path.is_relative_to(
            local(spark.conf.get(CHECKPOINT_DIR_KEY, None) or get_scratch_root(spark))
        )
    assert outer_path.exists() and not inner_path.exists()
