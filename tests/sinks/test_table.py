"""Readers must always see a complete table version, even if a write fails."""

import shutil
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from sparkmart import Partitioning, TableSpec, Warehouse
from sparkmart.sinks.incremental import append, overwrite_partitions
from sparkmart.sinks.table import PartitioningChangedError, ProtectedTableError
from tests.support import (
    SIXTEEN_PARTITIONS_CONF,
    configured,
    list_files,
    collect_sorted_rows,
    visible_rows,
)

NUMBERS_SPEC = TableSpec("numbers", key=["id"])


@pytest.fixture
def table(spark, warehouse):
    warehouse.publish(NUMBERS_SPEC, spark.range(2))
    return warehouse.table(NUMBERS_SPEC)


def test_reading_unbuilt_table_raises(warehouse):
    assert not warehouse.table(NUMBERS_SPEC).exists
    with pytest.raises(FileNotFoundError, match="has not been built"):
        warehouse.table(NUMBERS_SPEC).read()


def test_staged_rows_are_invisible_until_committed(spark, table):
    staged_write = table.stage(spark.range(5, 6))
    assert visible_rows(table) == [(0,), (1,)]
    table.commit_whole(staged_write)
    assert visible_rows(table) == [(5,)]


def test_failed_write_preserves_current_version(spark, table):
    with pytest.raises(Exception, match="planted"):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('planted'), id) AS id")
        )
    assert visible_rows(table) == [(0,), (1,)]


def test_retried_tasks_write_each_row_exactly_once(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planted")

    table.replace(
        spark.range(50, numPartitions=2).mapInArrow(fail_on_first_attempt, "id bigint")
    )
    assert visible_rows(table) == [(n,) for n in range(50)]


def test_snapshot_remains_readable_after_self_overwrite(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert visible_rows(table) == [(10,), (11,)]


def test_rollback_reverts_one_version_at_a_time(spark, table):
    table.replace(spark.range(1).selectExpr("'other columns' AS note"))
    table.replace(spark.range(7, 8))
    assert table.rollback()
    assert visible_rows(table) == [("other columns",)]
    assert table.rollback()
    assert not table.rollback()
    assert visible_rows(table) == [(0,), (1,)]


def test_commit_from_stale_writer_is_rejected(spark, warehouse, table):
    warehouse.publish(NUMBERS_SPEC, spark.range(3, 4))
    with pytest.raises(FileExistsError):
        table.replace(spark.range(9))
    assert visible_rows(table) == [(3,)]


def test_protection_is_persisted_and_lifted_for_one_refresh_only(
    spark, warehouse, table
):
    table.set_protected(True)
    with pytest.raises(ProtectedTableError):
        warehouse.publish(NUMBERS_SPEC, spark.range(1))
    append(table, spark.range(2, 3))
    with pytest.raises(ProtectedTableError):
        table.start_over()
    with table.unprotected():
        table.replace(spark.range(1))
    assert visible_rows(table) == [(0,)]
    assert warehouse.table(NUMBERS_SPEC).version.protected


def test_start_over_is_invisible_until_next_commit(spark, table):
    table.start_over()
    assert visible_rows(table) == [(0,), (1,)]
    append(table, spark.range(8, 9))
    assert visible_rows(table) == [(8,)]
    assert table.rollback()
    assert visible_rows(table) == [(0,), (1,)]


def test_table_state_persists_across_sessions(spark, warehouse, table):
    append(table, spark.range(2, 3), run=4)
    reopened = Warehouse(
        spark.newSession(), warehouse.root, prefix=warehouse.prefix
    ).table(NUMBERS_SPEC)
    assert reopened.has_run(4) and not reopened.has_run(5)
    assert reopened.read().count() == 3


def test_partitioning_change_requires_full_refresh(spark, warehouse, table):
    partitioned = warehouse.table(
        replace(NUMBERS_SPEC, partitioning=Partitioning.by_id_range("id"))
    )
    with pytest.raises(PartitioningChangedError):
        append(partitioned, spark.range(2, 3))
    partitioned.replace(partitioned.read())
    assert visible_rows(partitioned) == [(0,), (1,)]
    assert warehouse.table(NUMBERS_SPEC).read().count() == 2


def test_partition_filter_prunes_partitions(spark, frame, warehouse):
    table = warehouse.table(
        TableSpec("daily", partitioning=Partitioning.by_column("day"))
    )
    table.replace(
        frame(
            "day date, n int", (date(2024, 1, 1), 1), (date(2024, 1, 2), 2), (None, 3)
        )
    )
    # Corrupt this partition's files so the scan fails unless the partition is pruned.
    for path in list_files(table.relation.location, "day=2024-01-02/*.parquet"):
        path.write_text("not parquet")
    for df in (table.read(), spark.table(table.relation.sql_name)):
        assert collect_sorted_rows(
            df.where("day < '2024-01-02' OR day IS NULL"), "n"
        ) == [(1,), (3,)]


def test_string_partition_column_is_rejected_to_avoid_lossy_path_encoding(
    frame, warehouse
):
    spec = TableSpec("by_code", partitioning=Partitioning.by_column("code"))
    with pytest.raises(TypeError, match="code"):
        warehouse.publish(spec, frame("code string, n int", ("01", 1), ("", 2)))


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    table = warehouse.table(
        TableSpec("parts", partitioning=Partitioning.by_column("part"))
    )
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 20) part", "id"
    )
    small_files_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    with configured(spark, SIXTEEN_PARTITIONS_CONF | small_files_conf):
        table.replace(df)
    assert len(table.read(["0"]).inputFiles()) >= 3
    assert table.read().count() == 300_000


def test_small_batch_writes_one_file_per_partition(spark, warehouse):
    range_partitioning = Partitioning.by_id_range("id", width=25)
    table = warehouse.table(replace(NUMBERS_SPEC, partitioning=range_partitioning))
    table.replace(spark.range(0, 1000, 2))
    with configured(spark, SIXTEEN_PARTITIONS_CONF):
        append(table, spark.range(1, 1000, 2))
    assert len(table.read_staged(table.version.writes[0]).inputFiles()) == 40


def test_clustered_files_have_non_overlapping_ranges(spark, warehouse):
    table = warehouse.table(TableSpec("clustered", cluster_by=["day"]))
    table.replace(
        spark.range(200_000).selectExpr("id % 400 AS day", "md5(string(id)) AS filler")
    )
    days_by_file = [
        pq.read_table(path)["day"].to_pylist()
        for path in list_files(table.relation.location)
    ]
    all_days = [day for file_days in sorted(days_by_file) for day in file_days]
    assert len(days_by_file) > 1
    assert all_days == sorted(all_days)


def test_retention_keeps_current_and_previous_versions(spark, table):
    (first_write,) = table.version.writes
    table.replace(spark.range(3))
    assert table.unused_folders() == []
    table.replace(spark.range(4))
    assert [folder.rpartition("=")[2] for folder in table.unused_folders()] == [
        first_write.id
    ]


def test_retention_finds_overwritten_partition_of_active_write(frame, warehouse):
    table = warehouse.table(
        TableSpec("parts", partitioning=Partitioning.by_column("part"))
    )
    table.replace(frame("part int, n int", (1, 0), (2, 0)))
    (first_write,) = table.version.writes
    for n in (1, 2):
        overwrite_partitions(table, frame("part int, n int", (2, n)))
    (unused_dir,) = table.unused_folders()
    assert unused_dir.endswith(f"{first_write.id}/part=2")
    shutil.rmtree(unused_dir.removeprefix("file:"))
    assert table.rollback()
    assert visible_rows(table) == [(1, 0), (2, 1)]


def test_catalog_keeps_partitions_of_only_two_versions_after_many_commits(
    frame, warehouse
):
    table = warehouse.table(
        TableSpec("parts", partitioning=Partitioning.by_column("part", False))
    )
    table.replace(frame("part int, n int", (1, 0), (None, 0)))
    for n in range(1, 50):
        overwrite_partitions(table, frame("part int, n int", (None, n)))
        assert warehouse.table(table.spec).version.number == n + 1
    schema = table.relation.schema
    (backing_table,) = table.spark.catalog.listTables(schema, "parts__files_*")
    assert (
        table.spark.sql(f"SHOW PARTITIONS {schema}.{backing_table.name}").count() == 3
    )
    for n in (48, 47):
        assert table.rollback()
        assert visible_rows(table) == [(None, n), (1, 0)]
