"""Test that scan, shuffle and rewrite costs scale with batch size rather than table size."""

from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sparkmart import Partitioning, TableSpec
from sparkmart.operators import periods
from sparkmart.operators.snapshots import TimestampStrategy
from sparkmart.plans.builds.nightly import warehouse_nightly_run
from sparkmart.plans.expected import load_expected_sql
from sparkmart.plans.history.point_in_time import fct_deal_daily
from sparkmart.plans.incremental import prescriptions, tickets
from sparkmart.plans.schedule import Schedule
from sparkmart.sinks.histories import take_snapshot
from sparkmart.sinks.incremental import delete_insert, upsert_latest
from sparkmart.sources.registry import Sources
from tests.raw_tables import contact, deal, prescription, make_ticket, write_raw_tables
from tests.support import (
    assert_matches_sql,
    at,
    list_files,
    collect_sorted_rows,
    count_shuffled_rows,
)

DAYS = ["2024-03-01", "2024-03-02"]
RUN_DATES = [at("2024-03-02"), at("2024-03-03")]
BY_RANGE = Partitioning.by_id_range("id", width=5000)
STRATEGIES = {
    "merge": (BY_RANGE, lambda table, df: upsert_latest(table, df, ["edited"])),
    "delete_insert": (BY_RANGE, delete_insert),
    "snapshot": (
        Partitioning.by_open_versions("id", width=5000),
        lambda table, df: take_snapshot(table, df, ["id"], TimestampStrategy("edited")),
    ),
}


@pytest.mark.parametrize("name", STRATEGIES)
def test_small_batch_limits_shuffle_and_skips_other_partitions(
    spark, warehouse, monkeypatch, name
):
    def write_spy(writer, *args, original_write=DataFrameWriter.parquet):
        shuffled_row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, *args)

    (partitioning, strategy), shuffled_row_counts = STRATEGIES[name], []
    table = warehouse.table(TableSpec("target", key=["id"], partitioning=partitioning))
    strategy(
        table, spark.range(20_000).selectExpr("id", "timestamp_seconds(1) AS edited")
    )
    unaffected_files = set(table.read(["2", "3"]).inputFiles())
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    strategy(
        table,
        spark.range(0, 10_000, 200).selectExpr("id", "timestamp_seconds(2) AS edited"),
    )
    assert 50 <= sum(shuffled_row_counts) <= 6 * 50
    assert unaffected_files == set(table.read(["2", "3"]).inputFiles())
    assert table.read().where("edited > timestamp_seconds(1)").count() == 50


@pytest.fixture
def folder(tmp_path):
    return write_raw_tables(
        tmp_path,
        raw_contacts=[contact(n, day) for n, day in enumerate(DAYS)],
        raw_deals=[deal(1, day, contact_id=1, amount="5") for day in DAYS],
        raw_tickets=[make_ticket(1, day, created_at=DAYS[0]) for day in DAYS],
        raw_prescriptions=[
            prescription(n, day, contact_id=1, created_at=day)
            for n, day in enumerate(DAYS)
        ],
    )


@pytest.fixture
def scans(spark, monkeypatch):
    """Count scans per raw table. Each table is a single file, so each scan runs one task."""

    def read_spy(sources, name, original_read=Sources.read):
        def count_scan(batches, counter=counters[name]):
            counter.add(1)
            yield from batches

        df = original_read(sources, name)
        return df.mapInArrow(count_scan, df.schema)

    counters = defaultdict(lambda: spark.sparkContext.accumulator(0))
    monkeypatch.setattr(Sources, "read", read_spy)
    return counters


@pytest.mark.parametrize(
    ("job", "per_run"),
    [
        (prescriptions.inc_partition_overwrite, 1),
        (prescriptions.inc_microbatch_backfill, 2),
        (tickets.inc_ticket_bounded_merge, 2),
        (tickets.fct_daily_ticket_volume, 1),
    ],
)
def test_incremental_run_rescans_source_only_for_earlier_loads(
    spark, folder, warehouse, scans, job, per_run
):
    for run_date in RUN_DATES:
        scans.clear()
        job(spark, folder, warehouse, Schedule([run_date]))
    assert [counter.value for counter in scans.values()] == [per_run]


def test_nightly_run_scans_once_for_freshness_and_once_for_batch(
    spark, folder, warehouse, scans
):
    warehouse_nightly_run(spark, folder, warehouse, RUN_DATES)
    assert scans["raw_contacts"].value == scans["raw_deals"].value == 2 * len(RUN_DATES)


def test_run_without_new_data_writes_no_rows(spark, folder, warehouse):
    fact = prescriptions.inc_prescription_fact(
        spark, folder, warehouse, Schedule(RUN_DATES)
    )
    assert collect_sorted_rows(fact.where("patient_key IS NOT NULL"), "source_run") == [
        (1,),
        (2,),
    ]
    later_schedule = Schedule([at("2025-01-01")])
    fact_after_rerun = prescriptions.inc_prescription_fact(
        spark, folder, warehouse, later_schedule
    )
    assert set(fact_after_rerun.inputFiles()) == set(fact.inputFiles())


def test_daily_snapshot_rows_per_task_are_bounded(
    spark, tmp_path, warehouse, monkeypatch
):
    def write_spy(writer, *args, original_write=DataFrameWriter.parquet):
        per_task = (
            writer._df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        max_partition_sizes.append(per_task.agg(F.max("count")).first()[0])
        original_write(writer, *args)

    deals = [deal(n, DAYS[0], stage_id=1) for n in range(1000)]
    max_partition_sizes = []
    for day in (10, 27):
        deals += [
            deal(n, f"2024-12-{day}", stage_id=day) for n in range(0, 1000 + day, 9)
        ]
    source_dir = write_raw_tables(tmp_path, raw_deals=deals)
    monkeypatch.setattr(periods, "DAILY_ROWS_PER_TASK", 3000, raising=False)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    result = fct_deal_daily(spark, source_dir, warehouse)
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 4500
    assert_matches_sql(
        result.toArrow(), source_dir, load_expected_sql("fct_deal_daily")
    )


def test_daily_snapshot_row_is_smaller_on_disk_than_its_key_string(
    spark, tmp_path, warehouse
):
    source_dir = write_raw_tables(
        tmp_path, raw_deals=[deal(n, DAYS[0]) for n in range(5000)]
    )
    assert fct_deal_daily(spark, source_dir, warehouse).count() == 31 * 5000
    assert (
        sum(path.stat().st_size for path in list_files(warehouse.root)) < 31 * 5000 * 32
    )
