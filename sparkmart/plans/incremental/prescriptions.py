"""Incremental prescription loads: fact merge, monthly partition overwrite and daily microbatches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.utc import from_epoch_micros, utc_date
from sparkmart.models.dimensions import build_key_maps
from sparkmart.models.facts import count_unresolved_keys, with_prescription_keys
from sparkmart.models.model import define_table, define_incremental_table
from sparkmart.models.staging import LOAD_ORDER, STG_PRESCRIPTIONS
from sparkmart.operators.frames import cached
from sparkmart.plans.schedule import LOAD_SCHEDULE, Schedule, get_load_watermark
from sparkmart.sinks.incremental import merge, merge_by_partition, rebuild_days
from sparkmart.sinks.spec import Partitioning
from sparkmart.sinks.table import Table
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.registry import Sources

PRESCRIPTION_FACT = define_incremental_table(
    "inc_prescription",
    "One row per prescription. It keeps the business ids, to fill in keys that arrive late.",
    "prescription_id",
)
MONTHLY_PRESCRIPTIONS = define_table(
    "inc_prescription_by_month",
    "One row per prescription, in the partition of its month of issue.",
    ["prescription_id"],
    partitioning=Partitioning.by_column("month"),
)
DAILY_PRESCRIPTIONS = define_table(
    "inc_prescription_by_day",
    "One row per day and prescription created on it, as that day's last build saw it.",
    ["event_date", "prescription_id"],
    partitioning=Partitioning.by_column("event_date"),
)


def inc_prescription_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
) -> DataFrame:
    """Merge new batches into the prescription fact table. The result matches a full refresh.

    Existing rows are merged again only when a late-arriving contact or doctor resolves a key.
    """
    table = (warehouse or Warehouse.scratch(spark)).table(PRESCRIPTION_FACT)
    business_keys = ["prescription_id", "contact_id", "owner_id"]
    dimension_keys = ["patient_key", "doctor_key"]
    measures = ["prescription_date", "dosage_amount", "quantity"]
    unresolved_count = count_unresolved_keys(
        patient_key="contact_id", doctor_key="owner_id"
    )
    source_tables = ["raw_prescriptions", "raw_contacts", "raw_owners"]
    for run in schedule.pending(table, crm_sources(spark, source_dir), *source_tables):
        # Existing rows carry their previous unresolved key count. New rows get null, so they
        # always pass the change filter below.
        batch = STG_PRESCRIPTIONS.compute(run.batch).withColumn(
            "awaited", F.lit(None).cast("int")
        )
        candidates = batch.select(
            *business_keys, *measures, "loaded_at", run.stamp("source_run"), "awaited"
        )
        if table.exists:
            unresolved = (
                table.read()
                .where(unresolved_count > 0)
                .withColumn("awaited", unresolved_count)
            )
            candidates = candidates.unionByName(unresolved[candidates.columns])
        patients, doctors = build_key_maps(run.seen).values()
        with cached(STG_PRESCRIPTIONS.latest(candidates)) as latest:
            resolved = with_prescription_keys(latest, patients, doctors)
            upserts = resolved.where(
                ~unresolved_count.eqNullSafe(F.col("awaited"))
            ).drop("awaited")
            merge(table, upserts, order_by=None, newer_by=LOAD_ORDER, run=run.mark)
    return table.read()[
        [
            "prescription_key",
            "prescription_id",
            *dimension_keys,
            *measures,
            "source_run",
        ]
    ]


def inc_partition_overwrite(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
) -> DataFrame:
    """Overwrite the monthly partitions that receive new prescriptions or lose corrected ones."""
    table = (warehouse or Warehouse.scratch(spark)).table(MONTHLY_PRESCRIPTIONS)
    month = F.trunc("prescription_date", "month").alias("month")
    for run in schedule.pending(
        table, crm_sources(spark, source_dir), "raw_prescriptions"
    ):
        batch = STG_PRESCRIPTIONS.compute(run.batch).select(
            "prescription_id",
            month,
            "prescription_date",
            "quantity",
            "dosage_amount",
            "loaded_at",
        )
        audit_columns = {"partition_run": F.lit(run.number)}
        merge_by_partition(table, batch, LOAD_ORDER, stamp=audit_columns, run=run.mark)
    return table.read().drop("loaded_at")


def inc_microbatch_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
    begin: date = date(2024, 1, 1),
    end: date | None = None,
    lookback_days: int = 3,
    backfill: Sequence[date] | None = None,
) -> DataFrame:
    """Build prescriptions in independent microbatches, one per creation date from ``begin``.

    Each run builds the days from ``lookback_days`` before the previous cutoff up to its own cutoff.
    A run without a cutoff builds up to ``end``, which defaults to the date of its latest load. If
    ``backfill`` is given as (first date, last date), that range is rebuilt in an additional run.
    """
    sources = crm_sources(spark, source_dir)
    table = (warehouse or Warehouse.scratch(spark)).table(DAILY_PRESCRIPTIONS)
    for run in schedule.pending(table, sources, "raw_prescriptions"):
        since = run.batch.since
        start_date = since.date() - timedelta(days=lookback_days) if since else begin
        end_date = (run.batch.until - timedelta(microseconds=1)).date()
        end_date = end if end and not run.cutoff else end_date
        _rebuild_date_range(table, run.seen, max(start_date, begin), end_date, run.mark)
    if backfill:
        _rebuild_date_range(
            table,
            sources.loaded_between(None, get_load_watermark(table)),
            *backfill,
            mark=None,
        )
    return table.read()


def _rebuild_date_range(
    table: Table, sources: Sources, start_date: date, end_date: date, mark: int | None
) -> None:
    """Rebuild an inclusive date range as the table's next run.

    Only a later load can correct a row, so data loaded before the range's first row is skipped.
    """
    event_date = utc_date("created_at").alias("event_date")
    in_range = STG_PRESCRIPTIONS.compute(sources).where(
        event_date.between(start_date, end_date)
    )
    first_load_micros = in_range.agg(F.unix_micros(F.min("loaded_at"))).first()[0]
    since = (
        sources.until
        if first_load_micros is None
        else from_epoch_micros(first_load_micros)
    )
    run_no = F.lit(table.version.runs + 1).alias("run_no")
    prescriptions = STG_PRESCRIPTIONS.current(
        sources.loaded_between(since, sources.until)
    ).select(event_date, "prescription_id", "quantity", "dosage_amount", run_no)
    rebuild_days(table, prescriptions, start_date, end_date, run=mark)
