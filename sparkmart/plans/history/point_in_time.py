"""Point-in-time queries, periodic snapshots and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.keys import surrogate_key
from sparkmart.functions.utc import timestamp_literal, utc_date
from sparkmart.models.model import define_table
from sparkmart.models.staging import (
    EDIT_ORDER,
    STG_CONTACTS,
    STG_DEALS,
    STG_STAGES,
    STG_TICKETS,
    get_deal_change_log,
    with_stage_id,
)
from sparkmart.operators.frames import broadcast_if_small
from sparkmart.operators.history import get_version_as_of
from sparkmart.operators.joins import asof_join
from sparkmart.operators.matching import semi_join, anti_join
from sparkmart.operators.periods import (
    build_daily_snapshots,
    date_series,
    count_open_items_per_day,
    repartition_for_periods,
    build_snapshots_as_of,
)
from sparkmart.sinks.incremental import rebuild_days
from sparkmart.sinks.spec import Partitioning
from sparkmart.sinks.table import Table
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources

QUARTER_ENDS = (
    date(2023, 12, 31),
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2024, 12, 31),
)
DECEMBER_RUNS = (
    (date(2024, 12, 1), date(2024, 12, 24)),
    (date(2024, 12, 25), date(2024, 12, 31)),
)

DEALS_WITH_PATIENT = define_table(
    "fct_deal_patient_asof",
    "One row per deal, with its patient as they stood when the deal was created.",
    ["deal_id"],
)
DEAL_DAILY = define_table(
    "fct_deal_daily",
    "One row per deal and day, in the state in which the day left it.",
    ["deal_id", "snapshot_date"],
    partitioning=Partitioning.by_column("snapshot_date", gather=False),
    # The hex surrogate key dominates row size; zstd halves it, while Snappy does not compress it.
    compression="zstd",
)
TICKET_BACKLOG = define_table(
    "ticket_backlog_daily",
    "One row per day, with the tickets open at its end.",
    ["backlog_date"],
)


def patients_as_of(
    spark: SparkSession, source_dir: str, moment: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Return each patient's version as of ``moment``, with its validity interval."""
    attributes = ["email", "country_code", "pipeline_stage_id"]
    change_log = STG_CONTACTS.compute(crm_sources(spark, source_dir))
    return get_version_as_of(change_log, ["contact_id"], EDIT_ORDER, attributes, moment)


def stage_counts_at_quarter_end(
    spark: SparkSession, source_dir: str, days: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Count contacts per stage as of the start of each given day."""
    sources = crm_sources(spark, source_dir)
    timestamps = [datetime.combine(day, time.min) for day in days]
    return (
        build_snapshots_as_of(
            STG_CONTACTS.compute(sources), ["contact_id"], EDIT_ORDER, timestamps
        )
        .groupBy(utc_date("as_of").alias("as_of_date"), "pipeline_stage_id")
        .agg(F.count("*").alias("contact_count"))
        .join(STG_STAGES.compute(sources), "pipeline_stage_id", "left")
        .select("as_of_date", "pipeline_stage_id", "stage_name", "contact_count")
    )


def fct_deal_patient_asof(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join each deal to the patient version that was valid when the deal was created."""
    sources = crm_sources(spark, source_dir)
    deals = STG_DEALS.current(sources).select("deal_id", "contact_id", "created_at")
    versions = STG_CONTACTS.edits(STG_CONTACTS.compute(sources)).select(
        "contact_id",
        F.col("updated_at").alias("valid_from"),
        F.col("pipeline_stage_id").alias("patient_stage_id"),
        "email",
        "country_code",
    )
    joined = asof_join(deals, versions, ["contact_id"], "created_at", ["deal_id"])
    enriched_deals = joined.withColumnRenamed("valid_from", "patient_valid_from")
    return (warehouse or Warehouse.scratch(spark)).publish(
        DEALS_WITH_PATIENT, enriched_deals
    )


def fct_deal_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    day_ranges: Sequence[Sequence[date]] = DECEMBER_RUNS,
    full_refresh: bool = False,
) -> DataFrame:
    """Build end-of-day deal snapshots, with one run per ``(first_day, last_day)`` range.

    Each run overwrites only its own date partitions; ``full_refresh`` resets the table first.
    If the previous day's partition exists, the run starts from it instead of the full change log.
    """
    table = (warehouse or Warehouse.scratch(spark)).table(DEAL_DAILY)
    if full_refresh:
        table.start_over()
    state_columns = ["stage_id", "amount", "close_date", *EDIT_ORDER]
    changes = get_deal_change_log(crm_sources(spark, source_dir)).select(
        "deal_id", *state_columns
    )
    key = surrogate_key(*DEAL_DAILY.key).alias("fct_deal_key")
    for first_day, last_day in day_ranges:
        # The writer needs rows sorted by date. Sort before adding the key, which doubles row size.
        daily = _build_daily_deal_states(
            table, changes, first_day, last_day
        ).sortWithinPartitions("snapshot_date")
        rebuild_days(
            table,
            daily.select(key, *DEAL_DAILY.key, *state_columns),
            first_day,
            last_day,
        )
    return table.read().drop(*EDIT_ORDER)


def open_ticket_backlog_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    first_day: date = date(2023, 10, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Count the open tickets at the end of each day.

    Open status comes from the stage rather than ``resolved_at``, so reopened tickets count again.
    """
    sources = crm_sources(spark, source_dir)
    stages = with_stage_id(STG_STAGES.compute(sources)).select("stage_id", "is_closed")
    changes = STG_TICKETS.edits(STG_TICKETS.compute(sources)).join(
        stages, "stage_id", "left"
    )
    daily = count_open_items_per_day(
        changes, ["ticket_id"], "updated_at", "is_closed", first_day, last_day
    )
    backlog = daily.toDF("backlog_date", "open_tickets", "reopened_tickets")
    return (warehouse or Warehouse.scratch(spark)).publish(TICKET_BACKLOG, backlog)


def _build_daily_deal_states(
    table: Table, changes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build daily states, forward-filling deals with no new updates or loads to skip ranking."""
    previous_day = (first_day - timedelta(days=1)).isoformat()
    if previous_day not in table.partitions:
        n_deals = changes.agg(F.approx_count_distinct("deal_id")).first()[0]
        return build_daily_snapshots(
            changes, ["deal_id"], EDIT_ORDER, first_day, last_day, n_deals
        )
    existing = table.read([previous_day]).select(*changes.columns)
    watermark, n_existing = existing.agg(
        F.unix_micros(F.max("loaded_at")), F.count("*")
    ).first()
    is_updated = F.col("updated_at") >= timestamp_literal(
        datetime.combine(first_day, time.min)
    )
    updates = changes.where(
        is_updated | (F.col("loaded_at") >= F.timestamp_micros(F.lit(watermark)))
    )
    changed_keys = broadcast_if_small(
        updates.select("deal_id").distinct(), max_rows=2_000_000
    )
    versions = updates.unionByName(semi_join(existing, changed_keys, ["deal_id"]))
    recomputed = build_daily_snapshots(
        versions, ["deal_id"], EDIT_ORDER, first_day, last_day, changed_keys.count()
    )
    days = date_series(F.lit(first_day), F.lit(last_day))
    n_days = (last_day - first_day).days + 1
    unchanged = anti_join(existing, changed_keys, ["deal_id"])
    unchanged = repartition_for_periods(unchanged, ["deal_id"], n_existing, n_days)
    return recomputed.unionByName(unchanged.withColumn("snapshot_date", days))
