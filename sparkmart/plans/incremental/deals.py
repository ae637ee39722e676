"""Incremental deal loads: append, start date filter, lookback, audited merge and full refresh."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.keys import surrogate_key
from sparkmart.models.model import define_table, define_incremental_table
from sparkmart.models.staging import EDIT_ORDER, STG_DEALS, get_deal_change_log
from sparkmart.operators.diff import table_diff
from sparkmart.operators.frames import literal_frame
from sparkmart.plans.schedule import LOAD_SCHEDULE, Schedule, get_load_watermark
from sparkmart.session import run_in_parallel
from sparkmart.sinks.incremental import filter_after_high_water_mark, append, merge
from sparkmart.sinks.table import Table
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.registry import Sources

START_DATE = date(2024, 1, 1)
LOOKBACK_DAYS = 3
# Columns used for change detection in audits. The amount is compared in its raw form.
AUDITED_COLUMNS = ("stage_id", "close_date", "amount", "updated_at")
MERGE_COUNTS = (
    "rows_read",
    "inserted",
    "updated",
    "unchanged",
    "untouched",
    "target_rows",
)

DEAL_ARCHIVE = define_table(
    "inc_deal_archive", "One row per delivered deal row, copies included."
)
CLOSING_DEALS = define_incremental_table(
    "inc_deal_closing",
    "One row per deal; frozen if it closed before the start date.",
    "deal_id",
)
LAST_START_DATE = define_table(
    "int_deal_closing_start", "The start date of the last run."
)
LOOKBACK_DEALS = define_incremental_table(
    "inc_deal_lookback", "One row per deal, as last merged.", "deal_id"
)
AUDITED_DEALS = define_incremental_table(
    "inc_deal_audited", "One row per deal, as last edited.", "deal_id"
)
PROTECTED_DEALS = define_incremental_table(
    "inc_deal_protected", "One row per deal; guarded against a full refresh.", "deal_id"
)


def inc_deal_append(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
) -> DataFrame:
    """Append each batch of deal rows. The table tracks its runs, so reruns are idempotent."""
    table = (warehouse or Warehouse.scratch(spark)).table(DEAL_ARCHIVE)
    columns = ["deal_id", "contact_id", "stage_id", "amount", "updated_at", "loaded_at"]
    for run in schedule.pending(table, crm_sources(spark, source_dir), "raw_deals"):
        batch = get_deal_change_log(run.batch).select(*columns, run.stamp("run_no"))
        append(table, batch, run=run.mark)
    return table.read()


def inc_deal_start_date(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
    start_date: date = START_DATE,
) -> DataFrame:
    """Load all deals initially, then reprocess only those that close on or after ``start_date``.

    If ``start_date`` is unchanged, only deals in the new batch need to be reprocessed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table(CLOSING_DEALS)
    state_table = warehouse.table(LAST_START_DATE)
    columns = ["deal_id", "deal_name", "amount", "close_date", "updated_at"]
    previous_start = (
        state_table.read().first().start_date if state_table.exists else None
    )
    for run in schedule.pending(table, crm_sources(spark, source_dir), "raw_deals"):
        is_unchanged = previous_start == start_date and get_load_watermark(
            state_table
        ) == get_load_watermark(table)
        deals = STG_DEALS.changed_in(run.batch if is_unchanged else run.seen, columns)
        if table.exists:
            deals = deals.where(F.col("close_date") >= start_date)
        batch = deals.select(surrogate_key("deal_id").alias("deal_key"), *columns)
        merge(table, batch, order_by=None, run=run.mark)
        state_table.replace(
            literal_frame(spark, [(start_date,)], "start_date date"), run=run.mark
        )
        previous_start = start_date
    return table.read()


def inc_deal_lookback(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
    lookback_days: float = LOOKBACK_DAYS,
) -> DataFrame:
    """Merge updates past the high-water mark, with a lookback to catch most late-arriving rows."""
    table = (warehouse or Warehouse.scratch(spark)).table(LOOKBACK_DEALS)
    lookback = timedelta(days=lookback_days)
    for run in schedule.pending(table, crm_sources(spark, source_dir), "raw_deals"):
        updates = filter_after_high_water_mark(
            get_deal_change_log(run.seen), table, "updated_at", lookback
        )
        batch = updates.select(
            "deal_id", "stage_id", "amount", "close_date", *EDIT_ORDER
        )
        merge(table, batch, EDIT_ORDER, run=run.mark)
    return table.read()


def inc_delta_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
) -> DataFrame:
    """Merge each batch of deals, log its row counts and return them for each successful run."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table(AUDITED_DEALS)
    for run in schedule.pending(table, crm_sources(spark, source_dir), "raw_deals"):
        with warehouse.audit.record(str(run.number), table.spec.name) as entry:
            entry.counts = _merge_and_count(table, _read_raw_deals(run.batch), run.mark)
            entry.row_count = entry.counts["target_rows"]
    return (
        warehouse.audit.read()
        .where((F.col("model") == table.spec.name) & (F.col("status") == "success"))
        .select(
            F.col("run_id").cast("int").alias("run_no"),
            *[F.col("counts")[name].alias(name) for name in MERGE_COUNTS],
        )
    )


def inc_full_refresh_repair(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
    lift_protection: bool = False,
) -> DataFrame:
    """Load deals by high-water mark, run a full refresh and return the late rows it repaired.

    The table is protected, so the full refresh fails unless ``lift_protection`` is set.
    """
    table = (warehouse or Warehouse.scratch(spark)).table(PROTECTED_DEALS)
    for run in schedule.pending(table, crm_sources(spark, source_dir), "raw_deals"):
        updates = filter_after_high_water_mark(
            _read_raw_deals(run.seen), table, "updated_at"
        )
        merge(table, updates, EDIT_ORDER, run=run.mark)
    table.set_protected(True)

    before_refresh = table.read()
    loaded_sources = crm_sources(spark, source_dir).loaded_between(
        None, get_load_watermark(table)
    )
    with table.unprotected() if lift_protection else nullcontext():
        table.replace(
            STG_DEALS.latest(_read_raw_deals(loaded_sources)),
            run=table.version.last_run,
        )
    change = F.col("change")
    return table_diff(
        before_refresh, table.read(), ["deal_id"], AUDITED_COLUMNS
    ).select(
        "deal_id",
        F.when(change == "changed", "updated").otherwise(change).alias("repair"),
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in ("updated_at", "stage_id")
            for side in ("old", "new")
        ],
    )


def _read_raw_deals(sources: Sources) -> DataFrame:
    loaded_at = F.col("_loaded_at").alias("loaded_at")
    return sources.read("raw_deals").select("deal_id", *AUDITED_COLUMNS, loaded_at)


def _merge_and_count(table: Table, batch: DataFrame, run: int) -> dict[str, int]:
    """Merge a batch and return its row counts.

    The untouched count is derived from the table total because the merge may skip partitions.
    """
    options = {"newer_by": EDIT_ORDER, "audited": AUDITED_COLUMNS, "run": run}
    merge_batch = partial(merge, table, batch, EDIT_ORDER, **options)
    action_counts, rows_read = run_in_parallel(table.spark, merge_batch, batch.count)
    target_rows = table.read().count()
    untouched = target_rows - sum(action_counts.values())
    return {
        "rows_read": rows_read,
        **action_counts,
        "untouched": untouched,
        "target_rows": target_rows,
    }
