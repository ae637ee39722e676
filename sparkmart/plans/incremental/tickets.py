"""Incremental ticket loads: delete+insert, bounded merge, schema evolution and daily counts."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.utc import timestamp_literal, utc_date, utc_month
from sparkmart.models.model import define_table, define_incremental_table
from sparkmart.models.staging import EDIT_ORDER, STG_TICKETS
from sparkmart.operators.frames import (
    broadcast_if_small,
    conform_to_schema,
    with_labels,
    union_all,
)
from sparkmart.operators.matching import semi_join
from sparkmart.operators.schema_change import OnSchemaChange
from sparkmart.plans.schedule import LOAD_SCHEDULE, OCTOBER, Run, Schedule
from sparkmart.session import run_in_parallel
from sparkmart.sinks.incremental import append, delete_insert, overwrite_partitions
from sparkmart.sinks.spec import Partitioning
from sparkmart.sinks.totals import AggregateTable
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources

TICKET_BATCHES = define_table(
    "inc_ticket_last_batch",
    "All rows of each ticket from the last batch that named it.",
    partitioning=Partitioning.by_id_range("ticket_id"),
)
RECENT_TICKETS = define_table(
    "inc_ticket_bounded",
    "One row per ticket, and one more for each edit that came when it was too old to be matched.",
    ["ticket_id"],
    partitioning=Partitioning.by_column("created_month"),
)
TICKET_DAYS = define_incremental_table(
    "int_ticket_day",
    "One row per ticket, with the day on which it is counted.",
    "ticket_id",
)
DAILY_TICKET_VOLUME = define_table(
    "fct_daily_ticket_volume",
    "One row per day on which tickets were created.",
    ["ticket_date"],
)
TICKETS_BY_STRATEGY = {
    "append": define_table("inc_ticket_appended", "One row per delivered ticket row."),
    "delete_insert": define_table(
        "inc_ticket_replaced",
        "All rows of each ticket from the last batch that named it.",
        partitioning=Partitioning.by_id_range("ticket_id"),
    ),
    "partition_overwrite": define_table(
        "inc_ticket_by_day",
        "One row per delivered ticket row, in the partition of the day of its edit.",
        partitioning=Partitioning.by_day("updated_at"),
    ),
}


def inc_ticket_delete_insert(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
) -> DataFrame:
    """Delete the existing rows for each ticket in a batch, then insert the batch's rows."""
    table = (warehouse or Warehouse.scratch(spark)).table(TICKET_BATCHES)
    for run in schedule.pending(table, crm_sources(spark, source_dir), "raw_tickets"):
        batch = STG_TICKETS.compute(run.batch).select(
            "ticket_id",
            "stage_id",
            "priority",
            "resolved_at",
            *EDIT_ORDER,
            run.stamp("run_no"),
        )
        delete_insert(table, batch, ["ticket_id"], run=run.mark)
    return table.read()


def inc_ticket_bounded_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
    months_searched: int = 1,
) -> DataFrame:
    """Merge updated tickets, matching only against recently created ones.

    Matching starts ``months_searched`` calendar months before the previous run's month, so older
    partitions are pruned. An update to an older ticket inserts an additional row for it.
    """
    table = (warehouse or Warehouse.scratch(spark)).table(RECENT_TICKETS)
    month = utc_month("created_at").alias("created_month")
    columns = ["stage_id", "created_at", "resolved_at", "updated_at"]
    for run in schedule.pending(table, crm_sources(spark, source_dir), "raw_tickets"):
        updates = STG_TICKETS.changed_in(run.batch, ["ticket_id", *columns])
        batch = updates.select("ticket_id", run.stamp("run_no"), *columns, month)
        partition_filter = None
        if run.batch.since:
            min_month = F.add_months(
                utc_month(timestamp_literal(run.batch.since)), -months_searched
            )
            partition_filter = F.col("created_month") >= min_month
        delete_insert(table, batch, match_where=partition_filter, run=run.mark)
    return table.read().drop("created_month")


def fct_daily_ticket_volume(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
) -> DataFrame:
    """Count distinct tickets per creation date. Late-arriving rows update earlier dates."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tickets = warehouse.table(TICKET_DAYS)
    volume = AggregateTable(
        warehouse.table(DAILY_TICKET_VOLUME), tickets, "ticket_count"
    )
    ticket_date = utc_date("created_at").alias("ticket_date")
    for run in schedule.pending(tickets, crm_sources(spark, source_dir), "raw_tickets"):
        batch = STG_TICKETS.compute(run.batch).select(
            "ticket_id", ticket_date, *EDIT_ORDER
        )
        volume.merge(STG_TICKETS.latest(batch), newer_by=EDIT_ORDER, run=run.mark)
    volume.catch_up()
    return volume.table.read()


def inc_schema_strategies(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    changed_at: datetime = OCTOBER,
    on_append: OnSchemaChange = OnSchemaChange.APPEND_NEW_COLUMNS,
    on_delete_insert: OnSchemaChange = OnSchemaChange.IGNORE,
    on_overwrite: OnSchemaChange = OnSchemaChange.SYNC_ALL_COLUMNS,
) -> DataFrame:
    """Load tickets with three strategies while ``owner_id`` replaces ``priority`` in the schema.

    Each strategy has its own table and schema change policy. Returns the union of the three
    tables, with the strategy name and flags showing which of the two columns each table has.
    """
    sources, warehouse = crm_sources(spark, source_dir), warehouse or Warehouse.scratch(
        spark
    )
    delete_insert_by_ticket = partial(delete_insert, key=["ticket_id"])
    strategies = {
        "append": (append, _get_batch_rows, on_append),
        "delete_insert": (delete_insert_by_ticket, _get_batch_rows, on_delete_insert),
        "partition_overwrite": (
            overwrite_partitions,
            _get_rows_for_affected_days,
            on_overwrite,
        ),
    }
    changed_columns = {"priority": "string", "owner_id": "bigint"}
    schema = {
        "ticket_id": "bigint",
        "updated_at": "timestamp_ltz",
        **changed_columns,
        "run_no": "int",
    }

    def run_strategy(name: str) -> DataFrame:
        table = warehouse.table(TICKETS_BY_STRATEGY[name])
        write, get_rows, policy = strategies[name]
        for run in Schedule((changed_at, None)).pending(table, sources, "raw_tickets"):
            active_column = "priority" if run.cutoff else "owner_id"
            batch = get_rows(run).select(
                "ticket_id", "updated_at", active_column, run.stamp("run_no")
            )
            write(table, batch, on_schema_change=policy, run=run.mark)
        column_flags = {
            f"has_{column}": F.lit(column in table.version.columns)
            for column in changed_columns
        }
        return with_labels(
            conform_to_schema(table.read(), schema), strategy=name
        ).withColumns(column_flags)

    return union_all(
        run_in_parallel(spark, *[partial(run_strategy, name) for name in strategies])
    )


def _get_batch_rows(run: Run) -> DataFrame:
    return STG_TICKETS.compute(run.batch)


def _get_rows_for_affected_days(run: Run) -> DataFrame:
    """Return all rows loaded so far whose ``updated_at`` date appears in the current batch."""
    if run.batch.since is None:
        return _get_batch_rows(run)
    day = utc_date("updated_at").alias("day")
    affected_days = broadcast_if_small(_get_batch_rows(run).select(day).distinct())
    return semi_join(
        STG_TICKETS.compute(run.seen).select("*", day), affected_days, ["day"]
    )
