"""Tables maintained incrementally by streaming queries.

State is kept in the target tables rather than Spark's state store. No watermark is needed to
bound it, so late rows are never dropped, and reprocessing a micro-batch is idempotent.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions.utc import timedelta_to_micros, micros_between
from sparkmart.models.facts import with_revenue
from sparkmart.models.model import define_table, define_incremental_table
from sparkmart.models.staging import (
    EDIT_ORDER,
    LOAD_ORDER,
    STG_CONTACTS,
    STG_DEALS,
    STG_PRESCRIPTIONS,
    STG_TICKETS,
    StagingView,
    with_stage_id,
)
from sparkmart.operators.frames import cached, union_all
from sparkmart.operators.ranking import earliest_per_key
from sparkmart.quality.checks import history_checks
from sparkmart.sinks.batch_keys import BatchKeys
from sparkmart.sinks.histories import merge_edits_into_history
from sparkmart.sinks.incremental import append, upsert_latest
from sparkmart.sinks.totals import AggregateTable
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import CRM_TABLES
from sparkmart.streaming.feed import Feed

# Compact a range partition into one file once this many batches have each appended a small file.
_MAX_APPENDS = 16

LIVE_DEALS = define_incremental_table(
    "live_deal", "One row per deal, in its latest state.", "deal_id"
)
LIVE_CONTACT_HISTORY = define_incremental_table(
    "live_contact_history",
    "One row per edit of a contact.",
    "contact_id",
    "valid_from",
    checks=history_checks("contact_id", "email"),
)
LIVE_PRESCRIPTIONS = define_incremental_table(
    "live_prescription_revenue",
    "One row per prescription, with what it adds to the daily revenue.",
    "prescription_id",
)
LIVE_DAILY_REVENUE = define_table(
    "live_daily_revenue", "One row per day with prescriptions.", ["prescription_date"]
)
ON_TIME_TICKET_EDITS = define_incremental_table(
    "ticket_edits",
    "One row per ticket edit that arrived in time.",
    "ticket_id",
    "updated_at",
)
LATE_TICKET_EDITS = define_incremental_table(
    "ticket_edits_late",
    "One row per ticket edit that needs a backfill.",
    "ticket_id",
    "updated_at",
)


def upsert_deals(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Upsert the latest record for each deal, ignoring stale updates that arrive out of order."""
    table = warehouse.table(LIVE_DEALS)
    deals_df = with_stage_id(_read_staged_stream(STG_DEALS, feed, warehouse)).select(
        "deal_id",
        "deal_name",
        "contact_id",
        "stage_id",
        "amount",
        "close_date",
        *EDIT_ORDER,
    )

    def process_batch(batch_df: DataFrame) -> None:
        upsert_latest(table, batch_df, EDIT_ORDER)

    return feed.for_each_batch(deals_df, process_batch, table.relation)


def version_contacts(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Maintain one SCD Type 2 version per contact edit, inserting late edits by event time."""
    table = warehouse.table(LIVE_CONTACT_HISTORY)
    contacts_df = _read_staged_stream(STG_CONTACTS, feed, warehouse).select(
        "contact_id", "email", "country_code", "pipeline_stage_id", *EDIT_ORDER
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            merge_edits_into_history(table, batch_df, ["contact_id"], *EDIT_ORDER)

    return feed.for_each_batch(contacts_df, process_batch, table.relation)


def aggregate_daily_revenue(
    feed: Feed, products_df: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Maintain daily revenue totals using prices from the staged ``products_df``.

    A correction retracts the prescription's previous contribution, even if its date changed.
    """
    detail_table = warehouse.table(LIVE_PRESCRIPTIONS)
    daily_table = warehouse.table(LIVE_DAILY_REVENUE)
    has_date = "prescription_date IS NOT NULL"
    totals = AggregateTable(
        daily_table, detail_table, "prescription_count", ["revenue"], where=has_date
    )

    def process_batch(batch_df: DataFrame) -> None:
        priced_df = with_revenue(STG_PRESCRIPTIONS.latest(batch_df), products_df)
        sales_df = priced_df.select(
            "prescription_id", "prescription_date", "revenue", *LOAD_ORDER
        )
        totals.merge(sales_df, newer_by=LOAD_ORDER)

    prescriptions_df = _read_staged_stream(STG_PRESCRIPTIONS, feed, warehouse).select(
        "prescription_id", "product_id", "quantity", "prescription_date", *LOAD_ORDER
    )
    return feed.for_each_batch(prescriptions_df, process_batch, daily_table.relation)


def route_ticket_edits(
    feed: Feed, warehouse: Warehouse, lookback: timedelta
) -> StreamingQuery:
    """Deduplicate ticket edits and route those first loaded beyond ``lookback`` to the late table.

    Files must arrive in load order. Duplicates are detected no matter how late they arrive.
    """
    on_time_table = warehouse.table(ON_TIME_TICKET_EDITS)
    late_table = warehouse.table(LATE_TICKET_EDITS)
    key_columns = on_time_table.spec.key
    is_late = micros_between("updated_at", "loaded_at") > timedelta_to_micros(lookback)

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        batch_keys = BatchKeys.of(on_time_table, batch_df)
        min_updated_micros = batch_df.agg(F.unix_micros(F.min("updated_at"))).first()[0]
        is_candidate = F.col("updated_at") >= F.timestamp_micros(
            F.lit(min_updated_micros)
        )
        stored_dfs = [
            table.read(batch_keys.partitions)
            for table in (on_time_table, late_table)
            if table.exists
        ]
        candidate_dfs = [batch_keys.within(df.where(is_candidate)) for df in stored_dfs]
        existing_dfs = [df.withColumn("_is_new", F.lit(False)) for df in candidate_dfs]
        combined_df = union_all(
            [batch_df.withColumn("_is_new", F.lit(True)), *existing_dfs]
        )
        earliest_df = earliest_per_key(
            combined_df, key_columns, ["_is_new", *LOAD_ORDER]
        )
        return earliest_df.where("_is_new").drop("_is_new")

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df), cached(deduplicate_batch(batch_df)) as new_edits_df:
            for table, condition in ((on_time_table, ~is_late), (late_table, is_late)):
                append(table, new_edits_df.where(condition))
                table.compact(_MAX_APPENDS)

    tickets_df = _read_staged_stream(STG_TICKETS, feed, warehouse)
    edits_df = tickets_df.select(*key_columns, "stage_id", "owner_id", "loaded_at")
    return feed.for_each_batch(edits_df, process_batch, on_time_table.relation)


def _read_staged_stream(
    view: StagingView, feed: Feed, warehouse: Warehouse
) -> DataFrame:
    return view.transform(feed.read(warehouse.spark, CRM_TABLES[view.source].columns))
