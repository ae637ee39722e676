"""Entry points for the streaming queries.

Each job streams from its raw table's directory, or the one set in ``feed``. By default it processes
the files that arrived since its last run, stops, and returns its target table. If the feed has a
trigger interval, the job keeps running.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.models.staging import STG_PRODUCTS
from sparkmart.operators.frames import union_all
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources
from sparkmart.streaming import bronze, tables
from sparkmart.streaming.feed import AVAILABLE_NOW_FEED, Feed


def stream_bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed = AVAILABLE_NOW_FEED,
    source: str = "raw_prescriptions",
) -> DataFrame:
    """Append rows from new files to a bronze table, unmodified and exactly once."""
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze.ingest(
        sources.table(source), feed.of(sources, source), warehouse
    ).awaitTermination()
    return bronze.read_bronze(sources.table(source), warehouse)


def stream_deal_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed = AVAILABLE_NOW_FEED,
) -> DataFrame:
    """Upsert the latest state of each deal, regardless of arrival order."""
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    tables.upsert_deals(feed.of(sources, "raw_deals"), warehouse).awaitTermination()
    return warehouse.table(tables.LIVE_DEALS).read()


def stream_contact_scd2(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed = AVAILABLE_NOW_FEED,
) -> DataFrame:
    """Maintain one SCD2 version per contact edit, with no gaps or overlaps even for late edits."""
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    tables.version_contacts(
        feed.of(sources, "raw_contacts"), warehouse
    ).awaitTermination()
    return warehouse.table(tables.LIVE_CONTACT_HISTORY).read().drop("loaded_at")


def stream_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed = AVAILABLE_NOW_FEED,
) -> DataFrame:
    """Aggregate prescriptions and revenue per day. Corrections replace the original records."""
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    prescriptions = feed.of(sources, "raw_prescriptions")
    products = STG_PRODUCTS.compute(sources)
    tables.aggregate_daily_revenue(
        prescriptions, products, warehouse
    ).awaitTermination()
    return warehouse.table(tables.LIVE_DAILY_REVENUE).read()


def stream_ticket_late_rows(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed = AVAILABLE_NOW_FEED,
    lookback_days: float = 3,
) -> DataFrame:
    """Deduplicate ticket edits, routing those outside the lookback window to a backfill table.

    Returns the union of the on-time and late tables, distinguished by ``route``.
    """
    sources, warehouse = crm_sources(spark, source_dir), warehouse or Warehouse.scratch(
        spark
    )
    tickets = feed.of(sources, "raw_tickets")
    lookback = timedelta(days=lookback_days)
    tables.route_ticket_edits(tickets, warehouse, lookback).awaitTermination()
    routes = {"main": tables.ON_TIME_TICKET_EDITS, "late": tables.LATE_TICKET_EDITS}
    return union_all(
        warehouse.table(spec).read().withColumn("route", F.lit(route))
        for route, spec in routes.items()
    )
