"""Source monitoring: freshness, load volume anomalies and late-arriving updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.utc import utc_date
from sparkmart.models.staging import STG_CONTACTS, STG_DEALS, STG_TICKETS
from sparkmart.operators.frames import with_labels, union_all
from sparkmart.plans.schedule import NEW_YEAR
from sparkmart.quality.profile import count_late_arrivals, detect_volume_anomalies
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.freshness import check_freshness, get_freshness_limits
from sparkmart.sources.registry import FreshnessLimits

MORNING_CHECK_TIME = NEW_YEAR + timedelta(hours=6)
DAILY_SOURCES = ("raw_contacts", "raw_deals", "raw_prescriptions", "raw_tickets")


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    checked_at: datetime = MORNING_CHECK_TIME,
    limits: Mapping[str, FreshnessLimits | None] | None = None,
) -> DataFrame:
    """Report whether each source's latest load is within its freshness limits.

    ``limits`` overrides the declared limits per table; ``None`` opts a table out. Pass the report
    to ``require_fresh`` to fail the build on any error.
    """
    sources = crm_sources(spark, source_dir)
    merged_limits = {**get_freshness_limits(sources), **(limits or {})}
    return check_freshness(
        sources,
        {name: limit for name, limit in merged_limits.items() if limit},
        checked_at,
    )


def dq_load_volume_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days when a source's load volume is more than twice or under half its weekly mean."""
    sources = crm_sources(spark, source_dir)
    load_date = utc_date("_loaded_at").alias("load_date")
    loads = union_all(
        with_labels(sources.read(name).select(load_date), source_table=name)
        for name in DAILY_SOURCES
    )
    return detect_volume_anomalies(loads, "source_table", "load_date")


def late_arrival_profile(
    spark: SparkSession,
    source_dir: str,
    lookback_days: Sequence[int] = (1, 3, 7, 14, 30, 90),
) -> DataFrame:
    """Count the updates each lookback window would miss, to help tune incremental loads."""
    sources = crm_sources(spark, source_dir)
    profiles = []
    for view in (STG_CONTACTS, STG_DEALS, STG_TICKETS):
        change_log = view.compute(sources)
        profile = count_late_arrivals(
            change_log, view.spec.key, "updated_at", "loaded_at", lookback_days
        )
        profiles.append(with_labels(profile, source_table=view.source))
    return union_all(profiles)
