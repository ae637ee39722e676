"""Source freshness checks based on each source's latest load timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.utc import timestamp_literal, micros_between
from sparkmart.operators.frames import union_all
from sparkmart.sources.registry import FreshnessLimits, Sources

_SECONDS_PER_HOUR = 3600


class StaleSourceError(RuntimeError):
    """Raised when a source is empty or older than its error threshold."""


def get_freshness_limits(sources: Sources) -> dict[str, FreshnessLimits]:
    """Return the freshness thresholds of all sources that define them."""
    return {
        name: table.freshness
        for name, table in sources.declared.items()
        if table.freshness
    }


def check_freshness(
    sources: Sources, limits: Mapping[str, FreshnessLimits], checked_at: datetime
) -> DataFrame:
    """Report the latest load time, age and status of each source in ``limits``.

    An empty source is an error. ``build_allowed`` is the same on all rows: true if none is in error.
    """

    def get_source_age(name: str, limit: FreshnessLimits) -> DataFrame:
        max_loaded_at = F.max(sources.table(name).loaded_at)
        age_micros = micros_between(max_loaded_at, timestamp_literal(checked_at))
        return sources.read(name).agg(
            F.lit(name).alias("source_table"),
            max_loaded_at.alias("max_loaded_at"),
            F.unix_seconds(F.timestamp_micros(age_micros)).alias("age_seconds"),
            F.lit(limit.warn_after_hours).alias("warn_after_hours"),
            F.lit(limit.error_after_hours).alias("error_after_hours"),
        )

    age = F.col("age_seconds")
    status = (
        F.when(
            age.isNull() | (age > F.col("error_after_hours") * _SECONDS_PER_HOUR),
            "error",
        )
        .when(age > F.col("warn_after_hours") * _SECONDS_PER_HOUR, "warn")
        .otherwise("pass")
    )
    report_df = union_all(
        get_source_age(*entry) for entry in limits.items()
    ).withColumn("status", status)
    return report_df.agg(
        F.collect_list(F.struct("*")).alias("sources"),
        F.bool_and(F.col("status") != "error").alias("build_allowed"),
    ).select(F.inline("sources"), "build_allowed")


def require_fresh(report_df: DataFrame) -> None:
    """Block a build by raising if ``check_freshness`` reported an error for any source."""
    stale = report_df.where(F.col("status") == "error").select("source_table").collect()
    if stale:
        raise StaleSourceError(
            f"stale sources: {', '.join(sorted(name for (name,) in stale))}"
        )


def require_recent_loads(
    sources: Sources, names: Sequence[str], checked_at: datetime
) -> None:
    """Enforce freshness for a scheduled run, reading only loads within the error thresholds."""
    limits = {name: sources.table(name).freshness for name in names}
    lookback = timedelta(
        hours=max(limit.error_after_hours for limit in limits.values())
    )
    recent_sources = sources.loaded_between(checked_at - lookback, checked_at)
    require_fresh(check_freshness(recent_sources, limits, checked_at))
