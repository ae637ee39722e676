"""Date spines and period-end snapshots built from change logs.

A change log is first reduced to one row per key and period. This limits each subsequent window
partition to one row per period, regardless of how often the key changed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.utc import timestamp_literal, utc_date
from sparkmart.operators.ranking import latest_per_key

_GRAIN_INTERVALS = {
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAY",
    "month": "INTERVAL 1 MONTH",
    "quarter": "INTERVAL 3 MONTH",
    "year": "INTERVAL 1 YEAR",
}
# Write tasks sort daily rows by day. This many narrow rows use about 150 MB of memory.
DAILY_ROWS_PER_TASK = 1_500_000


def date_series(first: Column, last: Column, grain: str = "day") -> Column:
    """Generate one row per ``grain`` from ``first`` to ``last``, inclusive."""
    return F.explode(
        F.when(first <= last, F.sequence(first, last, F.expr(_GRAIN_INTERVALS[grain])))
    )


def date_spine(
    spark: SparkSession, first: date, last: date, name: str, grain: str = "day"
) -> DataFrame:
    """Return one row per day, week, month, quarter or year from ``first`` to ``last``."""
    series = date_series(F.lit(first), F.lit(last), grain)
    return spark.range(1, numPartitions=1).select(series.alias(name))


def build_daily_snapshots(
    log: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    start_date: date,
    end_date: date,
    n_keys: int = 0,
) -> DataFrame:
    """Return each key's latest row at the end of every UTC day (``snapshot_date``) in a range.

    The first ``order_by`` column is the change timestamp. ``n_keys`` is an optional estimate of the
    key count, used to size tasks by their output rows. It does not affect the result.
    """
    n_days = (end_date - start_date).days + 1
    first_period = _day_offset(order_by[0], start_date)
    states = _explode_states_by_period(log, key, order_by, first_period, n_days, n_keys)
    snapshot_date = F.date_add(F.lit(start_date), F.col("_period"))
    return states.withColumn("snapshot_date", snapshot_date).drop("_period")


def repartition_for_periods(
    states: DataFrame, key: Sequence[str], n_keys: int, n_periods: int
) -> DataFrame:
    """Repartition ``states`` for the expected row count after exploding by period.

    Spark sizes tasks by input bytes and does not account for the rows added by the explode.
    """
    n_tasks = math.ceil(n_keys * n_periods / DAILY_ROWS_PER_TASK)
    if n_periods == 1 or n_tasks <= 1:
        return states
    n_cores = states.sparkSession.sparkContext.defaultParallelism
    return states.repartition(max(n_tasks, n_cores), *key)


def build_snapshots_as_of(
    log: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    timestamps: Sequence[datetime],
) -> DataFrame:
    """Return each key's latest row at or before each timestamp, with the timestamp in ``as_of``.

    The first ``order_by`` column is the change timestamp.
    """
    cutoffs = [timestamp_literal(timestamp) for timestamp in sorted(set(timestamps))]
    first_period = sum((F.col(order_by[0]) > cutoff).cast("int") for cutoff in cutoffs)
    states = _explode_states_by_period(log, key, order_by, first_period, len(cutoffs))
    return states.withColumn("as_of", F.get(F.array(*cutoffs), F.col("_period"))).drop(
        "_period"
    )


def count_open_items_per_day(
    log: DataFrame,
    key: Sequence[str],
    changed_at: str,
    is_closed: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count ``open_items`` and ``reopened_items`` at the end of each ``day`` in a range.

    An item is open if ``is_closed`` is false in its latest record, and also reopened if it was true
    in an earlier one. To avoid exploding items by day, each open interval emits +1 on its first day
    and -1 on the day after its last. A running sum over the date spine gives the counts.
    """
    n_days = (end_date - start_date).days + 1
    window = Window.partitionBy(*key).orderBy("_day")
    open_intervals = (
        log.withColumn("_day", _day_offset(changed_at, start_date))
        .where(F.col("_day") < n_days)
        .groupBy(*key, "_day")
        .agg(
            F.max_by(is_closed, changed_at).alias("_ends_closed"),
            F.bool_or(is_closed).alias("_was_closed"),
        )
        .select(
            "_day",
            "_ends_closed",
            F.lead("_day", 1, n_days).over(window).alias("_next_day"),
            F.coalesce(F.bool_or("_was_closed").over(window), F.lit(False)).alias(
                "_reopened"
            ),
        )
        .where(~F.col("_ends_closed"))
    )
    deltas = F.stack(F.lit(2), "_day", F.lit(1), "_next_day", F.lit(-1)).alias(
        "_day", "_step"
    )
    daily_deltas = (
        open_intervals.select("_reopened", deltas)
        .groupBy(F.date_add(F.lit(start_date), F.col("_day")).alias("day"))
        .agg(
            F.sum("_step").alias("open_items"),
            F.sum(F.when(F.col("_reopened"), F.col("_step"))).alias("reopened_items"),
        )
    )
    calendar = date_spine(log.sparkSession, start_date, end_date, "day")
    count_cols = ("open_items", "reopened_items")
    return (
        calendar.join(daily_deltas, "day", "left")
        .fillna(0)
        .withColumns(
            {name: F.sum(name).over(Window.orderBy("day")) for name in count_cols}
        )
    )


def _day_offset(changed_at: str, start_date: date) -> Column:
    """Return the days since ``start_date``, clamping earlier changes to day 0."""
    return F.greatest(F.datediff(utc_date(changed_at), F.lit(start_date)), F.lit(0))


def _explode_states_by_period(
    log: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    first_period: Column,
    n_periods: int,
    n_keys: int = 0,
) -> DataFrame:
    """Explode each state into one row per ``_period``, from ``first_period`` until superseded."""
    in_range = log.withColumn("_first", first_period).where(F.col("_first") < n_periods)
    next_start = F.lead("_first", 1, n_periods).over(
        Window.partitionBy(*key).orderBy("_first")
    )
    states = latest_per_key(in_range, [*key, "_first"], order_by)
    return (
        repartition_for_periods(states, key, n_keys, n_periods)
        .withColumn("_last", next_start - 1)
        .withColumn("_period", F.explode(F.sequence("_first", "_last")))
        .drop("_first", "_last")
    )
