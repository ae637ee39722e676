"""Data profiling: quality metrics that a pass/fail check would miss."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.money import safe_divide
from sparkmart.functions.utc import (
    to_epoch_micros,
    timedelta_to_micros,
    micros_between,
    format_utc_timestamp,
)
from sparkmart.operators.frames import literal_frame
from sparkmart.operators.periods import date_series

# 2**15 registers give a relative standard error of about 0.6 percent.
_HLL_BITS = 15
_SKETCH_MERGE_GROUPS = 256


def build_scorecard(
    df: DataFrame, columns: Sequence[str], checked_at: datetime
) -> DataFrame:
    """Compute exact completeness, uniqueness, top-value share and freshness for each column.

    All columns are profiled with one scan and one shuffle of their distinct values.
    """
    unpivoted_df, epoch_micros = _unpivot_columns(df, columns, F.unix_micros)
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count"))
    metrics_df = (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(non_null_count).alias("filled_rows"),
            F.count("value").alias("distinct_count"),
            F.max(non_null_count).alias("top_rows"),
            F.max(epoch_micros).alias("newest"),
        )
    )
    names_df = literal_frame(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    row_count = F.col("row_count")
    non_null_rows = F.col("filled_rows")
    age_micros = F.lit(to_epoch_micros(checked_at)) - F.col("newest")
    return (
        names_df.join(metrics_df, "column_name", "left")
        .fillna(0, ["row_count", "filled_rows", "distinct_count"])
        .select(
            "column_name",
            "row_count",
            safe_divide(row_count - non_null_rows, row_count).alias("null_rate"),
            "distinct_count",
            safe_divide(F.col("distinct_count"), non_null_rows).alias("distinct_ratio"),
            safe_divide(F.col("top_rows"), non_null_rows).alias("top_value_share"),
            (age_micros / timedelta_to_micros(timedelta(hours=1))).alias("age_hours"),
        )
    )


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], period: str
) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column and ``period``.

    Rows with a null period are table-wide totals. They merge the per-period HyperLogLog sketches,
    so the table is scanned once and only sketches are shuffled.
    """

    def build_sketch(name: str) -> Column:
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        nulls = F.count_if(F.col(name).isNull())
        return F.struct(
            nulls.alias("nulls"), F.hll_sketch_agg(hashed, _HLL_BITS).alias("sketch")
        )

    def build_estimate(name: str) -> Column:
        merged_sketch = F.hll_union_agg(F.col(name)["sketch"])
        return F.struct(
            F.lit(name).alias("column_name"),
            F.sum("_rows").alias("row_count"),
            F.sum(F.col(name)["nulls"]).alias("null_count"),
            F.hll_sketch_estimate(merged_sketch).alias("distinct_estimate"),
        )

    sketches_df = (
        df.withColumn("_group", _sketch_merge_group())
        .groupBy(period, "_group")
        .agg(
            F.count("*").alias("_rows"),
            *[build_sketch(name).alias(name) for name in columns],
        )
    )
    default_total_df = literal_frame(df.sparkSession, [(0,)], "_rows bigint")
    return (
        sketches_df.withColumn(
            period, F.explode(F.array_distinct(F.array(period, F.lit(None))))
        )
        .unionByName(default_total_df, allowMissingColumns=True)
        .groupBy(period)
        .agg(F.array(*map(build_estimate, columns)).alias("_estimates"))
        .select(period, F.inline("_estimates"))
        .fillna(0, ["null_count", "distinct_estimate"])
        .select("column_name", period, "row_count", "null_count", "distinct_estimate")
    )


def find_dominant_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values, as strings, that make up at least ``min_share`` of a column's non-nulls.

    A frequent-items sketch avoids shuffling all distinct values. It is sized for an error below a
    quarter of ``min_share``, and the threshold is three quarters of it: every value that reaches
    ``min_share`` is reported, and none below half of it. Timestamps are compared to the second.
    """
    max_tracked_items = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    non_null_rows = F.sum("non_null_rows").alias("non_null_rows")
    merged_sketch = F.expr("approx_top_k_combine(sketch) AS sketch")
    top_items = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    unpivoted_df, epoch_seconds = _unpivot_columns(df, columns, F.unix_seconds)
    return (
        unpivoted_df.where(F.col("value").isNotNull())
        .withColumn("_group", _sketch_merge_group())
        .groupBy("column_name", "_group")
        .agg(
            F.count("*").alias("non_null_rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_tracked_items}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(non_null_rows, merged_sketch)
        .select(
            "column_name",
            F.inline(top_items).alias("value", "count_estimate"),
            "non_null_rows",
        )
        .where(F.col("count_estimate") >= 0.75 * min_share * F.col("non_null_rows"))
        .withColumn(
            "value",
            F.coalesce(
                format_utc_timestamp(F.timestamp_seconds(epoch_seconds)), "value"
            ),
        )
    )


def detect_volume_anomalies(
    df: DataFrame,
    series_col: str,
    date_col: str,
    baseline_days: int = 7,
    factor: int = 2,
) -> DataFrame:
    """Compare each series' daily ``row_count`` with the moving average of the preceding days.

    A day warns if its count is above ``baseline * factor`` or below ``baseline / factor``.
    Days without rows count as 0. The windows run over daily counts, not individual rows.
    """
    window = Window.partitionBy(series_col).orderBy(date_col)
    fill_end_date = F.coalesce(
        F.date_sub(F.lead(date_col).over(window), 1), F.col(date_col)
    )
    daily_counts = (
        df.groupBy(series_col, date_col)
        .count()
        .withColumn("_until", fill_end_date)
        .withColumn("_day", date_series(F.col(date_col), F.col("_until")))
        .select(
            series_col,
            F.col("_day").alias(date_col),
            F.when(F.col("_day") == F.col(date_col), F.col("count"))
            .otherwise(0)
            .alias("row_count"),
        )
    )
    trailing = window.rowsBetween(-baseline_days, -1)
    total = F.when(
        F.count("*").over(trailing) == baseline_days, F.sum("row_count").over(trailing)
    )
    scaled_count = F.col("row_count") * baseline_days
    is_anomaly = (scaled_count > total * factor) | (scaled_count * factor < total)
    return daily_counts.withColumns(
        {
            "baseline": total / baseline_days,
            "status": F.when(is_anomaly, "warn").otherwise("pass"),
        }
    )


def count_late_arrivals(
    df: DataFrame,
    key: Sequence[str],
    changed_at: str,
    loaded_at: str,
    lookbacks: Sequence[int],
) -> DataFrame:
    """Count the edits and records that first arrived outside each lookback window (in days)."""
    delays = df.groupBy(*key, changed_at).agg(
        micros_between(changed_at, F.min(loaded_at)).alias("_delay")
    )
    late_flags = {
        days: F.col("_delay") > timedelta_to_micros(timedelta(days=days))
        for days in lookbacks
    }
    # Collapse edits that are on time for every lookback into one group to shrink the next shuffle.
    record_counts = delays.groupBy(
        *[F.when(late_flags[min(late_flags)], F.col(name)) for name in key]
    ).agg(
        F.count("*").alias("_edits"),
        *[
            F.count_if(is_late).alias(f"_late_{days}")
            for days, is_late in late_flags.items()
        ],
    )
    results = [
        F.struct(
            F.lit(days).alias("lookback_days"),
            F.sum("_edits").alias("edits"),
            F.sum(f"_late_{days}").alias("late_edits"),
            F.count_if(F.col(f"_late_{days}") > 0).alias("late_records"),
        )
        for days in late_flags
    ]
    return (
        record_counts.agg(F.array(*results).alias("_results"))
        .select(F.inline("_results"))
        .fillna(0)
        .withColumn("late_share", safe_divide(F.col("late_edits"), F.col("edits")))
    )


def _sketch_merge_group() -> Column:
    """Return a group id for merging sketches in two stages, so no task receives them all."""
    return F.spark_partition_id() % _SKETCH_MERGE_GROUPS


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], to_epoch: Callable[[str], Column]
) -> tuple[DataFrame, Column]:
    """Unpivot to ``column_name`` and string ``value`` rows, encoding timestamps as epoch values.

    Also returns an expression that parses the epoch value and is null for non-timestamp columns.
    """
    timestamp_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype == "timestamp"
    ]
    values = [
        to_epoch(name) if name in timestamp_cols else F.col(name) for name in columns
    ]
    string_df = df.select(*[value.cast("string") for value in values]).toDF(*columns)
    epoch = F.when(
        F.col("column_name").isin(timestamp_cols), F.col("value").try_cast("bigint")
    )
    return string_df.unpivot([], list(columns), "column_name", "value"), epoch
