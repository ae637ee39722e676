"""Deduplication and top-N selection per group.

Spark plans a rank followed by a filter on that rank as a ``WindowGroupLimit`` on both sides of the
shuffle. Each map task emits only its top-ranked rows, so even a heavily skewed key reaches its
reducer as one row per task. Unlike ``max_by`` over a struct, this form also lets unused columns
be pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values."""
    return _first_per_key(df, key, [F.desc(name) for name in order_by])


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` values."""
    return _first_per_key(df, key, [F.asc(name) for name in order_by])


def latest_per_flagged_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    flag: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from the latest row of each key where ``flag`` is true for any row.

    One aggregation finds both the keys and their latest rows, so no join is needed.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_latest")
    per_key = df.groupBy(*key).agg(latest, F.bool_or(flag).alias("_is_flagged"))
    return per_key.where("_is_flagged").select("_latest.*")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], measure: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group by ``measure``. Ties share a rank and are all kept."""
    rank = F.rank().over(Window.partitionBy(*group_by).orderBy(F.desc(measure)))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)


def top_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, row_num_col: str
) -> DataFrame:
    """Return the top ``n`` rows overall, numbered from 1. ``order_by`` should break all ties."""
    row_num = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_num.alias(row_num_col), "*")


def _first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_num).where(F.col("_place") == 1).drop("_place")
