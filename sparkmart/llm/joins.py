"""Skew-tolerant joins between a DataFrame and its per-key aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key`` so that adaptive query execution (AQE) can split skewed partitions.

    AQE cannot split them when the join reuses the aggregation's shuffle. The null-safe join
    condition forces a separate shuffle for ``agg_df``.
    """
    join_condition = F.col(key).eqNullSafe(F.col("_key"))
    return df.join(agg_df.withColumnRenamed(key, "_key"), join_condition, how).drop(
        "_key"
    )
