"""Pivot and unpivot counts on a categorical column."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_STEM_LENGTH = 40


def get_pivot_values(df: DataFrame, column: str) -> list[str]:
    """Return the sorted, distinct non-null values of a string column.

    Each value becomes a column, so exceeding ``spark.sql.pivotMaxValues`` raises an error instead
    of truncating the list.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = df.select(column).dropna().distinct().take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(
            f"{column} has over {max_values} values; raise spark.sql.pivotMaxValues"
        )
    return sorted(value for (value,) in rows)


def build_pivot_column_map(values: Sequence[str]) -> dict[str, str]:
    """Map column names to pivot values. Numbering stops ``Tablet`` and ``tablet`` colliding."""
    column_map = {}
    for index, value in enumerate(values, start=1):
        stem = re.sub("[^a-z0-9]+", "_", value.lower())[:_MAX_STEM_LENGTH].strip("_")
        column_map[f"v{index}_{stem or 'blank'}"] = value
    return column_map


def pivot_counts(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    column_map: Mapping[str, str],
    count_col: str,
) -> DataFrame:
    """Pivot to one row per group, summing ``count_col`` per ``column_map`` value (0 if missing)."""
    if not column_map:
        return df.select(*group_by).distinct()
    values = F.lit(list(column_map.values()))
    indexed = df.withColumn("_value_no", F.array_position(values, F.col(column)))
    wide = (
        indexed.groupBy(*group_by)
        .pivot("_value_no", list(range(1, len(column_map) + 1)))
        .sum(count_col)
    )
    return wide.toDF(*group_by, *column_map).fillna(0, list(column_map))


def unpivot_counts(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    column_map: Mapping[str, str],
    count_col: str,
) -> DataFrame:
    """Unpivot the output of ``pivot_counts``, restoring the original pivot values."""
    values = F.lit(list(column_map.values())).cast("array<string>")
    counts = F.array(*column_map).cast("array<bigint>")
    return df.select(
        *group_by, F.inline(F.arrays_zip(values, counts)).alias(column, count_col)
    )
