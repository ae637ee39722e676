"""Compare two versions of a table."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.money import safe_divide
from sparkmart.operators.frames import all_of, any_of


def compare_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    match_null_keys: bool = False,
) -> DataFrame:
    """Full outer join two DataFrames and classify each key. Keys must be unique on each side.

    ``change`` is ``added``, ``removed``, ``changed`` or ``unchanged``, using null-safe equality.
    ``changed_columns`` lists the columns that differ in a changed row. The ``old`` and ``new``
    structs hold ``compare_cols`` and are null when the key is missing from that side.

    Set ``match_null_keys`` if key columns may be null. It is off by default because a null-safe
    join shuffles both sides even when they are already partitioned by the key.
    """

    def prepare_side(df: DataFrame, side: str) -> DataFrame:
        keys = [F.col(column).alias(f"_{side}_{column}") for column in key]
        return df.select(*keys, F.struct(*compare_cols).alias(side))

    equal = F.equal_null if match_null_keys else operator.eq
    join_condition = all_of(
        equal(F.col(f"_old_{name}"), F.col(f"_new_{name}")) for name in key
    )
    old_row, new_row = F.col("old"), F.col("new")
    differs = {name: ~old_row[name].eqNullSafe(new_row[name]) for name in compare_cols}
    change_type = (
        F.when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .when(any_of(differs.values()), "changed")
        .otherwise("unchanged")
    )
    changed_cols = F.concat_ws(
        ",", *[F.when(cond, name) for name, cond in differs.items()]
    )
    return (
        prepare_side(old_df, "old")
        .join(prepare_side(new_df, "new"), join_condition, "full")
        .select(
            *[F.coalesce(f"_new_{name}", f"_old_{name}").alias(name) for name in key],
            change_type.alias("change"),
            F.when(change_type == "changed", changed_cols).alias("changed_columns"),
            old_row,
            new_row,
        )
    )


def table_diff(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the added, removed and changed rows of ``compare_by_key``. Keys must be non-null."""
    return compare_by_key(old_df, new_df, key, compare_cols).where(
        F.col("change") != "unchanged"
    )


def compute_column_match_stats(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Compute per-column match statistics for two table versions in one join and one aggregation.

    Keys present on both sides count as equal, differing, filled (null to non-null) or emptied
    (non-null to null). Other keys count as added or removed. ``match_rate`` is the fraction of
    common keys with equal values.
    """
    change_type = F.col("change")
    in_both = change_type.isin("changed", "unchanged")

    def build_column_stats(name: str) -> Column:
        old_value = F.col("old")[name]
        new_value = F.col("new")[name]
        equal_rows = F.count_if(in_both & old_value.eqNullSafe(new_value))
        return F.struct(
            F.lit(name).alias("column_name"),
            equal_rows.alias("equal_rows"),
            F.count_if(old_value != new_value).alias("differing_rows"),
            F.count_if(in_both & old_value.isNull() & new_value.isNotNull()).alias(
                "filled_rows"
            ),
            F.count_if(in_both & old_value.isNotNull() & new_value.isNull()).alias(
                "emptied_rows"
            ),
            F.count_if(change_type == "added").alias("added_rows"),
            F.count_if(change_type == "removed").alias("removed_rows"),
            safe_divide(equal_rows, F.count_if(in_both)).alias("match_rate"),
        )

    counts = F.array(*map(build_column_stats, compare_cols)).alias("_counts")
    return (
        compare_by_key(old_df, new_df, key, compare_cols)
        .agg(counts)
        .select(F.inline("_counts"))
    )
