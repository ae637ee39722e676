"""Queries for cross-row issues: duplicates, orphans, rule violations and invalid SCD2 intervals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.money import safe_divide
from sparkmart.operators.sequences import SkewAwareWindow, preceding_max
from sparkmart.operators.skew import DEFAULT_SKEW_CONFIG, SkewConfig


def find_violating_groups(
    df: DataFrame, group_by: Sequence[str], measures: Sequence[Column], rule: Column
) -> DataFrame:
    """Return the groups where ``rule`` is false, with their ``row_count`` and ``measures``."""
    return (
        df.groupBy(*group_by)
        .agg(F.count("*").alias("row_count"), *measures)
        .where(~rule)
    )


def find_duplicates(
    df: DataFrame, columns: Sequence[str], *measures: Column
) -> DataFrame:
    """Return duplicated combinations of non-null values, with their ``row_count``."""
    non_null_df = df.na.drop(subset=list(columns))
    return find_violating_groups(
        non_null_df, columns, measures, F.col("row_count") == 1
    )


def find_orphans(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Return the non-null ``column`` values missing from the parent, with their ``row_count``."""
    is_orphan = F.col(column).isNotNull() & ~F.col("_matched")
    return (
        _count_references(child, column, parent, field)
        .where(is_orphan)
        .drop("_matched")
    )


def find_orphans_by_column(
    child: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and ``missing_id``, scanning the child once.

    ``parents`` maps each foreign key column to a single-column DataFrame of valid ids.

    Both sides are unioned and aggregated together. Spark would push an anti join below the count,
    sending all rows with a hot key to one task.
    """
    columns = list(parents)
    id_dfs = [
        ids.select(F.lit(i), "*", F.lit(False))
        for i, ids in enumerate(parents.values())
    ]
    references = child.select(F.posexplode(F.array(*columns)), F.lit(True)).dropna()
    return (
        reduce(
            DataFrame.union,
            id_dfs,
            references.toDF("_column_no", "missing_id", "_in_child"),
        )
        .groupBy("_column_no", "missing_id")
        .agg(
            F.count("*").alias("row_count"),
            F.bool_and("_in_child").alias("_only_in_child"),
        )
        .where("_only_in_child")
        .select(
            F.get(F.lit(columns), "_column_no").alias("column_name"),
            "missing_id",
            "row_count",
        )
    )


def orphan_share(
    child: DataFrame, column: str, parent: DataFrame, field: str, max_pct: float
) -> DataFrame:
    """Return one row that warns if over ``max_pct`` percent of the values are null or unmatched."""
    checked_rows = F.col("checked_rows")
    orphan_rows = F.col("orphan_rows")
    threshold = Fraction(str(max_pct)) / 100
    exceeds_threshold = (
        orphan_rows * threshold.denominator > checked_rows * threshold.numerator
    )
    return (
        _count_references(child, column, parent, field)
        .agg(
            F.sum("row_count").alias("checked_rows"),
            F.sum(F.when(~F.col("_matched"), F.col("row_count"))).alias("orphan_rows"),
        )
        .fillna(0)
        .withColumn("orphan_share", safe_divide(orphan_rows, checked_rows))
        .withColumn("status", F.when(exceeds_threshold, "warn").otherwise("pass"))
    )


def find_gaps_and_overlaps(
    history: DataFrame,
    key: Sequence[str],
    skew_config: SkewConfig = DEFAULT_SKEW_CONFIG,
) -> DataFrame:
    """Return the gaps, overlaps and empty validity intervals in each key's SCD2 history.

    Each ``fault`` spans ``starts_at`` to ``ends_at``: a ``gap`` where no version is valid, or an
    ``overlap`` between a version and earlier ones. An overlap of open-ended versions has no end.
    A version is ``empty`` (never valid) if it has no start or does not end after its start.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    max_end = F.col("_reach")
    is_empty = start.isNull() | (end <= start).eqNullSafe(True)
    # Wrap the end in a struct so that an open end sorts after every timestamp.
    end_key = F.when(
        ~is_empty, F.struct(end.isNull().alias("is_open"), end.alias("at"))
    )

    def build_fault(name: str, starts_at: Column, ends_at: Column) -> Column:
        period = [starts_at.alias("starts_at"), ends_at.alias("ends_at")]
        return F.struct(F.lit(name).alias("fault"), *period)

    fault = (
        F.when(is_empty, build_fault("empty", start, end))
        .when(
            max_end.is_open | (start < max_end.at),
            build_fault("overlap", start, F.least(max_end, end_key).at),
        )
        .when(max_end.at < start, build_fault("gap", max_end.at, start))
    )
    window = SkewAwareWindow.of(
        history, key, ["valid_from", "valid_to"], splitting=skew_config
    )
    flagged_df = window.with_columns(_reach=preceding_max(end_key)).rows.withColumn(
        "_fault", fault
    )
    return flagged_df.where(F.col("_fault").isNotNull()).select(*key, "_fault.*")


def _count_references(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Count rows per foreign key and flag matches. Aggregating first avoids skew in the join."""
    parent_keys = (
        parent.select(F.col(field).alias(column))
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    reference_counts = child.groupBy(column).agg(F.count("*").alias("row_count"))
    return reference_counts.join(parent_keys, column, "left").fillna(
        False, ["_matched"]
    )
