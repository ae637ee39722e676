"""Declarative data quality checks. Each defines its failures and passes if there are none.

Nulls pass unless a check states otherwise. To add a custom check, write a function that returns a
``RowCheck`` or a ``TableCheck``, like those below.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from enum import StrEnum
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sparkmart.functions.utc import timestamp_literal
from sparkmart.operators.frames import any_of, literal_frame, union_all
from sparkmart.operators.history import as_of
from sparkmart.operators.matching import semi_join
from sparkmart.quality.finders import (
    find_duplicates,
    find_gaps_and_overlaps,
    orphan_share,
    find_orphans,
    find_violating_groups,
)

Tables = Mapping[str, DataFrame]


class Severity(StrEnum):
    """Check severity. Warnings are only reported; errors block downstream dependencies."""

    WARN = "warn"
    ERROR = "error"


@dataclass(frozen=True, kw_only=True)
class Check:
    """Base class for checks. ``severity`` defaults to the suite's severity.

    A check warns when its failure count exceeds ``warn_above``. It errors when the count exceeds
    ``error_above``, if its severity allows; ``None`` disables the error threshold.
    """

    test: str
    column: str = ""
    severity: Severity | None = None
    warn_above: int = 0
    error_above: int | None = 0

    def named(self, name: str) -> Self:
        """Return a copy of this check with the given name."""
        return replace(self, test=name)

    def with_severity(self, severity: Severity) -> Self:
        """Return a copy of this check with the given severity."""
        return replace(self, severity=severity)

    def tolerating(self, warn_above: int = 0, error_above: int | None = 0) -> Self:
        """Return a copy of this check with the given failure count thresholds."""
        return replace(self, warn_above=warn_above, error_above=error_above)


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """A row-level check. Any number of them can share one scan. A null result passes."""

    fails: Callable[[], Column]


@dataclass(frozen=True, kw_only=True)
class TableCheck(Check):
    """A table-level check that can compare rows and reference other tables by name.

    Each row returned by ``find`` counts as one failure, or as the value of its ``weight`` column.
    The ``by`` columns are the join keys from a failure back to the offending rows. Without them,
    the failure applies to the whole table.
    """

    find: Callable[[DataFrame, Tables], DataFrame]
    weight: str | None = None
    by: Sequence[str] = ()

    def row_by_row(self) -> Self:
        """Return a copy of this check that reports each offending row as a separate failure."""

        def find_failures(df: DataFrame, tables: Tables) -> DataFrame:
            return semi_join(df, self.find(df, tables), self.by)

        return replace(self, find=find_failures, weight=None)


def not_null(column: str) -> RowCheck:
    """Fail on null values. Empty strings are not null."""
    return RowCheck(
        test="not_null", column=column, fails=lambda: F.col(column).isNull()
    )


def not_null_where(column: str, condition: str) -> RowCheck:
    """Fail on null values in rows that satisfy a SQL condition."""
    return RowCheck(
        test="not_null_where",
        column=column,
        fails=lambda: F.expr(condition) & F.col(column).isNull(),
    )


def no_nulls_in_columns(columns: Sequence[str]) -> RowCheck:
    """Fail once for each row with a null in any of the columns."""
    return RowCheck(
        test="no_nulls_in_columns",
        column="any_column",
        fails=lambda: any_of(F.col(column).isNull() for column in columns),
    )


def accepted_values(column: str, values: Sequence[Any]) -> RowCheck:
    """Fail on values that do not exactly match one of ``values``."""
    return RowCheck(
        test="accepted_values",
        column=column,
        fails=lambda: ~F.col(column).isin(*values),
    )


def expression_is_true(name: str, expression: str) -> RowCheck:
    """Fail on rows where a SQL expression is false."""
    return RowCheck(test=name, fails=lambda: ~F.expr(expression))


def values_between(column: str, minimum: Any, maximum: Any) -> RowCheck:
    """Fail on values outside an inclusive range."""
    return RowCheck(
        test="values_between",
        column=column,
        fails=lambda: ~F.col(column).between(minimum, maximum),
    )


def pair_equal(column: str, other: str) -> RowCheck:
    """Fail on rows where two columns differ, using null-safe equality."""
    return RowCheck(
        test="pair_equal",
        column=column,
        fails=lambda: ~F.col(column).eqNullSafe(F.col(other)),
    )


def matches_pattern(column: str, pattern: str) -> RowCheck:
    """Fail unless the regex matches the entire string, including any trailing newline."""
    return RowCheck(
        test="matches_pattern",
        column=column,
        fails=lambda: ~F.col(column).rlike(rf"\A(?:{pattern})\z"),
    )


def not_in_future(column: str, checked_at: datetime) -> RowCheck:
    """Fail on timestamps after ``checked_at``, which is passed in to keep reruns deterministic."""
    return RowCheck(
        test="not_in_future",
        column=column,
        fails=lambda: F.col(column) > timestamp_literal(checked_at),
    )


def unique(*columns: str) -> TableCheck:
    """Fail once for each duplicated value or combination of values."""
    return TableCheck(
        test="unique",
        column=",".join(columns),
        find=lambda df, _: find_duplicates(df, columns),
        by=columns,
    )


def relationships(
    column: str, parent: str, field: str | None = None, exempt: Sequence[Any] = ()
) -> TableCheck:
    """Fail for each row whose value is missing from ``field`` in the ``parent`` table.

    ``exempt`` values, such as an unknown member key, need no parent row.
    """

    def find_failures(df: DataFrame, tables: Tables) -> DataFrame:
        orphans_df = find_orphans(df, column, tables[parent], field or column)
        return orphans_df.where(~F.col(column).isin(*exempt))

    return TableCheck(
        test="relationships",
        column=column,
        find=find_failures,
        weight="row_count",
        by=[column],
    )


def mostly_resolved(
    column: str, parent: str, max_pct: float, field: str | None = None
) -> TableCheck:
    """Fail once if over ``max_pct`` percent of the values are null or missing from ``parent``."""

    def find_failures(df: DataFrame, tables: Tables) -> DataFrame:
        summary_df = orphan_share(df, column, tables[parent], field or column, max_pct)
        return summary_df.where(F.col("status") != "pass").drop("status")

    return TableCheck(test="mostly_resolved", column=column, find=find_failures)


def one_current_row(*key: str, current: str = "is_current") -> TableCheck:
    """Fail for each key in an SCD2 table with more than one ``current`` version."""
    return TableCheck(
        test="one_current_row",
        column=",".join(key),
        find=lambda df, _: find_duplicates(df.where(current), key),
        by=key,
    )


def one_version_at(as_of_time: datetime, *key: str) -> TableCheck:
    """Fail for each key in an SCD2 table that a point-in-time query would return more than once."""
    return TableCheck(
        test="one_version_at",
        column=",".join(key),
        find=lambda df, _: find_duplicates(as_of(df, as_of_time), key),
        by=key,
    )


def sound_intervals(*key: str, allow_gaps: bool = False) -> TableCheck:
    """Fail for each violation that ``find_gaps_and_overlaps`` reports in an SCD2 table."""

    def find_failures(df: DataFrame, _: Tables) -> DataFrame:
        violations_df = find_gaps_and_overlaps(df, key)
        return (
            violations_df.where(F.col("fault") != "gap")
            if allow_gaps
            else violations_df
        )

    return TableCheck(
        test="sound_intervals", column=",".join(key), find=find_failures, by=key
    )


def group_rule(
    name: str, group_by: Sequence[str], measures: Mapping[str, str], rule: str
) -> TableCheck:
    """Fail for each group whose named SQL ``measures`` make the SQL ``rule`` false."""

    def find_failures(df: DataFrame, _: Tables) -> DataFrame:
        aggregates = [
            F.expr(measure).alias(alias) for alias, measure in measures.items()
        ]
        return find_violating_groups(df, group_by, aggregates, F.expr(rule))

    return TableCheck(
        test=name, column=",".join(group_by), find=find_failures, by=group_by
    )


def within_bounds(count: Column, minimum: Column, maximum: Column) -> Column:
    """Return whether a count is within inclusive bounds. A null bound means unbounded."""
    return count.between(F.coalesce(minimum, count), F.coalesce(maximum, count))


def row_count_between(minimum: int | None, maximum: int | None) -> TableCheck:
    """Fail if the table's row count is outside the inclusive bounds."""

    def find_failures(df: DataFrame, _: Tables) -> DataFrame:
        rule = within_bounds(F.col("row_count"), F.lit(minimum), F.lit(maximum))
        return find_violating_groups(df, [], [], rule)

    return TableCheck(test="row_count_between", find=find_failures)


def at_least_n_rows(minimum: int) -> TableCheck:
    """Fail if the table has fewer than ``minimum`` rows."""
    return row_count_between(minimum, None).named("at_least_n_rows")


def equal_row_count(other_table: str) -> TableCheck:
    """Fail unless the table has the same row count as ``other_table``."""

    def find_failures(df: DataFrame, tables: Tables) -> DataFrame:
        signed_dfs = ((df, 1), (tables[other_table], -1))
        union_df = union_all(
            side.select(F.lit(sign).alias("sign")) for side, sign in signed_dfs
        )
        return union_df.agg(F.sum("sign").alias("surplus_rows")).where(
            F.col("surplus_rows") != 0
        )

    return TableCheck(test="equal_row_count", find=find_failures)


def has_type(column: str, data_type: str) -> TableCheck:
    """Fail if the column's type differs from ``data_type``. No data is read."""

    def find_failures(df: DataFrame, _: Tables) -> DataFrame:
        actual = df.schema[column].dataType
        mismatches = (
            [] if actual == DataType.fromDDL(data_type) else [(actual.simpleString(),)]
        )
        return literal_frame(df.sparkSession, mismatches, "found_type string")

    return TableCheck(test="has_type", column=column, find=find_failures)


def primary_key(column: str) -> tuple[Check, ...]:
    """Return the not-null and uniqueness checks for a primary key."""
    return not_null(column), unique(column)


def foreign_key(column: str, parent: str) -> tuple[Check, ...]:
    """Return the not-null and referential integrity checks for a foreign key."""
    return not_null(column), relationships(column, parent)


def history_checks(
    key: str, required: str, current: str = "is_current"
) -> tuple[Check, ...]:
    """Return the standard SCD2 checks. A null ``required`` column in a ``current`` row warns."""
    return (
        one_current_row(key, current=current),
        unique(key, "valid_from").named("unique_version"),
        not_null_where(required, current)
        .named("current_not_null")
        .with_severity(Severity.WARN),
    )
