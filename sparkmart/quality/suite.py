"""Run multiple data quality checks in a single Spark plan."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.frames import any_of, literal_frame, union_all
from sparkmart.operators.matching import anti_join
from sparkmart.quality.checks import Check, RowCheck, Severity, TableCheck, Tables

_TEST_KEY = ["model", "column_name", "test"]
_TEST_DEFINITION_SCHEMA = (
    "model string, column_name string, test string,"
    " blocks boolean, warn_above bigint, error_above bigint"
)


def failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check in one scan, prepending ``column_name`` and ``test``."""
    return _explode_failures(df, checks, _label).select("_failure.*", *df.columns)


def find_failing_values(
    df: DataFrame, checks: Sequence[RowCheck], id_column: str
) -> DataFrame:
    """Return the ``column_name``, ``record_id`` and ``value`` of each failure.

    All checked columns must have the same data type.
    """

    def build_fields(check: RowCheck) -> list[Column]:
        return [
            F.lit(check.column).alias("column_name"),
            F.col(id_column).alias("record_id"),
            F.col(check.column).alias("value"),
        ]

    return _explode_failures(df, checks, build_fields).select("_failure.*")


def count_failures(
    df: DataFrame, checks: Sequence[RowCheck], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``failures``, ``total_rows`` and ``status`` per check and group in one aggregation."""

    def build_result(check: RowCheck) -> Column:
        failure_count = F.count_if(check.fails())
        is_blocking = F.lit(check.severity != Severity.WARN)
        status = _status(
            failure_count,
            is_blocking,
            F.lit(check.warn_above),
            F.lit(check.error_above),
        )
        counts = [failure_count.alias("failures"), F.count("*").alias("total_rows")]
        return F.struct(*_label(check), *counts, status.alias("status"))

    results_df = df.groupBy(*by).agg(
        F.array(*map(build_result, checks)).alias("_results")
    )
    return results_df.select(*by, F.inline("_results"))


@dataclass(frozen=True)
class Suite:
    """Data quality checks for one model. ``tables`` holds the other tables they reference."""

    model: str
    rows: DataFrame
    checks: Sequence[Check]
    tables: Tables = field(default_factory=dict)
    default_severity: Severity = Severity.ERROR

    def __post_init__(self) -> None:
        name_counts = Counter((check.column, check.test) for check in self.checks)
        duplicates = [name for name, count in name_counts.items() if count > 1]
        if duplicates:
            raise ValueError(
                f"tests of {self.model} need names of their own: {duplicates}"
            )

    def blocks(self, check: Check) -> bool:
        """Return whether the check has error severity."""
        return (check.severity or self.default_severity) == Severity.ERROR

    def blocking(self) -> Suite:
        """Return a copy of the suite with only the error-severity checks."""
        return replace(
            self, checks=[check for check in self.checks if self.blocks(check)]
        )

    def failures(self) -> DataFrame:
        """Return all failures in a common schema, so multiple models can share one table.

        ``record`` is the failing row or value as JSON, and ``failures`` is its failure count.
        """
        row_checks = [check for check in self.checks if isinstance(check, RowCheck)]
        failure_dfs = [self._row_failures(row_checks)] if row_checks else []
        failure_dfs += [
            self._table_failures(c) for c in self.checks if isinstance(c, TableCheck)
        ]
        return union_all(failure_dfs).select(F.lit(self.model).alias("model"), "*")

    def passing_rows(self) -> DataFrame:
        """Return the rows that cause no check failures. Whole-table checks are ignored."""
        is_invalid = any_of(
            check.fails() for check in self.checks if isinstance(check, RowCheck)
        )
        valid_df = self.rows.where(~is_invalid.eqNullSafe(True))
        for check in self.checks:
            if isinstance(check, TableCheck) and check.by:
                valid_df = anti_join(
                    valid_df, check.find(self.rows, self.tables), check.by
                )
        return valid_df

    def _row_failures(self, checks: Sequence[RowCheck]) -> DataFrame:
        failures_df = _explode_failures(self.rows, checks, _label)
        return failures_df.select("_failure.*", *_failure_columns(self.rows, F.lit(1)))

    def _table_failures(self, check: TableCheck) -> DataFrame:
        failures_df = check.find(self.rows, self.tables)
        weight = F.col(check.weight) if check.weight else F.lit(1)
        return failures_df.select(
            *_label(check), *_failure_columns(failures_df, weight)
        )


def run_suites(suites: Sequence[Suite]) -> DataFrame:
    """Return the union of the failures from all suites."""
    return union_all(suite.failures() for suite in suites if suite.checks)


def summarize(
    suites: Sequence[Suite], failures_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per declared check with its ``failures`` and ``status`` (pass, warn or error).

    Pass the stored result of ``run_suites`` to avoid rerunning the checks.
    """
    failures_df = run_suites(suites) if failures_df is None else failures_df
    definitions = [
        (suite.model, c.column, c.test, suite.blocks(c), c.warn_above, c.error_above)
        for suite in suites
        for c in suite.checks
    ]
    # Union in the definitions before aggregating so that checks without failures also get a row.
    combined_df = literal_frame(
        failures_df.sparkSession, definitions, _TEST_DEFINITION_SCHEMA
    ).unionByName(failures_df.select(*_TEST_KEY, "failures"), allowMissingColumns=True)
    total = F.coalesce(F.sum("failures"), F.lit(0))
    status = _status(total, *map(F.max, ("blocks", "warn_above", "error_above")))
    return combined_df.groupBy(*_TEST_KEY).agg(
        total.alias("failures"), status.alias("status")
    )


def _status(
    failure_count: Column, is_blocking: Column, warn_above: Column, error_above: Column
) -> Column:
    return (
        F.when(is_blocking & (failure_count > error_above), "error")
        .when(failure_count > warn_above, "warn")
        .otherwise("pass")
    )


def _label(check: Check) -> list[Column]:
    return [F.lit(check.column).alias("column_name"), F.lit(check.test).alias("test")]


def _failure_columns(df: DataFrame, weight: Column) -> list[Column]:
    options = {"timeZone": "UTC", "ignoreNullFields": "false"}
    return [
        F.to_json(F.struct(*df.columns), options).alias("record"),
        weight.cast("bigint").alias("failures"),
    ]


def _explode_failures(
    df: DataFrame,
    checks: Sequence[RowCheck],
    build_fields: Callable[[RowCheck], list[Column]],
) -> DataFrame:
    """Explode each failing row into one row per failed check, adding a ``_failure`` struct."""
    failures = F.array(
        *[F.when(check.fails(), F.struct(*build_fields(check))) for check in checks]
    )
    return df.where(any_of(check.fails() for check in checks)).select(
        "*", F.explode(F.array_compact(failures)).alias("_failure")
    )
