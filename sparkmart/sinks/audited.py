"""Store data quality results and publish tables using the write-audit-publish pattern."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from sparkmart.quality.checks import Tables
from sparkmart.quality.suite import Suite, summarize
from sparkmart.sinks.spec import TableSpec
from sparkmart.sinks.table import Table
from sparkmart.sinks.warehouse import Warehouse

QUALITY_SCHEMA = "quality"


class DataTestError(RuntimeError):
    """Raised when a table fails an error-severity check, blocking downstream steps."""


@dataclass(frozen=True)
class ValidationResult:
    """Outcome of validating staged data. ``results`` has one row per check, as in ``summarize``."""

    published: bool
    row_count: int
    results: list[Row]


def failures_spec(name: str) -> TableSpec:
    """Return the spec for a check's or suite's failures table, which may contain personal data."""
    return TableSpec(
        f"{name}_failures",
        f"What failed {name} last.",
        schema=QUALITY_SCHEMA,
        personal_data=["record", "value", "email_clean"],
    )


def results_spec(name: str) -> TableSpec:
    """Return the spec for a suite's results table, which has one row per check."""
    return TableSpec(
        f"{name}_results", f"The last test results of {name}.", schema=QUALITY_SCHEMA
    )


def store_failures(
    warehouse: Warehouse, name: str, failures_df: DataFrame
) -> DataFrame:
    """Overwrite the failures table for later inspection and return the stored rows."""
    return warehouse.publish(failures_spec(name), failures_df)


def store_results(warehouse: Warehouse, name: str, results_df: DataFrame) -> DataFrame:
    """Overwrite the check results table and return the stored rows."""
    return warehouse.publish(results_spec(name), results_df)


def require_no_errors(results_df: DataFrame) -> None:
    """Raise ``DataTestError`` to block a build if any check has error status. Warnings pass."""
    errors = (
        results_df.where("status = 'error'").select("test", "column_name").collect()
    )
    if errors:
        raise DataTestError(
            f"failed {', '.join(sorted(f'{test}({col})' for test, col in errors))}"
        )


def publish_if_valid(
    table: Table, df: DataFrame, tables: Tables | None = None
) -> ValidationResult:
    """Stage ``df``, validate the staged files, and commit unless a check has error status.

    Runs the checks declared in the table spec. Use ``Table.rollback`` to undo the commit.
    """
    write = table.stage(df)
    staged_df = table.read_staged(write)
    suite = Suite(table.spec.name, staged_df, table.spec.checks, tables or {})
    results = summarize([suite]).collect() if suite.checks else []
    passed = all(result.status != "error" for result in results)
    if passed:
        table.commit_whole(write)
    return ValidationResult(passed, staged_df.count(), results)


def publish_or_raise(table: Table, df: DataFrame) -> DataFrame:
    """Run ``publish_if_valid`` and return the published rows, or raise if validation fails."""
    validation = publish_if_valid(table, df)
    if not validation.published:
        errors = [
            f"{r.test}({r.column_name})"
            for r in validation.results
            if r.status == "error"
        ]
        raise DataTestError(f"{table.spec.name} failed {', '.join(errors)}")
    return table.read()
