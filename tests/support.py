"""Helpers shared by the tests."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkmart.operators.skew import SkewConfig
from sparkmart.sinks.table import Table
from sparkmart.sources.crm import CRM_TABLES

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SIXTEEN_PARTITIONS_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Use low skew thresholds so a key with a few dozen rows counts as a hot key.
FINE_GRAINED_SPLITTING = SkewConfig(rows_per_piece=10, min_pieces=3)
# Non-default job arguments assumed by each job's reference SQL.
EXPLICIT_JOB_ARGUMENTS = {
    "inc_full_refresh_repair": {"lift_protection": True},
    "inc_microbatch_backfill": {
        "end": date(2024, 12, 31),
        "backfill": (date(2024, 6, 1), date(2024, 6, 15)),
    },
}


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def visible_rows(table: Table) -> list[tuple]:
    """Return the committed rows, asserting that a new table handle and the catalog agree."""
    rows = collect_sorted_rows(Table(table.spec, table.relation).read())
    assert collect_sorted_rows(table.spark.table(table.relation.sql_name)) == rows
    return rows


def sort_rows(rows: Any) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def run_sql(source_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with the raw tables in ``source_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in CRM_TABLES:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: pa.Table, source_dir: str | Path, query: str) -> None:
    """Assert that column names, types and rows match the query result.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual = _strip_timezones(result)
    expected = run_sql(source_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame that has no shuffles and return its scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node: Any) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return count + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Execute the DataFrame and return the names of all shuffled columns."""

    def collect_columns(node: Any) -> set[str]:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return collect_columns(node.executedPlan())
        if name.endswith("QueryStage"):
            return collect_columns(node.plan())
        columns = set(node.schema().fieldNames()) if name == "Exchange" else set()
        return columns.union(
            *(collect_columns(children.apply(i)) for i in range(children.size()))
        )

    df.collect()
    return collect_columns(df._jdf.queryExecution().executedPlan())


@contextmanager
def configured(spark: SparkSession, settings: dict[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_files(location: str | Path, pattern: str = "*.parquet") -> set[Path]:
    """Recursively list matching files in a local directory, given as a path or file URI."""
    directory = Path(str(location).removeprefix("file:"))
    return {path for path in directory.rglob(pattern) if path.is_file()}


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _sort_key(value: Any) -> tuple:
    if isinstance(value, float):
        return (True, float(f"{value:.9g}"))
    return (value is not None, str(value) if isinstance(value, dict | list) else value)


def _values_match(value: Any, wanted: Any) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
