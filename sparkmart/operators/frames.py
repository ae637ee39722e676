"""Small helpers for building DataFrames and conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmart.functions.sql_text import build_cast_exprs


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of each row in a union."""
    return rows.select(
        *[F.lit(value).alias(name) for name, value in labels.items()], "*"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context, preserving lineage so lost blocks can be recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Collect and broadcast a narrow DataFrame, or return it unchanged if it exceeds ``max_rows``.

    Spark only knows the size of an aggregate after it has shuffled the other side of the join.
    """
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return rows
    return F.broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast the given columns, filling missing columns with nulls."""
    if rows.dtypes == list(column_types.items()):
        return rows
    return rows.selectExpr(*build_cast_exprs(column_types, rows.columns))


def drop_columns_strict(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``drop``, raise on unknown names so a typo cannot leak a column."""
    unknown_cols = sorted(set(columns) - set(rows.columns))
    if unknown_cols:
        raise ValueError(f"cannot exclude unknown columns: {', '.join(unknown_cols)}")
    return rows.drop(*columns)
