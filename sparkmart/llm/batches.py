"""Moving numpy arrays through Spark: bounded Arrow batches, packed cells and addressed parcels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnBatch = Mapping[str, Any]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_MAX_BATCH_BYTES = 6 << 20


def _ensure_batch_size_limit(rows: DataFrame) -> None:
    """A task needs some twenty times the bytes of its batch, so set a limit where there is none."""
    settings = rows.sparkSession.conf
    if settings.get(_MAX_BATCH_BYTES_CONF, None) is None:
        settings.set(_MAX_BATCH_BYTES_CONF, str(_DEFAULT_MAX_BATCH_BYTES))


def with_arrow_column(
    rows: DataFrame,
    name: str,
    kind: str,
    function: Callable[[pa.Array], pa.Array],
    source: Column,
) -> DataFrame:
    """Add or replace a column that a function computes from batches of another."""
    _ensure_batch_size_limit(rows)
    return rows.withColumn(name, F.arrow_udf(function, kind)(source))


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    ddl: str,
) -> DataFrame:
    """Apply a function that turns the batches of a partition into mappings of columns."""
    _ensure_batch_size_limit(rows)
    schema = ddl_to_arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, schema)

    run.__name__ = function.__name__
    return rows.mapInArrow(run, ddl)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    ddl: str,
) -> DataFrame:
    """Apply a function that turns one batch, never empty, into mappings of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            yield from function(batch)

    run.__name__ = function.__name__
    return map_partitions(rows, run, ddl)


def map_blocks(
    rows: DataFrame, function: Callable[..., Iterable[ColumnBatch]], ddl: str
) -> DataFrame:
    """Apply a function to the cells of each row, for rows that each hold a block of data.

    Array cells arrive as Arrow arrays, and other cells as Python values.
    """

    def run(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for cells in zip(*batch.columns):
            yield from function(
                *(
                    cell.values if pa.types.is_list(cell.type) else cell.as_py()
                    for cell in cells
                )
            )

    run.__name__ = function.__name__
    return map_batches(rows, run, ddl)


def map_cogroups(
    rows: DataFrame,
    others: DataFrame,
    key: str,
    function: Callable[..., ColumnBatch],
    ddl: str,
) -> DataFrame:
    """Apply a function to the two Arrow tables that hold each key's rows of both frames."""
    schema = ddl_to_arrow_schema(ddl)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table(function(left, right), schema)

    run.__name__ = function.__name__
    return rows.groupBy(key).cogroup(others.groupBy(key)).applyInArrow(run, ddl)


def get_column_ddl(rows: DataFrame, name: str) -> str:
    """The DDL of a column that is passed through, whatever its type."""
    return f"{name} {rows.schema[name].dataType.simpleString()}"


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a list of Spark columns."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_list_array(
    values: np.ndarray | pa.Array, bounds: np.ndarray | None = None
) -> pa.ListArray:
    """An array column with one row between each two bounds; by default one row of all values."""
    bounds = [0, len(values)] if bounds is None else bounds
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def get_bytes_and_offsets(
    cells: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column end to end, and the offsets between its cells."""
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    cells = cells.cast(pa.large_binary())
    _, offsets, data = cells.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(cells) + 1, cells.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack(numbers: np.ndarray) -> bytes:
    """Non-negative integers as one compressed cell, in the narrowest type that holds them."""
    narrow = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    planes = narrow.view(np.uint8).reshape(-1, narrow.itemsize).T
    return bytes([narrow.itemsize]) + zstandard.compress(
        np.ascontiguousarray(planes).ravel(), 1
    )


def unpack(cell: bytes) -> np.ndarray:
    """The integers that ``pack`` was given, unsigned."""
    planes = np.frombuffer(zstandard.decompress(cell[1:]), np.uint8).reshape(
        cell[0], -1
    )
    return np.stack(planes, axis=1).view(f"u{cell[0]}").ravel()


def pack_by_address(addresses: np.ndarray, **fields: np.ndarray) -> dict[str, Any]:
    """One row per distinct ``address``, holding that address's values of each field as bytes.

    The addresses must be sorted. Shuffling parcels costs Spark a row per address, not per value.
    """
    starts = np.flatnonzero(np.diff(addresses, prepend=addresses[:1] - 1))
    bounds = np.append(starts, len(addresses))
    return {
        "address": addresses[starts],
        **{n: to_binary_array(v, bounds) for n, v in fields.items()},
    }


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """A binary column whose cells hold the values between each two bounds."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary_array(
    cells: pa.ChunkedArray, dtype: Any
) -> tuple[np.ndarray, np.ndarray]:
    """The values in a column made by ``as_cells``, and the bounds between its cells."""
    data, bounds = get_bytes_and_offsets(cells)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize
