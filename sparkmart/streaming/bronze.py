"""Append-only, exactly-once ingestion of unmodified raw rows.

Bronze tables share the raw layout, so ``get_bronze_dir`` can serve as any job's source directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.sinks.spec import TableSpec
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.registry import LOAD_DATE, SourceTable
from sparkmart.streaming.feed import Feed

_SCHEMA = "bronze"


def ingest(source: SourceTable, feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Append incoming rows to the source's bronze table, adding only ``load_date``.

    Spark's file sink logs each committed batch's files, so a restart neither loses nor duplicates
    rows. Files hold rows that arrived together, so their statistics enable data skipping by date.
    """
    target = warehouse.relation(TableSpec(source.name, schema=_SCHEMA))
    raw_df = feed.read(warehouse.spark, _get_raw_schema(source))
    bronze_df = raw_df.withColumn(LOAD_DATE, F.col(source.loaded_at).cast("date"))
    writer = bronze_df.writeStream.format("parquet").option(
        "path", _path(source, warehouse)
    )
    return feed.start(writer, target)


def read_bronze(source: SourceTable, warehouse: Warehouse) -> DataFrame:
    """Read all committed batches from the source's bronze table."""
    reader = warehouse.spark.read.schema(f"{_get_raw_schema(source)}, {LOAD_DATE} date")
    return reader.parquet(_path(source, warehouse))


def get_bronze_dir(warehouse: Warehouse) -> str:
    """Return the directory containing the warehouse's bronze tables."""
    return f"{warehouse.root}/{warehouse.prefix}{_SCHEMA}"


def _path(source: SourceTable, warehouse: Warehouse) -> str:
    return f"{get_bronze_dir(warehouse)}/{source.name}.parquet"


def _get_raw_schema(source: SourceTable) -> str:
    """Return the source schema with naive timestamps; time zones are applied in staging."""
    return source.columns.replace("timestamp_ltz", "timestamp_ntz")
