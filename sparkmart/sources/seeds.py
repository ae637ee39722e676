"""Seeds: small lookup tables maintained manually as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.frames import conform_to_schema
from sparkmart.operators.schema_change import OnSchemaChange, reconcile_columns
from sparkmart.sinks.table import Table

# RFC 4180 with a header that must match the declared schema. Whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "timeZone": "UTC",
}


def read_seed(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a CSV file with an explicit schema, since inference would turn the code ``01`` into 1.

    An empty field, quoted or not, is null. A value that is invalid for its type fails the read.
    """
    df = spark.read.options(**CSV_OPTIONS).schema(schema_ddl).csv(path)
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: F.nullif(F.col(name), F.lit("")) for name in string_columns}
    )


def load_seed(
    table: Table, path: str, schema_ddl: str, full_refresh: bool = False
) -> None:
    """Overwrite a table from a CSV file. Schema changes require ``full_refresh``."""
    df = read_seed(table.spark, path, schema_ddl)
    if table.exists and not full_refresh:
        schema = reconcile_columns(
            table.version.columns, dict(df.dtypes), OnSchemaChange.FAIL
        )
        df = conform_to_schema(df, schema)
    table.replace(df)
