"""Strict parsing and type validation of CSV lines landed as text.

Spark's CSV reader tolerates misplaced quotes and accepts ``NaN`` or ``1e3`` as numbers. Malformed
records from external sources should instead be rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkmart.functions.casts import (
    DECIMAL_PATTERN,
    safe_cast,
    strict_cast,
    parse_utc_timestamp,
)

RAW_FIELDS_COLUMN = "_texts"

# Matches a field and its trailing comma; group 2 captures the value. Possessive quantifiers prevent
# regex stack overflows on long fields.
_FIELD_PATTERN = r'("?)((?<=")(?:[^"]++|"")*+|[^,"]*+)\1,'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Accepted format for each type. The subsequent cast validates ranges and calendar dates.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "boolean": "true|false",
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def split_lines(df: DataFrame, line_column: str, schema_ddl: str) -> DataFrame:
    """Split each line into ``_texts``, setting ``reject_reason`` for bad quoting or field counts.

    Empty lines and headers are dropped. An empty field, quoted or not, will be read as null.
    """
    field_names = StructType.fromDDL(schema_ddl).names
    line = F.col(line_column)
    records_df = df.where((line != "") & ~line.startswith(f"{field_names[0]},"))
    reason = F.when(F.col(RAW_FIELDS_COLUMN).isNull(), "misplaced or open quote").when(
        F.size(RAW_FIELDS_COLUMN) != len(field_names), f"not {len(field_names)} fields"
    )
    # Using explode blocks predicate pushdown, so later filters do not re-evaluate the regexes.
    split_df = records_df.withColumn(
        RAW_FIELDS_COLUMN, F.explode(F.array(_split_fields(line)))
    )
    return split_df.withColumn("reject_reason", reason)


def first_invalid_field(schema_ddl: str) -> Column:
    """Return the ``name`` and ``text`` of the first field that fails to cast, or null if none."""
    cast_errors = [
        F.when(
            F.expr(_field_text_sql(index)).isNotNull()
            & _cast_field(index, field, safe_cast).isNull(),
            F.struct(
                F.lit(field.name).alias("name"),
                F.expr(_field_text_sql(index)).alias("text"),
            ),
        )
        for index, field in enumerate(StructType.fromDDL(schema_ddl))
    ]
    return F.coalesce(*cast_errors)


def cast_fields_strict(schema_ddl: str) -> list[Column]:
    """Cast split fields to ``schema_ddl``. An invalid value fails the job. Timestamps are UTC."""
    fields = enumerate(StructType.fromDDL(schema_ddl))
    return [
        _cast_field(index, field, strict_cast).alias(field.name)
        for index, field in fields
    ]


def parse_lines(
    df: DataFrame, line_column: str, schema_ddl: str, required: Sequence[str] = ()
) -> DataFrame:
    """Parse lines into the ``schema_ddl`` columns, plus a ``reject_reason`` that is null if valid.

    Lines are split as in ``split_lines``. Timestamps are UTC.
    """
    fields = StructType.fromDDL(schema_ddl).fields
    raw_values = {
        field.name: F.expr(_field_text_sql(index)) for index, field in enumerate(fields)
    }
    reason = F.when(F.isnotnull("reject_reason"), F.col("reject_reason"))
    for name in required:
        reason = reason.when(raw_values[name].isNull(), f"{name} is missing")
    for field in fields:
        cast_failed = F.col(field.name).isNull() & raw_values[field.name].isNotNull()
        reason = reason.when(
            cast_failed, f"{field.name} is no {field.dataType.simpleString()}"
        )
    return (
        split_lines(df, line_column, schema_ddl)
        .withColumns(
            {
                field.name: _cast_field(i, field, safe_cast)
                for i, field in enumerate(fields)
            }
        )
        .withColumn("_reason", reason)
        .drop(RAW_FIELDS_COLUMN, "reject_reason")
        .withColumnRenamed("_reason", "reject_reason")
    )


def _split_fields(line: Column) -> Column:
    """Split a line, or return null for bad quoting. Most have no quotes and take the fast path."""
    terminated_line = F.concat(line, F.lit(","))
    field_values = F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN), 2)
    has_valid_quotes = terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quotes, field_values
    )


def _field_text_sql(index: int) -> str:
    return f"""nullif(replace(get({RAW_FIELDS_COLUMN}, {index}), '""', '"'), '')"""


def _cast_field(index: int, field: StructField, cast: Callable[..., str]) -> Column:
    dtype = field.dataType.simpleString()
    raw_sql = _field_text_sql(index)
    if dtype == "timestamp":
        return F.expr(
            parse_utc_timestamp(
                cast(raw_sql, "timestamp_ntz", spelling=_TYPE_PATTERNS[dtype])
            )
        )
    return F.expr(
        raw_sql
        if dtype == "string"
        else cast(raw_sql, dtype, spelling=_TYPE_PATTERNS[dtype])
    )
