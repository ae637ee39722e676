"""Casts for the staging layer.

These helpers take and return SQL strings, so they work in both ``selectExpr`` and view definitions.
"""

from __future__ import annotations

# An optional sign, an integer part and an optional fractional part.
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def safe_cast(
    expression: str,
    data_type: str,
    fallback: str | None = None,
    spelling: str | None = None,
) -> str:
    """Build a cast that returns null for invalid values instead of failing.

    A ``fallback`` expression replaces both invalid values and source nulls. If a ``spelling`` regex
    is given, strings that do not fully match it or that overflow a double are also invalid.
    """
    if spelling:
        expression = (
            rf"CASE WHEN {expression} RLIKE r'\A(?:{spelling})\z' THEN {expression} END"
        )
    cast = f"try_cast({expression} AS {data_type})"
    if spelling and data_type == "double":
        cast = f"nullif(nullif({cast}, double('Infinity')), double('-Infinity'))"
    return (
        cast
        if fallback is None
        else f"coalesce({cast}, CAST({fallback} AS {data_type}))"
    )


def strict_cast(expression: str, data_type: str, spelling: str | None = None) -> str:
    """Build a cast that fails on invalid values, regardless of the session's ANSI mode."""
    cast = safe_cast(expression, data_type, spelling=spelling)
    message = f"concat('cannot read as {data_type}: ', CAST({expression} AS STRING))"
    return f"CASE WHEN ({expression}) IS NOT NULL THEN coalesce({cast}, raise_error({message})) END"


def parse_plain_decimal(expression: str, fallback: str | None = None) -> str:
    """Parse a manually entered monetary amount as a double, ignoring leading and trailing spaces.

    Stricter than a cast, which would also accept ``NaN``, ``1e3`` and ``12d``.
    """
    return safe_cast(expression, "double", fallback, spelling=f" *{DECIMAL_PATTERN} *")


def normalize_code(expression: str) -> str:
    """Trim and uppercase a lookup code."""
    return f"upper(trim({expression}))"


def parse_utc_timestamp(expression: str) -> str:
    """Interpret a naive timestamp (string or ``timestamp_ntz``) as UTC.

    A plain cast would apply the session's time zone instead.
    """
    naive_timestamp = f"CAST(CAST({expression} AS TIMESTAMP_NTZ) AS STRING)"
    return f"CAST(concat({naive_timestamp}, 'Z') AS TIMESTAMP_LTZ)"
