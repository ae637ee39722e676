"""SQL string helpers for statements with no DataFrame API equivalent, such as ``CREATE VIEW``."""

from __future__ import annotations

from collections.abc import Collection, Mapping


def identifier(*parts: str) -> str:
    """Return a backtick-quoted, optionally qualified identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def string_literal(text: str) -> str:
    """Return a quoted and escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def columns_to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in column_types.items()
    )


def build_cast_exprs(
    column_types: Mapping[str, str], present: Collection[str]
) -> list[str]:
    """Build a select list matching the given schema, filling columns not ``present`` with null."""
    return [
        f"CAST({identifier(name) if name in present else 'NULL'} AS {data_type}) AS {identifier(name)}"
        for name, data_type in column_types.items()
    ]
