"""Deterministic hash keys. They depend only on source values, so they are stable across rebuilds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: Column | str) -> Column:
    """Return the MD5 hash of a business key. Column order matters.

    A single column is hashed as a string, and null stays null. Pass timestamps through
    ``unix_micros`` first, because their string form depends on the session's time zone.
    """
    return F.md5(
        _cast_to_string(columns[0]) if len(columns) == 1 else _encode_columns(columns)
    )


def row_hash(*columns: Column | str) -> Column:
    """Return an MD5 hash of the columns for null-safe row comparison. The result is never null."""
    return F.md5(_encode_columns(columns))


def version_id(key: Sequence[Column | str], valid_from: Column | str) -> Column:
    """Return a SHA-1 hash that identifies one version of a record."""
    return F.sha1(_encode_columns([*key, F.unix_micros(valid_from)]))


def _cast_to_string(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("string")


def _encode_columns(columns: Sequence[Column | str]) -> Column:
    """Encode each value as ``length:text`` and null as ``-``, so distinct tuples never collide."""
    string_cols = [_cast_to_string(column) for column in columns]
    parts = [
        F.concat(F.length(col).cast("string"), F.lit(":"), col) for col in string_cols
    ]
    return F.concat_ws("|", *[F.coalesce(part, F.lit("-")) for part in parts])
