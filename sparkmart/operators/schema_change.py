"""Schema evolution policies for incremental tables."""

from __future__ import annotations

from collections.abc import Mapping
from enum import StrEnum


class OnSchemaChange(StrEnum):
    """Policies for a batch whose schema differs from the stored schema."""

    FAIL = "fail"
    IGNORE = "ignore"
    APPEND_NEW_COLUMNS = "append_new_columns"
    SYNC_ALL_COLUMNS = "sync_all_columns"


class SchemaChangeError(ValueError):
    """Raised when a schema change is not allowed by the policy."""


def reconcile_columns(
    stored: Mapping[str, str], incoming: Mapping[str, str], policy: OnSchemaChange
) -> dict[str, str]:
    """Return the table's column names and types after applying the schema change policy.

    ``IGNORE`` keeps the stored schema, ``APPEND_NEW_COLUMNS`` adds new columns to it,
    ``SYNC_ALL_COLUMNS`` uses the incoming schema, and ``FAIL`` raises on any difference. Only
    ``SYNC_ALL_COLUMNS`` allows type changes.
    """
    if policy == OnSchemaChange.SYNC_ALL_COLUMNS:
        return dict(incoming)
    errors = [
        f"column {name} changed from {stored[name]} to {data_type}"
        for name, data_type in incoming.items()
        if stored.get(name, data_type) != data_type
    ]
    if policy == OnSchemaChange.FAIL:
        errors += [f"new column {name}" for name in incoming if name not in stored]
        errors += [f"missing column {name}" for name in stored if name not in incoming]
    if errors:
        raise SchemaChangeError("; ".join(errors))
    return (
        {**stored, **incoming}
        if policy == OnSchemaChange.APPEND_NEW_COLUMNS
        else dict(stored)
    )
