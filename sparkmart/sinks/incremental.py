"""Incremental strategies for applying a batch to a stored table.

Each strategy rewrites at most the affected partitions and publishes the result in one commit.
Only the batch and the stored rows matching its keys are shuffled; other rows in those partitions
are copied without a shuffle. The batch is computed once. Pass a monotonically increasing ``run``
marker to make reruns idempotent. ``on_schema_change`` controls what happens when the batch schema
differs from the table's; a rejected change raises before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from datetime import date, timedelta
from functools import partial, wraps
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.utc import timedelta_to_micros
from sparkmart.operators.frames import cached, conform_to_schema
from sparkmart.operators.ranking import latest_per_key
from sparkmart.operators.schema_change import OnSchemaChange, reconcile_columns
from sparkmart.operators.upsert import MERGE_ACTION_COLUMN, upsert
from sparkmart.sinks.batch_keys import BatchKeys
from sparkmart.sinks.table import Table

_COUNTED_ACTIONS = ("inserted", "updated", "unchanged")


def once_per_run[T](strategy: Callable[..., T]) -> Callable[..., T | None]:
    """Skip an already committed run, but re-register the view in case that step did not finish."""

    @wraps(strategy)
    def wrapper(
        table: Table, *args: Any, run: int | None = None, **kwargs: Any
    ) -> T | None:
        if table.has_run(run):
            table.register()
            return None
        return strategy(table, *args, run=run, **kwargs)

    return wrapper


def filter_after_high_water_mark(
    source: DataFrame, table: Table, column: str, lookback: timedelta | None = None
) -> DataFrame:
    """Return the source rows after the table's high-water mark, or all rows if it has none.

    With ``lookback``, return rows at or after the high-water mark minus that interval. The mark is
    collected first so it can be pushed down to the source scan as a literal, unlike a subquery.
    """
    max_micros = F.unix_micros(F.max(column))
    high_water_mark = table.read().agg(max_micros).first()[0] if table.exists else None
    if high_water_mark is None:
        return source
    lower_bound = (
        high_water_mark + 1
        if lookback is None
        else high_water_mark - timedelta_to_micros(lookback)
    )
    return source.where(F.col(column) >= F.timestamp_micros(F.lit(lower_bound)))


@once_per_run
def append(
    table: Table,
    batch: DataFrame,
    *,
    on_schema_change: OnSchemaChange = OnSchemaChange.FAIL,
    run: int | None = None,
) -> None:
    """Append a batch. Stored files are only read and rewritten to drop or retype a column."""
    columns, stale_partitions = _plan_schema_change(table, batch, on_schema_change)
    retained_df = conform_to_schema(table.read(), columns) if stale_partitions else None
    table.commit(
        table.stage(conform_to_schema(batch, columns), retained_df),
        stale_partitions,
        run,
    )


@once_per_run
def delete_insert(
    table: Table,
    batch: DataFrame,
    key: Sequence[str] | None = None,
    *,
    match_where: Column | None = None,
    on_schema_change: OnSchemaChange = OnSchemaChange.FAIL,
    run: int | None = None,
) -> None:
    """Delete stored rows matching the batch's keys, then insert the batch without deduplicating.

    Only stored rows that satisfy ``match_where`` are deleted. This avoids scanning the rest, but
    leaves a duplicate if a batch key also has a stored row outside that filter.
    """
    _require_key(table, key or table.spec.key)
    columns, stale_partitions = _plan_schema_change(table, batch, on_schema_change)
    if not table.partitions:
        table.commit(table.stage(conform_to_schema(batch, columns)), run=run)
        return
    with cached(conform_to_schema(batch, columns)) as incoming_df:
        batch_keys = BatchKeys.of(table, incoming_df, key)
        affected_partitions = stale_partitions or batch_keys.partitions_holding(
            match_where
        )
        stored_df = conform_to_schema(table.read(affected_partitions), columns)
        table.commit(
            batch_keys.stage_instead(incoming_df, stored_df, match_where),
            affected_partitions,
            run,
        )


@once_per_run
def merge(
    table: Table,
    batch: DataFrame,
    order_by: Sequence[str] | None,
    *,
    newer_by: Sequence[str] = (),
    delete_where: Column | None = None,
    on_schema_change: OnSchemaChange = OnSchemaChange.FAIL,
    audited: Sequence[str] = (),
    run: int | None = None,
) -> dict[str, int]:
    """Upsert the latest batch row for each key, as determined by ``order_by``.

    ``order_by=None`` skips deduplication, so the batch's keys must be unique. Stored rows with a
    greater ``newer_by`` value are kept, and columns missing from the batch retain their stored
    values. A batch key is deleted if its merged row satisfies ``delete_where``.

    If ``audited`` columns are given, return the number of keys inserted, updated in those columns,
    and unchanged, counted before deletes are applied.
    """
    key = table.spec.key
    _require_key(table, key)
    columns, stale_partitions = _plan_schema_change(table, batch, on_schema_change)
    incoming_df = batch if order_by is None else latest_per_key(batch, key, order_by)
    if ignored_columns := [name for name in batch.columns if name not in columns]:
        incoming_df = incoming_df.drop(*ignored_columns)
    needs_stored_rows = audited or (
        table.partitions and (newer_by or {*columns} - {*incoming_df.columns})
    )

    with ExitStack() as cache_stack:
        if table.partitions:
            batch_keys = BatchKeys.of(
                table, cache_stack.enter_context(cached(incoming_df))
            )
            affected_partitions = stale_partitions or batch_keys.partitions_holding()
            stored_df = conform_to_schema(table.read(affected_partitions), columns)
            matched_df, stage = batch_keys.within(stored_df), partial(
                batch_keys.stage_instead, stored=stored_df
            )
        else:
            affected_partitions, matched_df, stage = (
                (),
                conform_to_schema(incoming_df.limit(0), columns),
                table.stage,
            )
        if needs_stored_rows:
            merged_df = upsert(matched_df, incoming_df, key, newer_by, audited)
        else:
            merged_df = conform_to_schema(incoming_df, columns)
        counts = (
            _count_actions(cache_stack.enter_context(cached(merged_df)))
            if audited
            else {}
        )
        if delete_where is not None:
            merged_df = merged_df.where(~delete_where.eqNullSafe(True))
        write = stage(merged_df.drop(MERGE_ACTION_COLUMN))
    table.commit(write, affected_partitions, run)
    return counts


def upsert_latest(
    table: Table, batch: DataFrame, order_by: Sequence[str], *, run: int | None = None
) -> None:
    """Upsert without overwriting newer stored rows. On a tie, the batch row takes precedence.

    If ``order_by`` produces no ties, batches can be applied in any order and replayed safely.
    """
    merge(table, batch, order_by, newer_by=order_by, run=run)


@once_per_run
def overwrite_partitions(
    table: Table,
    rows: DataFrame,
    *,
    clear: Collection[str] = (),
    on_schema_change: OnSchemaChange = OnSchemaChange.FAIL,
    run: int | None = None,
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate any others listed in ``clear``."""
    columns, stale_partitions = _plan_schema_change(table, rows, on_schema_change)
    if stale_partitions:
        with cached(conform_to_schema(rows, columns)) as incoming_df:
            retained_df = table.read(
                stale_partitions - {*table.rows_per_partition(incoming_df), *clear}
            )
            write = table.stage(incoming_df, conform_to_schema(retained_df, columns))
    else:
        write = table.stage(conform_to_schema(rows, columns))
    table.commit(write, {*write.partitions, *clear, *stale_partitions}, run)


@once_per_run
def merge_by_partition(
    table: Table,
    batch: DataFrame,
    order_by: Sequence[str],
    *,
    stamp: Mapping[str, Column] | None = None,
    run: int | None = None,
) -> None:
    """Upsert by fully rewriting the old and new partitions of each batch key.

    The ``stamp`` columns are set on every row of those partitions.
    """
    stamp = dict(stamp or {})
    latest_df = latest_per_key(batch, table.spec.key, order_by).withColumns(stamp)
    columns, _ = _plan_schema_change(table, latest_df, OnSchemaChange.FAIL)
    if not table.partitions:
        table.commit(table.stage(latest_df), run=run)
        return
    with cached(conform_to_schema(latest_df, columns)) as incoming_df:
        batch_keys = BatchKeys.of(table, incoming_df)
        affected_partitions = batch_keys.partitions | batch_keys.partitions_holding()
        table.commit(
            batch_keys.stage_instead(
                incoming_df, table.read(affected_partitions).withColumns(stamp)
            ),
            affected_partitions,
            run,
        )


@once_per_run
def rebuild_days(
    table: Table,
    rows: DataFrame,
    first_day: date,
    last_day: date,
    *,
    run: int | None = None,
) -> None:
    """Overwrite an inclusive date range of a table partitioned by day, in a single Spark job."""
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    in_range_df = rows.where(
        F.col(table.spec.partitioning.column).between(first_day, last_day)
    )
    overwrite_partitions(
        table, in_range_df, clear=[day.isoformat() for day in days], run=run
    )


def _plan_schema_change(
    table: Table, batch: DataFrame, policy: OnSchemaChange
) -> tuple[dict[str, str], set[str]]:
    """Return the table's target schema and the partitions that must be rewritten to match it.

    When a column is dropped or changes type, no active data file may retain its old values.
    """
    stored_schema = table.version.columns
    incoming_schema = dict(batch.dtypes)
    columns = (
        reconcile_columns(stored_schema, incoming_schema, policy)
        if table.exists
        else incoming_schema
    )
    return columns, (
        set() if stored_schema.items() <= columns.items() else table.partitions
    )


def _count_actions(merged_df: DataFrame) -> dict[str, int]:
    """Count rows per merge action.

    Uses a separate aggregation because metrics observed during a write are lost if it has no rows.
    """
    counts = [
        F.count_if(F.col(MERGE_ACTION_COLUMN) == name).alias(name)
        for name in _COUNTED_ACTIONS
    ]
    return merged_df.agg(*counts).first().asDict()


def _require_key(table: Table, key: Sequence[str]) -> None:
    if not key:
        raise ValueError(f"{table.spec.name} has no key to match rows by")
