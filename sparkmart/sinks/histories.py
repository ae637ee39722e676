"""Maintain SCD Type 2 tables from snapshots, full extracts and change events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.frames import cached, conform_to_schema
from sparkmart.operators.history import build_history, build_history_from_extracts
from sparkmart.operators.schema_change import OnSchemaChange, reconcile_columns
from sparkmart.operators.snapshots import (
    SNAPSHOT_COLUMNS,
    SnapshotStrategy,
    update_snapshot,
    initialize_snapshot,
)
from sparkmart.sinks.batch_keys import BatchKeys
from sparkmart.sinks.incremental import append, merge, once_per_run
from sparkmart.sinks.table import Table


@once_per_run
def take_snapshot(
    table: Table,
    source: DataFrame,
    key: Sequence[str],
    strategy: SnapshotStrategy,
    *,
    close_missing_at: datetime | None = None,
    add_columns: bool = False,
    run: int | None = None,
) -> None:
    """Compare the source (one row per key) with the open versions and record the changes.

    Unless missing keys are being closed, only open versions matching the source keys are joined,
    and only their ID range partitions are rewritten. Newly closed versions are appended. A new
    table is protected against a full refresh, which would lose the history from earlier runs.

    Schema changes are rejected by default. With ``add_columns``, new columns are added and are
    null in older versions, while columns dropped from the source are null in newer versions.
    """
    affected_partitions = _get_open_partitions(table)
    initial_df = initialize_snapshot(source, key, strategy)
    if not table.exists:
        table.commit(table.stage(initial_df), run=run)
        table.set_protected(True)
        return
    policy = OnSchemaChange.APPEND_NEW_COLUMNS if add_columns else OnSchemaChange.FAIL
    columns = reconcile_columns(table.version.columns, dict(initial_df.dtypes), policy)
    attributes = {
        name: dtype for name, dtype in columns.items() if name not in SNAPSHOT_COLUMNS
    }
    source = conform_to_schema(source, attributes)
    if close_missing_at:
        stored_df = conform_to_schema(table.read(affected_partitions), columns)
        write = table.stage(
            update_snapshot(stored_df, source, key, strategy, close_missing_at)
        )
    else:
        with cached(source):
            batch_keys = BatchKeys.of(
                table, initialize_snapshot(source, key, strategy), key
            )
            affected_partitions &= batch_keys.partitions
            stored_df = conform_to_schema(table.read(affected_partitions), columns)
            versions_df = update_snapshot(
                batch_keys.within(stored_df), source, key, strategy
            )
            write = batch_keys.stage_instead(versions_df, stored_df)
    table.commit(write, affected_partitions, run)


def apply_extracts(
    table: Table,
    extracts_df: DataFrame,
    key: Sequence[str],
    extracted_at: str,
    *,
    close_missing: bool = False,
) -> None:
    """Update a history table with all full extracts newer than the last one applied."""
    high_water_mark = table.version.last_run
    if high_water_mark is not None:
        extracts_df = extracts_df.where(
            F.col(extracted_at) > F.timestamp_micros(F.lit(high_water_mark))
        )
    latest_micros = extracts_df.agg(F.unix_micros(F.max(extracted_at))).first()[0]
    if latest_micros is None and table.exists:
        table.register()
        return
    open_partitions = _get_open_partitions(table)
    open_df = table.read(open_partitions) if table.exists else None
    versions_df = build_history_from_extracts(
        extracts_df, key, extracted_at, close_missing, open_df
    )
    if table.exists:
        reconcile_columns(
            table.version.columns, dict(versions_df.dtypes), OnSchemaChange.FAIL
        )
    table.commit(table.stage(versions_df), open_partitions, latest_micros)


@once_per_run
def replace_versions(
    table: Table, versions: DataFrame, key: Sequence[str], *, run: int | None = None
) -> None:
    """Replace the full history of each key present in ``versions``.

    Incoming versions are diffed against the stored ones. Only the differences are written, and
    only partitions with deleted versions are rewritten.
    """
    if not table.partitions:
        append(table, versions, run=run)
        return
    reconcile_columns(table.version.columns, dict(versions.dtypes), OnSchemaChange.FAIL)
    with cached(versions):
        stored_df = (
            BatchKeys.of(table, versions, key)
            .stored_rows()
            .withColumn("_sign", F.lit(-1))
        )
        combined_df = versions.withColumn("_sign", F.lit(1)).unionByName(stored_df)
        diff_df = combined_df.groupBy(*versions.columns).agg(
            F.sum("_sign").alias("_sign")
        )
        with cached(diff_df.where("_sign != 0")) as changes_df:
            deleted_keys = BatchKeys.of(table, changes_df.where("_sign < 0"))
            inserts_df = changes_df.where("_sign > 0")
            write = deleted_keys.stage_instead(
                inserts_df.drop("_sign"), table.read(deleted_keys.partitions)
            )
    table.commit(write, deleted_keys.partitions, run)


def merge_edits_into_history(
    table: Table, batch: DataFrame, key: Sequence[str], changed_at: str, loaded_at: str
) -> None:
    """Merge change events, in any order, into a history table with one version per event.

    A late-arriving event shortens the preceding version's validity interval. Duplicate events
    resolve to the most recently loaded one. Only the batch's keys are recomputed, and only their
    new and shortened versions are merged. The operation is idempotent. The table's grain is
    ``key`` plus ``valid_from``.
    """
    changes_df = batch.withColumnRenamed(changed_at, "valid_from")
    order_by = ["valid_from", loaded_at]
    if table.exists:
        stored_df = BatchKeys.of(table, changes_df, key).stored_rows()
        prior_changes_df = stored_df.select(
            *changes_df.columns, F.struct("valid_to").alias("_stored_end")
        )
        change_log_df = changes_df.unionByName(
            prior_changes_df, allowMissingColumns=True
        )
        is_unchanged = F.struct("valid_to").eqNullSafe(F.col("_stored_end"))
        versions_df = build_history(change_log_df, key, order_by).where(~is_unchanged)
    else:
        versions_df = build_history(changes_df, key, order_by)
    merge(table, versions_df.drop("version_no", "_stored_end"), order_by=None)


def _get_open_partitions(table: Table) -> set[str]:
    partitioning = table.spec.partitioning
    if partitioning is None or partitioning.source != "valid_to":
        raise ValueError(
            f"{table.spec.name} must be declared with Partitioning.by_open_versions"
        )
    return {
        partition for partition in table.partitions if not partition.startswith("-")
    }
