"""Incremental contact loads: a high-water mark merge and the four schema change policies."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.keys import surrogate_key
from sparkmart.models.model import define_incremental_table
from sparkmart.models.staging import STG_CONTACTS
from sparkmart.operators.frames import with_labels, union_all
from sparkmart.operators.schema_change import OnSchemaChange, SchemaChangeError
from sparkmart.plans.schedule import LOAD_SCHEDULE, OCTOBER, Schedule
from sparkmart.session import run_in_parallel
from sparkmart.sinks.incremental import filter_after_high_water_mark, merge
from sparkmart.sinks.spec import TableSpec
from sparkmart.sinks.table import Table
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources

logger = logging.getLogger(__name__)

CONTACTS = define_incremental_table(
    "inc_contact", "One row per contact, as last merged.", "contact_id"
)

# Three versions of the contact model's schema.
BASE_COLUMNS = ("contact_id", "email", "updated_at")
COLUMNS_WITH_NAME = ("contact_id", "last_name", "email", "updated_at")
COLUMNS_WITH_COUNTRY = ("contact_id", "email", "updated_at", "country_code")


def inc_contact_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
) -> DataFrame:
    """Upsert the contacts updated after the table's ``updated_at`` high-water mark.

    This is the cheapest strategy, but it misses late-arriving updates older than the mark.
    """
    table = (warehouse or Warehouse.scratch(spark)).table(CONTACTS)
    for run in schedule.pending(table, crm_sources(spark, source_dir), "raw_contacts"):
        updates = filter_after_high_water_mark(
            STG_CONTACTS.compute(run.seen), table, "updated_at"
        )
        batch = STG_CONTACTS.latest(updates).select(
            surrogate_key("contact_id").alias("contact_key"),
            *BASE_COLUMNS,
            run.stamp("run_no"),
        )
        merge(table, batch, order_by=None, run=run.mark)
    return table.read()


def inc_schema_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    changed_at: datetime = OCTOBER,
) -> DataFrame:
    """Sync the schema by dropping ``last_name`` and adding ``country_code``, without a backfill."""
    policy = OnSchemaChange.SYNC_ALL_COLUMNS
    table = (warehouse or Warehouse.scratch(spark)).table(
        contact_spec_for_policy(policy)
    )
    _merge_across_schema_change(
        table, source_dir, changed_at, (COLUMNS_WITH_NAME, COLUMNS_WITH_COUNTRY), policy
    )
    return table.read()


def inc_schema_append(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    changed_at: datetime = OCTOBER,
) -> DataFrame:
    """Append the new ``country_code`` column, keeping ``last_name`` and its existing values."""
    policy = OnSchemaChange.APPEND_NEW_COLUMNS
    table = (warehouse or Warehouse.scratch(spark)).table(
        contact_spec_for_policy(policy)
    )
    _merge_across_schema_change(
        table, source_dir, changed_at, (COLUMNS_WITH_NAME, COLUMNS_WITH_COUNTRY), policy
    )
    return table.read()


def inc_schema_guard(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    changed_at: datetime = OCTOBER,
) -> DataFrame:
    """Preserve the table schema when the model adds a column, under the ignore and fail policies.

    Returns the union of both policies' tables, with the status of each one's last run.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def run_merge(policy: OnSchemaChange) -> DataFrame:
        table = warehouse.table(contact_spec_for_policy(policy))
        status = "success"
        try:
            _merge_across_schema_change(
                table,
                source_dir,
                changed_at,
                (BASE_COLUMNS, COLUMNS_WITH_COUNTRY),
                policy,
            )
        except SchemaChangeError as error:
            logger.warning("%s refused a run: %s", table.spec.name, error)
            status = "error"
        labeled_df = with_labels(table.read(), policy=policy.value)
        return labeled_df.withColumn("last_run_status", F.lit(status))

    policies = (OnSchemaChange.IGNORE, OnSchemaChange.FAIL)
    return union_all(
        run_in_parallel(spark, *[partial(run_merge, policy) for policy in policies])
    )


def contact_spec_for_policy(policy: OnSchemaChange) -> TableSpec:
    """Return the contact table spec for a schema change policy."""
    description = f"One row per contact. Its answer to a schema change is {policy}."
    return define_incremental_table(f"inc_contact_{policy}", description, "contact_id")


def _merge_across_schema_change(
    table: Table,
    source_dir: str,
    changed_at: datetime,
    columns: tuple[Sequence[str], Sequence[str]],
    policy: OnSchemaChange,
) -> None:
    """Merge in two runs: with the old columns up to ``changed_at``, then with the new columns."""
    sources, (old_columns, new_columns) = crm_sources(table.spark, source_dir), columns
    for run in Schedule((changed_at, None)).pending(table, sources, "raw_contacts"):
        batch = STG_CONTACTS.changed_in(
            run.batch, old_columns if run.cutoff else new_columns
        )
        merge(table, batch, order_by=None, on_schema_change=policy, run=run.mark)
