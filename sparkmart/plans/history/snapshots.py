"""Periodic snapshots of patients, deals and doctors. States between two runs are not recorded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.models.model import define_table
from sparkmart.models.staging import STG_CONTACTS, STG_DEALS, STG_OWNERS, with_stage_id
from sparkmart.operators.joins import asof_join, lookup_join
from sparkmart.operators.snapshots import CheckStrategy, TimestampStrategy
from sparkmart.plans.schedule import (
    APRIL,
    JULY,
    NEW_YEAR,
    OCTOBER,
    SNAPSHOT_SCHEDULE,
    Schedule,
)
from sparkmart.quality.checks import history_checks
from sparkmart.sinks.histories import apply_extracts, take_snapshot
from sparkmart.sinks.spec import Partitioning, TableSpec
from sparkmart.sinks.table import Table
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources

QUARTERLY = Schedule((APRIL, JULY, OCTOBER, NEW_YEAR))


def _snapshot_spec(name: str, entity: str, key: str, required_column: str) -> TableSpec:
    return define_table(
        name,
        f"One row per version of a {entity} that a snapshot run saw.",
        [key, "valid_from"],
        schema="snapshots",
        partitioning=Partitioning.by_open_versions(key),
        checks=history_checks(key, required_column, current="valid_to IS NULL"),
    )


SNAP_PATIENTS = _snapshot_spec("snap_patients", "patient", "contact_id", "email")
SNAP_DEALS = _snapshot_spec("snap_deals", "deal", "deal_id", "stage_id")
SNAP_DOCTORS = _snapshot_spec("snap_doctors", "doctor", "doctor_id", "email")
VERSIONED_DEALS = define_table(
    "fct_deal_patient_version",
    "One row per deal, with the key of its patient's snapshot version when it was created.",
    ["deal_id"],
    foreign_keys={"version_id": SNAP_PATIENTS.name},
)


def snapshot_patients(table: Table, contacts: DataFrame, run: int) -> None:
    """Update the patient snapshot from the latest staged row of each contact.

    Only a newly loaded row can be newer than the current version, so earlier loads can be omitted.
    """
    strategy = TimestampStrategy("updated_at")
    take_snapshot(table, contacts.drop("loaded_at"), ["contact_id"], strategy, run=run)


def snap_patients(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = SNAPSHOT_SCHEDULE,
) -> DataFrame:
    """Add a snapshot version for each patient whose ``updated_at`` advanced since the last run."""
    table = (warehouse or Warehouse.scratch(spark)).table(SNAP_PATIENTS)
    for run in schedule.pending(table, crm_sources(spark, source_dir), "raw_contacts"):
        snapshot_patients(table, STG_CONTACTS.current(run.batch), run.mark)
    return table.read()


def snap_deals_check(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = QUARTERLY,
    checked: Sequence[str] = ("stage_id", "close_date"),
) -> DataFrame:
    """Add a version, valid from the run time, for each deal where a ``checked`` column changed."""
    table = (warehouse or Warehouse.scratch(spark)).table(SNAP_DEALS)
    columns = ["deal_id", "stage_id", "close_date", "amount"]
    for run in schedule.pending(table, crm_sources(spark, source_dir), "raw_deals"):
        deals = with_stage_id(STG_DEALS.current(run.batch)).select(
            *columns, "updated_at"
        )
        strategy = CheckStrategy(run.batch.until, checked, updated_at="updated_at")
        take_snapshot(table, deals, ["deal_id"], strategy, run=run.mark)
    return table.read().select(*columns, "valid_from", "valid_to")


def snap_doctors_roster(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Snapshot doctors from full roster extracts, closing the version of any doctor removed.

    All unprocessed extracts are applied in a single pass.
    """
    table = (warehouse or Warehouse.scratch(spark)).table(SNAP_DOCTORS)
    if full_refresh:
        table.start_over()
    rosters = STG_OWNERS.compute(crm_sources(spark, source_dir))
    doctors = rosters.withColumnRenamed("owner_id", "doctor_id")
    apply_extracts(table, doctors, ["doctor_id"], "loaded_at", close_missing=True)
    return table.read()


def snap_refresh_impact(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the deals whose version key a full refresh of the patient snapshot would orphan.

    The snapshot and the fact table that references it are built first if they do not exist. The
    full refresh writes only to sandbox schemas.
    """
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.table(SNAP_PATIENTS).exists:
        snap_patients(spark, source_dir, warehouse)
    columns = ["contact_id", "valid_from", "version_id"]
    fact = warehouse.table(VERSIONED_DEALS)
    if not fact.exists:
        deals = STG_DEALS.current(sources).select("deal_id", "contact_id", "created_at")
        versions = warehouse.table(SNAP_PATIENTS).read().select(*columns)
        fact.replace(
            asof_join(deals, versions, ["contact_id"], "created_at", ["deal_id"])
        )

    sandbox = warehouse.sandbox("trial")
    if sandbox.table(SNAP_PATIENTS).exists:
        sandbox.table(SNAP_PATIENTS).set_protected(False)
    refreshed = snap_patients(spark, source_dir, sandbox, Schedule(full_refresh=True))
    refreshed = refreshed.select(*columns).toDF(
        "contact_id", "new_valid_from", "new_version_id"
    )
    deals_with_version = fact.read().where(F.isnotnull("version_id"))
    return (
        lookup_join(deals_with_version, ["deal_id"], {"contact_id": refreshed})
        .where(~F.col("version_id").eqNullSafe(F.col("new_version_id")))
        .withColumnRenamed("valid_from", "old_valid_from")
        .select(
            "deal_id", "contact_id", "created_at", "old_valid_from", "new_valid_from"
        )
    )
