"""Patient mart built on an incremental dimension, with each patient's change type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.models.model import define_table, define_incremental_table
from sparkmart.models.staging import EDIT_ORDER, STG_CONTACTS, STG_PRESCRIPTIONS
from sparkmart.operators.frames import cached
from sparkmart.plans.schedule import Run, Schedule
from sparkmart.sinks.batch_keys import BatchKeys
from sparkmart.sinks.incremental import merge
from sparkmart.sinks.table import Table
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources

TRACED_PATIENTS = define_incremental_table(
    "dim_patient_traced",
    "One row per patient, with the runs that stored their first and their latest state.",
    "contact_id",
)
PATIENT_CHANGES = define_table(
    "mrt_patient_changes",
    "One row per patient, with their prescriptions and what the last run did to them.",
    ["contact_id"],
)


def refresh_patient_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Upsert newly loaded contacts and rebuild the mart, flagging inserted and updated patients.

    The dimension's high-water mark is a load timestamp and is not tied to a source table. If the
    contact source alias is repointed to a newer table, only the additional rows are merged.
    """
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    sources.require([STG_CONTACTS.source, STG_PRESCRIPTIONS.source])
    patients = warehouse.table(TRACED_PATIENTS)
    runs = schedule.pending(patients, sources, STG_CONTACTS.source)
    previous_run_count = patients.version.runs
    for run in runs:
        _merge_patients(patients, run)

    change_type = (
        F.when(F.col("first_run") > previous_run_count, "inserted")
        .when(F.col("source_run") > previous_run_count, "updated")
        .otherwise("kept")
    )
    by_contact = STG_PRESCRIPTIONS.current(sources).groupBy("contact_id")
    counts = by_contact.agg(F.count("*").alias("prescription_count"))
    mart = patients.read().select(
        "contact_id", "email", "updated_at", change_type.alias("change")
    )
    return warehouse.publish(
        PATIENT_CHANGES, mart.join(counts, "contact_id", "left").fillna(0)
    )


def _merge_patients(table: Table, run: Run) -> None:
    with cached(
        STG_CONTACTS.current(run.batch)[["contact_id", "email", *EDIT_ORDER]]
    ) as contacts:
        first_run = F.lit(run.number)
        if table.exists:
            existing = (
                BatchKeys.of(table, contacts)
                .stored_rows()
                .select("contact_id", "first_run")
            )
            contacts = contacts.join(existing, "contact_id", "left")
            first_run = F.coalesce("first_run", first_run)
        batch = contacts.withColumns(
            {"first_run": first_run, "source_run": F.lit(run.number)}
        )
        merge(table, batch, order_by=None, newer_by=EDIT_ORDER, run=run.mark)
