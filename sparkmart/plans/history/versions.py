"""Complete SCD Type 2 histories built from change logs, including late-arriving changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.keys import row_hash, surrogate_key
from sparkmart.functions.utc import SECONDS_PER_DAY, timestamp_literal, micros_between
from sparkmart.models.model import define_table
from sparkmart.models.staging import EDIT_ORDER, STG_CONTACTS, get_deal_change_log
from sparkmart.operators.frames import broadcast_if_small
from sparkmart.operators.history import (
    build_history,
    detect_changes,
    count_versions_per_key,
)
from sparkmart.operators.sequences import SkewAwareWindow, lead_row
from sparkmart.plans.schedule import LOAD_SCHEDULE, SNAPSHOT_SCHEDULE, Schedule
from sparkmart.quality.checks import history_checks
from sparkmart.sinks.histories import replace_versions
from sparkmart.sinks.spec import Partitioning
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources

TRACKED_CONTACT_COLUMNS = ("email", "pipeline_stage_id", "country_code")
TRACKED_DEAL_COLUMNS = ("stage_id", "close_date", "amount")
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")

CONTACT_HISTORY = define_table(
    "dim_contact_history",
    "One row per version of a contact's e-mail, stage and country.",
    ["contact_id", "valid_from"],
    partitioning=Partitioning.by_open_versions("contact_id"),
    checks=history_checks("contact_id", "email"),
)
DEAL_HISTORY = define_table(
    "dim_deal_history",
    "One row per version of a deal's stage, close date and amount.",
    ["deal_id", "version_no"],
    checks=history_checks("deal_id", "stage_id"),
)


def build_contact_history(
    change_log: DataFrame, contact_ids: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 versions from staged contact rows, optionally limited to ``contact_ids``.

    Surrogate keys are deterministic because they depend only on source values.
    """
    tracked = TRACKED_CONTACT_COLUMNS
    history = build_history(
        change_log, ["contact_id"], EDIT_ORDER, tracked, contact_ids
    )
    return history.select(
        surrogate_key("contact_id", *tracked, F.unix_micros("valid_from")).alias(
            "contact_scd_key"
        ),
        "contact_id",
        *tracked,
        *VALIDITY_COLUMNS,
        row_hash(*tracked).alias("row_hash"),
    )


def scd2_contact_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    schedule: Schedule = LOAD_SCHEDULE,
) -> DataFrame:
    """Incrementally update the contact history. Surrogate keys are stable across full refreshes.

    Each run reprocesses only contacts with new rows, but reads all of their raw rows, because a
    late-arriving update can turn a no-op update, which produced no version, into a real change.
    """
    table = (warehouse or Warehouse.scratch(spark)).table(CONTACT_HISTORY)
    for run in schedule.pending(table, crm_sources(spark, source_dir), "raw_contacts"):
        batch_keys = STG_CONTACTS.compute(run.batch).select("contact_id")
        changed_keys = (
            broadcast_if_small(batch_keys.distinct()) if table.exists else None
        )
        versions = build_contact_history(STG_CONTACTS.compute(run.seen), changed_keys)
        replace_versions(table, versions, ["contact_id"], run=run.mark)
    return table.read()


def scd2_deal_history(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the full SCD Type 2 deal history in one pass over the change log."""
    change_log = get_deal_change_log(crm_sources(spark, source_dir))
    history = build_history(change_log, ["deal_id"], EDIT_ORDER, TRACKED_DEAL_COLUMNS)
    versions = history.select(
        "deal_id",
        F.col("version_no").cast("int"),
        *TRACKED_DEAL_COLUMNS,
        *VALIDITY_COLUMNS,
    )
    return (warehouse or Warehouse.scratch(spark)).publish(DEAL_HISTORY, versions)


def scd2_version_counts(
    spark: SparkSession, source_dir: str, schedule: Schedule = SNAPSHOT_SCHEDULE
) -> DataFrame:
    """Compare version counts per contact between a periodic snapshot and the full history.

    The snapshot has one version per distinct maximum ``updated_at`` across its runs, so its
    versions can be counted without building it.
    """
    change_log = STG_CONTACTS.compute(crm_sources(spark, source_dir))
    run_filters = [
        F.col("loaded_at") < timestamp_literal(ts) if ts else F.lit(True)
        for ts in schedule.cutoffs
    ]
    latest_per_run = F.array(
        *[F.max(F.when(is_loaded, F.col("updated_at"))) for is_loaded in run_filters]
    )
    snapshot_counts = change_log.groupBy("contact_id").agg(
        F.size(F.array_distinct(F.array_compact(latest_per_run)))
        .cast("bigint")
        .alias("snapshot_versions")
    )
    changes = detect_changes(
        SkewAwareWindow.of_log(change_log, ["contact_id"], EDIT_ORDER),
        TRACKED_CONTACT_COLUMNS,
    )
    history_counts = count_versions_per_key(
        changes.rows, ["contact_id"], "history_versions"
    )
    return snapshot_counts.join(history_counts, "contact_id").withColumn(
        "difference", F.col("history_versions") - F.col("snapshot_versions")
    )


def deal_stage_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count deal stage transitions and compute the average days spent in the preceding stage."""
    window = SkewAwareWindow.of_log(
        get_deal_change_log(crm_sources(spark, source_dir)), ["deal_id"], EDIT_ORDER
    )
    transitions = (
        detect_changes(window.where(F.col("stage_id").isNotNull()), ["stage_id"])
        .with_columns(next_stay=lead_row("stage_id", "updated_at"))
        .rows.where(F.col("next_stay").isNotNull())
    )
    micros_in_stage = micros_between("updated_at", "next_stay.updated_at").cast(
        "decimal(28,0)"
    )
    total_days = F.sum(micros_in_stage).cast("double") / (SECONDS_PER_DAY * 1e6)
    total_exits = F.sum("move_count").over(Window.partitionBy("from_stage_id"))
    return (
        transitions.groupBy(
            F.col("stage_id").alias("from_stage_id"),
            F.col("next_stay.stage_id").alias("to_stage_id"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("deal_id").alias("deal_count"),
            (total_days / F.count("*")).alias("avg_days"),
        )
        .withColumn("share_of_exits", F.col("move_count") / total_exits)
    )
