"""Data quality tests for stored history tables and for legacy tables awaiting migration."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.models.staging import STG_CONTACTS, STG_DEALS
from sparkmart.operators.frames import with_labels, union_all
from sparkmart.plans.history import snapshots, versions
from sparkmart.plans.schedule import OCTOBER
from sparkmart.plans.streams.live import stream_contact_scd2
from sparkmart.quality import checks
from sparkmart.quality.suite import Suite, run_suites, summarize
from sparkmart.session import run_in_parallel
from sparkmart.sinks.audited import store_failures, store_results
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources
from sparkmart.streaming.tables import LIVE_CONTACT_HISTORY

LEGACY_DEALS = "legacy_deals"
LEGACY_HISTORY = "legacy_contact_history"
# Maps each history job to the table it maintains.
HISTORY_TABLES = {
    snapshots.snap_patients: snapshots.SNAP_PATIENTS,
    snapshots.snap_deals_check: snapshots.SNAP_DEALS,
    snapshots.snap_doctors_roster: snapshots.SNAP_DOCTORS,
    versions.scd2_contact_merge: versions.CONTACT_HISTORY,
    versions.scd2_deal_history: versions.DEAL_HISTORY,
    stream_contact_scd2: LIVE_CONTACT_HISTORY,
}


def history_test_suite(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the declared tests on every history table, including the legacy one, and store failures.

    Missing history tables are built first. Each is reported under the name of its job.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    pending_jobs = [
        job for job, spec in HISTORY_TABLES.items() if not warehouse.table(spec).exists
    ]
    run_in_parallel(
        spark, *[partial(job, spark, source_dir, warehouse) for job in pending_jobs]
    )
    suites = [
        Suite(job.__name__, warehouse.table(spec).read(), spec.checks)
        for job, spec in HISTORY_TABLES.items()
    ]
    legacy_df = crm_sources(spark, source_dir).read(LEGACY_HISTORY)
    suites.append(
        Suite(LEGACY_HISTORY, legacy_df, checks.history_checks("contact_id", "email"))
    )

    failures = store_failures(warehouse, "history", run_suites(suites))
    report = summarize(suites, failures).join(union_all(map(_sizes, suites)), "model")
    columns = ["model", "test", "versions", "current_versions", "failures", "status"]
    return store_results(warehouse, "history", report.select(*columns))


def legacy_test_suite(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    reported_at: datetime = OCTOBER,
    max_orphan_pct: float = 2.5,
) -> DataFrame:
    """Validate the legacy warehouse's deals and contact history before migration.

    Reports were issued as of ``reported_at``, so the history must be unambiguous at that time.
    """
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    references = {
        "deals": STG_DEALS.current(sources),
        "contacts": STG_CONTACTS.compute(sources),
    }
    deal_checks = [
        checks.has_type("amount", "double"),
        checks.equal_row_count("deals"),
        checks.mostly_resolved("contact_id", "contacts", max_orphan_pct),
        checks.group_rule(
            "no_negative_total",
            ["contact_id"],
            {"net": "sum(amount)"},
            "round(net, 2) >= 0",
        ),
    ]
    history_checks = [
        checks.sound_intervals("contact_id"),
        checks.one_version_at(reported_at, "contact_id"),
    ]
    suites = [
        Suite(LEGACY_DEALS, sources.read(LEGACY_DEALS), deal_checks, references),
        Suite(LEGACY_HISTORY, sources.read(LEGACY_HISTORY), history_checks),
    ]
    failures = store_failures(warehouse, "legacy", run_suites(suites))
    return store_results(warehouse, "legacy", summarize(suites, failures))


def _sizes(suite: Suite) -> DataFrame:
    predicate = (
        "is_current" if "is_current" in suite.rows.columns else "valid_to IS NULL"
    )
    counts = F.count("*").alias("versions"), F.count_if(F.expr(predicate)).alias(
        "current_versions"
    )
    return with_labels(suite.rows.agg(*counts), model=suite.model)
