"""Tests with failure count thresholds that determine whether to pass, warn or fail the build."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.models.staging import STG_CONTACTS, STG_OWNERS, STG_STAGES, STG_TICKETS
from sparkmart.operators.frames import cached, literal_frame
from sparkmart.quality.checks import accepted_values, not_null, relationships
from sparkmart.quality.suite import Suite, summarize
from sparkmart.sinks.audited import require_no_errors, store_failures, store_results
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources

TICKET_CHECKS = (
    not_null("subject"),
    not_null("created_at"),
    relationships("contact_id", STG_CONTACTS.name).row_by_row(),
    relationships("owner_id", STG_OWNERS.name).row_by_row(),
    relationships("stage_id", STG_STAGES.name, "pipeline_stage_id").row_by_row(),
    accepted_values("priority", ["low", "normal", "high", "urgent"]),
)
# An unknown stage breaks every ticket report. Free-text columns should never fail a build.
TICKET_OVERRIDES = {
    "stage_id": {"warn_above": 0, "error_above": 0},
    "subject": {"error_above": None},
    "priority": {"error_above": None},
}


def ticket_test_suite(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    warn_above: int = 10,
    error_above: int | None = 100,
    overrides: Mapping[str, Mapping[str, int | None]] = TICKET_OVERRIDES,
    stop_on_error: bool = False,
) -> DataFrame:
    """Test the current tickets against failure count thresholds and store all failing rows.

    ``overrides`` sets either threshold per column. With ``stop_on_error``, the job acts as a
    quality gate: it stores its report and then raises if any test has an error status.
    """
    if unknown_columns := set(overrides) - {check.column for check in TICKET_CHECKS}:
        raise ValueError(f"no ticket test is on {', '.join(sorted(unknown_columns))}")
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    thresholds = {"warn_above": warn_above, "error_above": error_above}
    checks = [
        c.tolerating(**{**thresholds, **overrides.get(c.column, {})})
        for c in TICKET_CHECKS
    ]
    parents = {
        view.name: view.compute(sources)
        for view in (STG_CONTACTS, STG_OWNERS, STG_STAGES)
    }
    with cached(STG_TICKETS.current(sources)) as tickets:
        suite = Suite("tickets", tickets, checks, parents)
        failures = store_failures(warehouse, suite.model, suite.failures())

    threshold_rows = [
        (check.column, check.warn_above, check.error_above) for check in checks
    ]
    schema = "column_name string, warn_above bigint, error_above bigint"
    build_allowed = F.bool_and(F.col("status") != "error").over(
        Window.partitionBy("model")
    )
    report = (
        summarize([suite], failures)
        .join(literal_frame(spark, threshold_rows, schema), "column_name")
        .withColumn("build_allowed", build_allowed)
        .select(
            "column_name", "test", "failures", *thresholds, "status", "build_allowed"
        )
    )
    results = store_results(warehouse, suite.model, report)
    if stop_on_error:
        require_no_errors(results)
    return results
