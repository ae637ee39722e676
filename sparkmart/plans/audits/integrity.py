"""Integrity and completeness tests: duplicates, orphan keys, nulls, row counts and SCD2 history.

A job that lists failures passes if it returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.models.facts import (
    FCT_CS_TICKET,
    FCT_DEAL,
    FCT_PRESCRIPTION,
    get_reportable_deals,
)
from sparkmart.models.staging import (
    STG_CONTACTS,
    STG_DEALS,
    STG_OWNERS,
    STG_PRESCRIPTIONS,
    STG_PRODUCTS,
    STG_STAGES,
    STG_TICKETS,
    StagingView,
    with_stage_id,
)
from sparkmart.operators.frames import with_labels, union_all
from sparkmart.plans.history.snapshots import SNAP_DOCTORS, snap_doctors_roster
from sparkmart.quality.checks import (
    Severity,
    no_nulls_in_columns,
    not_null,
    not_null_where,
    one_current_row,
    within_bounds,
)
from sparkmart.quality.finders import (
    find_duplicates,
    find_gaps_and_overlaps,
    orphan_share,
    find_orphans_by_column,
)
from sparkmart.quality.suite import count_failures, failing_rows
from sparkmart.sinks.audited import store_failures
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.registry import Sources

# Maps each child view's foreign key columns to the parent views they reference.
FOREIGN_KEYS = {
    STG_CONTACTS: {"pipeline_stage_id": STG_STAGES},
    STG_DEALS: {"contact_id": STG_CONTACTS, "stage_id": STG_STAGES},
    STG_PRESCRIPTIONS: {
        "contact_id": STG_CONTACTS,
        "owner_id": STG_OWNERS,
        "product_id": STG_PRODUCTS,
    },
    STG_TICKETS: {
        "contact_id": STG_CONTACTS,
        "owner_id": STG_OWNERS,
        "stage_id": STG_STAGES,
    },
}
# Foreign keys for which a small share of orphan records is tolerated.
ORPHAN_TOLERANCE_COLUMNS = {
    STG_DEALS: "contact_id",
    STG_PRESCRIPTIONS: "owner_id",
    STG_TICKETS: "owner_id",
}
REQUIRED_PRESCRIPTION_COLUMNS = (
    "contact_id",
    "owner_id",
    "product_id",
    "quantity",
    "prescription_date",
    "medication_type",
    "created_at",
)


def dq_unique_email(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List duplicate email addresses among current contacts, ignoring case."""
    contacts = STG_CONTACTS.current(crm_sources(spark, source_dir))
    cleaned = contacts.withColumn("email_clean", F.lower("email"))
    duplicates = find_duplicates(
        cleaned, ["email_clean"], F.min("contact_id").alias("first_contact_id")
    )
    failures = duplicates.withColumnRenamed("row_count", "contact_count")
    return store_failures(
        warehouse or Warehouse.scratch(spark), "unique_email", failures
    )


def dq_unique_combination(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List duplicate prescriptions: the same contact, product and date under different ids."""
    failures = find_duplicates(
        STG_PRESCRIPTIONS.current(crm_sources(spark, source_dir)),
        ["contact_id", "product_id", "prescription_date"],
        F.min("prescription_id").alias("first_prescription_id"),
        F.max("prescription_id").alias("last_prescription_id"),
    )
    return store_failures(
        warehouse or Warehouse.scratch(spark), "double_entries", failures
    )


def dq_null_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls in eight prescription columns in one pass. A null dosage is only a warning."""
    warning_checks = [
        not_null("dosage_amount"),
        no_nulls_in_columns([*REQUIRED_PRESCRIPTION_COLUMNS, "dosage_amount"]),
    ]
    checks = [
        *map(not_null, REQUIRED_PRESCRIPTION_COLUMNS),
        *[check.with_severity(Severity.WARN) for check in warning_checks],
    ]
    counts = count_failures(
        STG_PRESCRIPTIONS.current(crm_sources(spark, source_dir)), checks
    )
    return counts.withColumnRenamed("failures", "null_rows").drop("test")


def dq_orphan_keys(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List foreign key values in current records that have no match in the parent table."""
    sources = crm_sources(spark, source_dir)
    orphans = []
    for child, foreign_keys in FOREIGN_KEYS.items():
        records = child.current(sources)
        records = with_stage_id(records) if "stage_id" in foreign_keys else records
        parents = {
            column: _ids(parent, sources) for column, parent in foreign_keys.items()
        }
        orphans.append(
            with_labels(
                find_orphans_by_column(records, parents), child_table=child.source
            )
        )
    return store_failures(
        warehouse or Warehouse.scratch(spark), "orphan_keys", union_all(orphans)
    )


def dq_orphan_tolerance(
    spark: SparkSession,
    source_dir: str,
    row_filter: str = "created_at >= TIMESTAMP '2024-01-01 00:00:00Z'",
    max_orphan_pct: float = 2.5,
) -> DataFrame:
    """Warn when too many records matching ``row_filter`` have a null or unmatched foreign key."""
    sources = crm_sources(spark, source_dir)
    orphan_rates = []
    for child, column in ORPHAN_TOLERANCE_COLUMNS.items():
        parent_keys = _ids(FOREIGN_KEYS[child][column], sources)
        records = child.current(sources).where(row_filter)
        rate = orphan_share(
            records, column, parent_keys, parent_keys.columns[0], max_orphan_pct
        )
        orphan_rates.append(
            with_labels(rate, child_table=child.source, column_name=column)
        )
    return union_all(orphan_rates)


def dq_row_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    floor: int = 500,
    expected_minimum: int = 1000,
) -> DataFrame:
    """Check three fact tables' row counts against a minimum, a range and the distinct source ids.

    An unpublished fact table is counted from the rows it would be built from. Key lookups are
    skipped because they do not affect the row count.
    """
    sources = crm_sources(spark, source_dir)
    facts = {
        FCT_DEAL: (STG_DEALS, get_reportable_deals(sources)),
        FCT_PRESCRIPTION: (STG_PRESCRIPTIONS, STG_PRESCRIPTIONS.current(sources)),
        FCT_CS_TICKET: (STG_TICKETS, STG_TICKETS.current(sources)),
    }
    row_counts = []
    for model, (view, fact_df) in facts.items():
        if warehouse and model.is_published(warehouse):
            fact_df = warehouse.table(model.spec).read()
        per_id = (
            view.compute(sources)
            .groupBy(*view.spec.key)
            .agg(F.count("*").alias("deliveries"))
        )
        fact_markers = fact_df.select(F.lit(True).alias("in_fact"))
        counts = per_id.unionByName(fact_markers, allowMissingColumns=True).agg(
            F.count("in_fact").alias("row_count"),
            F.count("deliveries").alias("source_ids"),
            F.coalesce(F.sum("deliveries"), F.lit(0)).alias("source_rows"),
        )
        row_counts.append(with_labels(counts, model=model.name))
    tests = F.array(
        _bounds("at_least_n_rows", F.lit(floor), F.lit(None)),
        _bounds("row_count_between", F.lit(expected_minimum), F.col("source_rows")),
        _bounds("equal_to_source", F.col("source_ids"), F.col("source_ids")),
    )
    return union_all(row_counts).select("model", F.inline(tests))


def dq_scd2_intervals(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List gaps and overlaps in the validity intervals of the doctor history.

    A point-in-time join drops facts in a gap and duplicates those in an overlap. Gaps occur when a
    doctor is missing from a roster. The history is built first if it does not exist.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table(SNAP_DOCTORS)
    history = (
        table.read()
        if table.exists
        else snap_doctors_roster(spark, source_dir, warehouse)
    )
    return store_failures(
        warehouse, "doctor_intervals", find_gaps_and_overlaps(history, ["doctor_id"])
    )


def audit_current_rows(
    history: DataFrame, warehouse: Warehouse | None = None
) -> DataFrame:
    """List contacts with multiple current versions, or with a null email in a current version."""
    unique_check = one_current_row("contact_id")
    email_check = not_null_where("email", "is_current").named("current_email_not_null")
    duplicates = with_labels(unique_check.find(history, {}), test=unique_check.test)
    null_emails = (
        failing_rows(history, [email_check]).groupBy("test", "contact_id").count()
    )
    failures = duplicates.union(null_emails).toDF("test", "contact_id", "failing_rows")
    warehouse = warehouse or Warehouse.scratch(history.sparkSession)
    return store_failures(warehouse, "current_rows", failures)


def _ids(view: StagingView, sources: Sources) -> DataFrame:
    return view.compute(sources).select(*view.spec.key)


def _bounds(test: str, minimum: Column, maximum: Column) -> Column:
    row_count = F.col("row_count")
    status = F.when(within_bounds(row_count, minimum, maximum), "pass").otherwise(
        "error"
    )
    return F.struct(
        F.lit(test).alias("test"),
        row_count,
        minimum.cast("bigint").alias("min_rows"),
        maximum.cast("bigint").alias("max_rows"),
        status.alias("status"),
    )
