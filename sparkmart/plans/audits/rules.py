"""Value and business rule tests on the latest version of each record.

Each job returns its failures and overwrites those stored by the previous run. An empty result
means that it passed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.money import sum_money
from sparkmart.functions.utc import utc_date, utc_midnight
from sparkmart.models.dimensions import DIM_DOCTOR, DIM_PATIENT
from sparkmart.models.facts import (
    MEDICATION_TYPES,
    TICKET_PRIORITIES,
    get_prescription_revenue,
    with_ticket_outcome,
)
from sparkmart.models.staging import (
    STG_CONTACTS,
    STG_DEALS,
    STG_PRESCRIPTIONS,
    STG_STAGES,
    STG_TICKETS,
)
from sparkmart.operators.frames import with_labels, union_all
from sparkmart.plans.schedule import NEW_YEAR
from sparkmart.quality import checks
from sparkmart.quality.checks import Severity
from sparkmart.quality.finders import find_violating_groups
from sparkmart.quality.suite import failing_rows, find_failing_values
from sparkmart.sinks.audited import store_failures
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources

EMAIL_PATTERN = r"[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
COUNTRY_PATTERN = "[A-Z0-9]{2}"
MAX_SLA_DAYS = 730

# The list of medication types is fixed, while the support team may add new priorities.
ACCEPTED_VALUE_RULES = (
    (STG_PRESCRIPTIONS, "medication_type", MEDICATION_TYPES, Severity.ERROR),
    (STG_TICKETS, "priority", TICKET_PRIORITIES, Severity.WARN),
)
TEXT_PATTERNS = (
    (
        DIM_PATIENT,
        "contact_id",
        {"email": EMAIL_PATTERN, "country_code": COUNTRY_PATTERN},
    ),
    (DIM_DOCTOR, "doctor_id", {"email": EMAIL_PATTERN}),
)
EVENT_TIME_COLUMNS = {
    STG_CONTACTS: ["created_at"],
    STG_DEALS: ["created_at"],
    STG_PRESCRIPTIONS: ["created_at", "prescription_date"],
    STG_TICKETS: ["created_at", "resolved_at"],
}


def dq_accepted_values(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List unknown medication types and ticket priorities, with a row count for each."""
    sources = crm_sources(spark, source_dir)
    failures = []
    for view, column, accepted, severity in ACCEPTED_VALUE_RULES:
        test = checks.accepted_values(column, accepted)
        failures.append(
            find_failing_values(view.current(sources), [test], *view.spec.key)
            .groupBy("column_name", "value")
            .agg(
                F.count("*").alias("row_count"), F.lit(severity.value).alias("severity")
            )
        )
    return _store_test_failures("accepted_values", union_all(failures), warehouse)


def dq_text_patterns(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List malformed email addresses and country codes of patients and doctors."""
    sources = crm_sources(spark, source_dir)
    failures = []
    for model, id_column, patterns in TEXT_PATTERNS:
        tests = [
            checks.matches_pattern(column, pattern)
            for column, pattern in patterns.items()
        ]
        invalid_values = find_failing_values(model.compute(sources), tests, id_column)
        failures.append(with_labels(invalid_values, model=model.name))
    return _store_test_failures("text_patterns", union_all(failures), warehouse)


def dq_no_future_timestamps(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    checked_at: datetime = NEW_YEAR,
) -> DataFrame:
    """List event times after ``checked_at``, which indicate an upstream date parsing bug."""
    sources = crm_sources(spark, source_dir)
    failures = []
    for view, columns in EVENT_TIME_COLUMNS.items():
        records = view.current(sources)
        date_casts = {
            name: utc_midnight(name)
            for name, dtype in records.dtypes
            if dtype == "date"
        }
        tests = [checks.not_in_future(column, checked_at) for column in columns]
        invalid_values = find_failing_values(
            records.withColumns(date_casts), tests, *view.spec.key
        )
        failures.append(with_labels(invalid_values, source_table=view.source))
    return _store_test_failures("future_timestamps", union_all(failures), warehouse)


def dq_ticket_rules(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List tickets with an out-of-range resolution time, or closed without a ``resolved_at``."""
    sources = crm_sources(spark, source_dir)
    tickets = with_ticket_outcome(
        STG_TICKETS.current(sources), STG_STAGES.compute(sources)
    )
    rules = [
        checks.expression_is_true("resolved_after_created", "resolved_at > created_at"),
        checks.values_between("sla_days", 0, MAX_SLA_DAYS).named("sla_days_in_range"),
        checks.not_null_where("resolved_at", "is_closed").named(
            "closed_has_resolved_at"
        ),
    ]
    failures = failing_rows(tickets, rules).select(
        F.col("test").alias("rule"),
        "ticket_id",
        "created_at",
        "resolved_at",
        "sla_days",
    )
    return _store_test_failures("ticket_rules", failures, warehouse)


def dq_prescription_rules(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List prescriptions with a zero dosage, a total below the unit price, or mismatched dates."""
    prescriptions = get_prescription_revenue(crm_sources(spark, source_dir))
    rules = [
        checks.expression_is_true("no_zero_dosage", "dosage_amount <> 0"),
        checks.expression_is_true("price_within_total", "price <= quantity * price"),
        checks.pair_equal("prescription_date", "created_date").named("dates_equal"),
    ]
    with_created_date = prescriptions.withColumn("created_date", utc_date("created_at"))
    columns = ["prescription_id", "quantity", "dosage_amount", "prescription_date"]
    failures = failing_rows(with_created_date, rules).select(
        F.col("test").alias("rule"), *columns
    )
    return _store_test_failures("prescription_rules", failures, warehouse)


def dq_no_negative_revenue(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List patient and product pairs with negative net revenue, where returns exceed sales."""
    sales = get_prescription_revenue(crm_sources(spark, source_dir)).where(
        "revenue IS NOT NULL"
    )
    group_by = ["contact_id", "product_id"]
    net_revenue = sum_money("revenue").alias("net_revenue")
    violations = find_violating_groups(
        sales, group_by, [net_revenue], F.col("net_revenue") >= 0
    )
    failures = violations.select(*group_by, "net_revenue", "row_count")
    return _store_test_failures("negative_revenue", failures, warehouse)


def _store_test_failures(
    name: str, failures: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    return store_failures(
        warehouse or Warehouse.scratch(failures.sparkSession), name, failures
    )
