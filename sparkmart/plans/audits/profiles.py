"""Column profiling to surface issues that tests miss, such as a default date in many rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.money import safe_divide
from sparkmart.functions.utc import utc_month
from sparkmart.models.facts import MEDICATION_TYPES, TICKET_PRIORITIES
from sparkmart.models.staging import (
    STG_CONTACTS,
    STG_DEALS,
    STG_PRESCRIPTIONS,
    STG_TICKETS,
)
from sparkmart.operators.frames import with_labels, union_all
from sparkmart.plans.audits.rules import EMAIL_PATTERN
from sparkmart.plans.schedule import NEW_YEAR
from sparkmart.quality.checks import accepted_values, matches_pattern, not_null
from sparkmart.quality.profile import (
    estimate_distinct_counts,
    find_dominant_values,
    build_scorecard,
)
from sparkmart.quality.suite import count_failures
from sparkmart.sources.crm import crm_sources

IDENTIFYING_COLUMNS = {
    "raw_contacts": ["id", "email"],
    "raw_deals": ["deal_id", "contact_id"],
    "raw_prescriptions": ["prescription_id", "contact_id"],
}
DEFAULT_PRONE_COLUMNS = {
    "raw_contacts": ["email", "created_at"],
    "raw_deals": ["contact_id", "created_at"],
    "raw_prescriptions": ["owner_id", "product_id"],
}
MONITORED_TESTS = {
    STG_CONTACTS: [not_null("email"), matches_pattern("email", EMAIL_PATTERN)],
    STG_DEALS: [not_null("amount")],
    STG_PRESCRIPTIONS: [
        not_null("dosage_amount"),
        accepted_values("medication_type", MEDICATION_TYPES),
    ],
    STG_TICKETS: [accepted_values("priority", TICKET_PRIORITIES)],
}


def quality_scorecard(
    spark: SparkSession, source_dir: str, checked_at: datetime = NEW_YEAR
) -> DataFrame:
    """Score each patient attribute for completeness, uniqueness, dominance and timeliness."""
    patients = STG_CONTACTS.current(crm_sources(spark, source_dir)).drop(
        "contact_id", "loaded_at"
    )
    return build_scorecard(patients, patients.columns, checked_at)


def quality_distinct_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct id and email counts in the raw tables, per load month and overall."""
    sources = crm_sources(spark, source_dir)
    estimates = []
    for name, columns in IDENTIFYING_COLUMNS.items():
        df = sources.read(name).withColumn("load_month", utc_month("_loaded_at"))
        estimate = estimate_distinct_counts(df, columns, "load_month")
        estimates.append(with_labels(estimate, source_table=name))
    return union_all(estimates)


def quality_dominant_values(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Find frequent values, such as placeholders, default dates and catch-all accounts.

    ``share`` is the frequency threshold, as a fraction of the column.
    """
    sources = crm_sources(spark, source_dir)
    return union_all(
        with_labels(
            find_dominant_values(sources.read(name), columns, share), source_table=name
        )
        for name, columns in DEFAULT_PRONE_COLUMNS.items()
    )


def quality_failure_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the failure rate of each monitored test by load month.

    A test that always has a few failures says little, but a spike shows when a source broke.
    """
    sources = crm_sources(spark, source_dir)
    trends = []
    for view, tests in MONITORED_TESTS.items():
        df = view.compute(sources).withColumn("load_month", utc_month("loaded_at"))
        trends.append(
            with_labels(count_failures(df, tests, by=["load_month"]), model=view.name)
        )
    failure_rate = safe_divide(F.col("failures"), F.col("total_rows"))
    return union_all(trends).drop("status").withColumn("failure_rate", failure_rate)
