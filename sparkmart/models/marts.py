"""Gold marts.

Facts are pre-aggregated before joining to dimensions. This reduces each skewed key to one row,
prevents join fan-out, and turns exact distinct counts into plain counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.money import safe_divide, sum_amount
from sparkmart.functions.utc import utc_month
from sparkmart.models.dimensions import DIM_PATIENT, DIM_STAGE
from sparkmart.models.facts import (
    FCT_DEAL,
    FCT_PRESCRIPTION,
    ON_TIME_MAX_DAYS,
    with_ticket_outcome,
)
from sparkmart.models.glossary import NAME_AND_EMAIL_COLUMNS
from sparkmart.models.lookups import COUNTRY_CODES
from sparkmart.models.model import Layer, Model, define_table
from sparkmart.models.staging import STG_PRESCRIPTIONS, STG_TICKETS
from sparkmart.quality.checks import Severity, not_null, primary_key, unique

FUNNEL_STEP_COLUMNS = ("stage_name", "sort_order", "probability", "is_closed")


def aggregate_deals(deals: DataFrame, by: str) -> DataFrame:
    """Compute ``deal_count`` and ``total_amount``, grouped by the given column."""
    agg_exprs = [
        F.count("*").alias("deal_count"),
        sum_amount("amount").alias("total_amount"),
    ]
    return deals.groupBy(by).agg(*agg_exprs)


def mrt_deals_funnel(
    stages: DataFrame, deals: DataFrame, on: str = "pipeline_stage_key"
) -> DataFrame:
    """Aggregate deals by funnel step, combining stages with identical ``FUNNEL_STEP_COLUMNS``."""
    return (
        stages.join(aggregate_deals(deals, on), on, "left")
        .groupBy(*FUNNEL_STEP_COLUMNS)
        .agg(
            F.sum("deal_count").alias("deal_count"),
            sum_amount("total_amount").alias("total_amount"),
        )
        .withColumn(
            "avg_amount", safe_divide(F.col("total_amount"), F.col("deal_count"))
        )
        .fillna(0, ["deal_count", "total_amount", "avg_amount"])
    )


MRT_DEALS_FUNNEL = Model(
    define_table(
        "mrt_deals_funnel",
        "One row per funnel step, also without deals.",
        FUNNEL_STEP_COLUMNS,
        # Funnels may reuse a stage name, so duplicates warn instead of failing the build.
        checks=[
            not_null("stage_name"),
            unique("stage_name").with_severity(Severity.WARN),
        ],
    ),
    Layer.GOLD,
    [DIM_STAGE, FCT_DEAL],
    mrt_deals_funnel,
)


def mrt_patient_prescriptions(
    patients: DataFrame, prescriptions: DataFrame, on: str = "patient_key"
) -> DataFrame:
    """Compute the prescription count and net quantity for every patient."""
    measures = ["prescription_count", "total_quantity"]
    totals = (
        prescriptions.groupBy(on)
        .agg(F.count("*"), F.sum("quantity"))
        .toDF(on, *measures)
    )
    return (
        patients.join(totals, on, "left")
        .select(
            "patient_key",
            "contact_id",
            *NAME_AND_EMAIL_COLUMNS,
            "country_code",
            *measures,
        )
        .fillna(0, measures)
    )


MRT_PATIENT_PRESCRIPTIONS = Model(
    define_table(
        "mrt_patient_prescriptions",
        "One row per patient, also without prescriptions.",
        ["patient_key"],
        alias="mrt_patient_prescription",
        checks=primary_key("patient_key"),
    ),
    Layer.GOLD,
    [DIM_PATIENT, FCT_PRESCRIPTION],
    mrt_patient_prescriptions,
)


def mrt_country_summary(
    countries: DataFrame, patients: DataFrame, deals: DataFrame, on: str = "patient_key"
) -> DataFrame:
    """Compute contact and deal totals for every country in the lookup table."""
    totals = (
        patients.join(aggregate_deals(deals, on), on, "left")
        .groupBy("country_code")
        .agg(
            F.count("*").alias("contact_count"),
            F.sum("deal_count").alias("deal_count"),
            sum_amount("total_amount").alias("total_deal_amount"),
        )
    )
    return countries.join(totals, "country_code", "left").fillna(0)


MRT_COUNTRY_SUMMARY = Model(
    define_table(
        "mrt_country_summary",
        "One row per country of the lookup, also without contacts.",
        ["country_code"],
        checks=primary_key("country_code"),
    ),
    Layer.GOLD,
    [COUNTRY_CODES, DIM_PATIENT, FCT_DEAL],
    mrt_country_summary,
)


def mrt_cs_tickets(tickets: DataFrame, stages: DataFrame) -> DataFrame:
    """Compute ticket volume and SLA compliance by creation month and owner."""
    return (
        with_ticket_outcome(STG_TICKETS.latest(tickets), stages)
        .groupBy(utc_month("created_at").alias("month"), "owner_id")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_if(~F.col("is_closed")).alias("open_count"),
            F.count("sla_days").alias("resolved_count"),
            F.count_if(F.col("sla_days") <= ON_TIME_MAX_DAYS).alias("in_time_count"),
        )
        .withColumn(
            "in_time_rate", safe_divide(F.col("in_time_count"), F.col("resolved_count"))
        )
    )


MRT_CS_TICKETS = Model(
    define_table(
        "mrt_cs_tickets",
        "One row per month and owner with tickets. Either may be null.",
        ["month", "owner_id"],
        checks=[unique("month", "owner_id"), not_null("ticket_count")],
    ),
    Layer.GOLD,
    [STG_TICKETS, DIM_STAGE],
    mrt_cs_tickets,
)


def mrt_monthly_prescription_volume(
    prescriptions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Aggregate prescriptions by issue month, with an exact distinct count of known patients."""
    contact_totals = (
        STG_PRESCRIPTIONS.latest(prescriptions)
        .where(F.col("prescription_date").isNotNull())
        .groupBy(F.trunc("prescription_date", "month").alias("month"), "contact_id")
        .agg(
            F.count("*").alias("prescriptions"),
            F.sum("quantity").alias("quantity"),
            F.count("dosage_amount").alias("doses"),
        )
    )
    known_patients = patients.select("contact_id", F.lit(True).alias("is_known"))
    return (
        contact_totals.join(known_patients, "contact_id", "left")
        .groupBy("month")
        .agg(
            F.sum("prescriptions").alias("prescription_count"),
            F.count("is_known").alias("patient_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
            F.sum("doses").alias("confirmed_dose_count"),
        )
    )


MRT_MONTHLY_PRESCRIPTION_VOLUME = Model(
    define_table(
        "mrt_monthly_prescription_volume",
        "One row per month in which prescriptions were issued.",
        ["month"],
        checks=primary_key("month"),
    ),
    Layer.GOLD,
    [STG_PRESCRIPTIONS, DIM_PATIENT],
    mrt_monthly_prescription_volume,
)
