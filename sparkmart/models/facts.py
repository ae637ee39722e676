"""Silver facts: the latest state of each event, referencing dimensions by surrogate key.

The patient and doctor dimensions grow with the data and have skewed join keys (the walk-in
account, the busiest doctor), so they are joined with ``resolve_keys``. The stage and product
dimensions are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.keys import surrogate_key
from sparkmart.functions.money import to_money
from sparkmart.functions.utc import utc_date
from sparkmart.models.dimensions import DIM_DOCTOR, DIM_PATIENT, DIM_STAGE
from sparkmart.models.model import Layer, Model, define_table
from sparkmart.models.staging import (
    STG_DEALS,
    STG_PRESCRIPTIONS,
    STG_PRODUCTS,
    STG_TICKETS,
    with_stage_id,
)
from sparkmart.operators.joins import KeyLookup, resolve_keys
from sparkmart.quality.checks import (
    Severity,
    accepted_values,
    foreign_key,
    not_null,
    primary_key,
    relationships,
)
from sparkmart.sources.registry import Sources

MIN_DEAL_AMOUNT = 0
MEDICATION_TYPES = ("tablet", "liquid", "injection", "topical")
TICKET_PRIORITIES = ("low", "normal", "high", "urgent")
UNKNOWN_MEMBER_KEY = "-1"
# Maximum calendar days to resolution for each SLA bucket.
SAME_DAY_MAX_DAYS = 1
ON_TIME_MAX_DAYS = 3
SLA_BUCKETS = ("same_day", "on_time", "breached")

DEAL_COLUMNS = (
    "deal_key",
    "deal_id",
    "deal_name",
    "patient_key",
    "pipeline_stage_key",
    "amount",
    "close_date",
    "created_at",
    "updated_at",
)


def is_reportable_deal(min_deal_amount: float = MIN_DEAL_AMOUNT) -> Column:
    """Return a predicate for deals with a valid amount of at least ``min_deal_amount``."""
    return F.col("amount") >= min_deal_amount


def get_reportable_deals(
    sources: Sources, min_deal_amount: float = MIN_DEAL_AMOUNT
) -> DataFrame:
    """Return deals whose latest version is reportable, regardless of earlier versions."""
    return STG_DEALS.current(sources).where(is_reportable_deal(min_deal_amount))


def count_unresolved_keys(**ids: str) -> Column:
    """Count the surrogate keys in each row that are null despite a non-null business ID.

    The count decreases as late-arriving dimension rows are loaded.
    """
    flags = [
        F.isnull(key) & F.isnotnull(business_id) for key, business_id in ids.items()
    ]
    return sum(is_unresolved.cast("int") for is_unresolved in flags)


def with_deal_keys(
    deals: DataFrame, patients: DataFrame, stages: DataFrame
) -> DataFrame:
    """Add deal, patient and stage surrogate keys. Unmatched patients and stages get null keys."""
    stage_keys = stages.select("pipeline_stage_id", "pipeline_stage_key")
    return (
        resolve_keys(
            deals, ["deal_id"], [KeyLookup(patients, "contact_id", "patient_key")]
        )
        .join(stage_keys, "pipeline_stage_id", "left")
        .withColumn("deal_key", surrogate_key("deal_id"))
    )


def fct_deal(
    deals: DataFrame,
    patients: DataFrame,
    stages: DataFrame,
    min_deal_amount: float = MIN_DEAL_AMOUNT,
) -> DataFrame:
    """Build the deal fact table from reportable deals and their surrogate keys."""
    reportable_deals = STG_DEALS.latest(deals).where(
        is_reportable_deal(min_deal_amount)
    )
    return with_deal_keys(reportable_deals, patients, stages).select(*DEAL_COLUMNS)


FCT_DEAL = Model(
    define_table(
        "fct_deal",
        "One row per deal whose latest amount is at least min_deal_amount.",
        ["deal_id"],
        foreign_keys={"patient_key": "dim_patient", "pipeline_stage_key": "dim_stage"},
        checks=[
            *primary_key("deal_id"),
            *foreign_key("patient_key", "dim_patient"),
            *foreign_key("pipeline_stage_key", "dim_stage"),
        ],
    ),
    Layer.SILVER,
    [STG_DEALS, DIM_PATIENT, DIM_STAGE],
    fct_deal,
    parameters=["min_deal_amount"],
)


def with_prescription_keys(
    prescriptions: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    unknown_key: str | None = None,
) -> DataFrame:
    """Add prescription, patient and doctor surrogate keys. Expects deduplicated prescriptions."""
    lookups = [
        KeyLookup(patients, "contact_id", "patient_key"),
        KeyLookup(doctors, "owner_id", "doctor_key", dimension_id="doctor_id"),
    ]
    resolved_df = resolve_keys(prescriptions, ["prescription_id"], lookups, unknown_key)
    return resolved_df.withColumn("prescription_key", surrogate_key("prescription_id"))


def fct_prescription(
    prescriptions: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Build the fact table from the latest version of each prescription, including returns."""
    latest_prescriptions = STG_PRESCRIPTIONS.latest(prescriptions)
    return with_prescription_keys(latest_prescriptions, patients, doctors).select(
        "prescription_key",
        "prescription_id",
        "patient_key",
        "doctor_key",
        "prescription_date",
        "medication_type",
        "dosage_amount",
        "notes",
        "quantity",
        "created_at",
    )


FCT_PRESCRIPTION = Model(
    define_table(
        "fct_prescription",
        "One row per prescription, as last corrected.",
        ["prescription_key"],
        foreign_keys={"patient_key": "dim_patient", "doctor_key": "dim_doctor"},
        checks=[
            *primary_key("prescription_key"),
            *foreign_key("patient_key", "dim_patient"),
            *foreign_key("doctor_key", "dim_doctor"),
            not_null("prescription_date"),
            accepted_values("medication_type", MEDICATION_TYPES),
            not_null("dosage_amount").with_severity(Severity.WARN),
        ],
    ),
    Layer.SILVER,
    [STG_PRESCRIPTIONS, DIM_PATIENT, DIM_DOCTOR],
    fct_prescription,
)


def with_revenue(prescriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product key and latest price from staged products, and compute exact ``revenue``."""
    prices = STG_PRODUCTS.latest(products).select(
        "product_id",
        surrogate_key("product_id").alias("product_key"),
        "price",
        to_money(F.col("price")).alias("unit_price"),
    )
    revenue = to_money(F.col("quantity") * F.col("unit_price"))
    return prescriptions.join(prices, "product_id", "left").withColumn(
        "revenue", revenue
    )


def get_prescription_revenue(sources: Sources) -> DataFrame:
    """Return the latest version of each prescription with its price and revenue."""
    return with_revenue(
        STG_PRESCRIPTIONS.current(sources), STG_PRODUCTS.compute(sources)
    )


def fct_revenue(
    prescriptions: DataFrame,
    products: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
) -> DataFrame:
    """Compute revenue per prescription.

    Unmatched keys use the unknown member instead of null, so inner joins in reports do not
    drop revenue.
    """
    latest_prescriptions = STG_PRESCRIPTIONS.latest(prescriptions)
    keyed_df = with_prescription_keys(
        latest_prescriptions, patients, doctors, UNKNOWN_MEMBER_KEY
    )
    revenue_df = with_revenue(keyed_df, products).fillna(
        UNKNOWN_MEMBER_KEY, ["product_key"]
    )
    return revenue_df.select(
        "prescription_id",
        "patient_key",
        "doctor_key",
        "product_key",
        "prescription_date",
        "quantity",
        "unit_price",
        "revenue",
    )


_REVENUE_FOREIGN_KEYS = {
    "patient_key": "dim_patient",
    "doctor_key": "dim_doctor",
    "product_key": "dim_product",
}

FCT_REVENUE = Model(
    define_table(
        "fct_revenue",
        f"One row per prescription with its revenue. Unmatched keys are {UNKNOWN_MEMBER_KEY}.",
        ["prescription_id"],
        cluster_by=["prescription_date", "prescription_id"],
        foreign_keys=_REVENUE_FOREIGN_KEYS,
        checks=[
            *primary_key("prescription_id"),
            *[
                relationships(key, dim, exempt=[UNKNOWN_MEMBER_KEY])
                for key, dim in _REVENUE_FOREIGN_KEYS.items()
            ],
        ],
    ),
    Layer.SILVER,
    [STG_PRESCRIPTIONS, STG_PRODUCTS, DIM_PATIENT, DIM_DOCTOR],
    fct_revenue,
)


def with_ticket_outcome(tickets: DataFrame, stages: DataFrame) -> DataFrame:
    """Add ``is_closed`` from each ticket's stage and compute ``sla_days``."""
    stage_flags = with_stage_id(stages).select("stage_id", "is_closed")
    sla_days = F.datediff(utc_date("resolved_at"), utc_date("created_at"))
    return tickets.join(stage_flags, "stage_id", "left").withColumn(
        "sla_days", sla_days
    )


def fct_cs_ticket(
    tickets: DataFrame, doctors: DataFrame, stages: DataFrame
) -> DataFrame:
    """Build the ticket fact table with SLA buckets. Unresolved tickets count as breached."""
    same_day, on_time, breached = SLA_BUCKETS
    days = F.col("sla_days")
    bucket = F.when(days <= SAME_DAY_MAX_DAYS, same_day).when(
        days <= ON_TIME_MAX_DAYS, on_time
    )
    owner_lookup = KeyLookup(
        doctors, "owner_id", "doctor_key", dimension_id="doctor_id"
    )
    keyed_df = resolve_keys(STG_TICKETS.latest(tickets), ["ticket_id"], [owner_lookup])
    return with_ticket_outcome(keyed_df, stages).select(
        "ticket_id",
        F.col("doctor_key").alias("owner_key"),
        "priority",
        "is_closed",
        "created_at",
        "resolved_at",
        "sla_days",
        bucket.otherwise(breached).alias("sla_bucket"),
    )


FCT_CS_TICKET = Model(
    define_table(
        "fct_cs_ticket",
        "One row per support ticket, in its latest state.",
        ["ticket_id"],
        checks=[*primary_key("ticket_id"), accepted_values("sla_bucket", SLA_BUCKETS)],
    ),
    Layer.SILVER,
    [STG_TICKETS, DIM_DOCTOR, DIM_STAGE],
    fct_cs_ticket,
)


def bridge_patient_doctor(
    prescriptions: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Build a bridge table of known patient-doctor pairs with at least one prescription."""
    pairs = (
        with_prescription_keys(
            STG_PRESCRIPTIONS.latest(prescriptions), patients, doctors
        )
        .where(F.col("patient_key").isNotNull() & F.col("doctor_key").isNotNull())
        .groupBy(
            "contact_id",
            F.col("owner_id").alias("doctor_id"),
            "patient_key",
            "doctor_key",
        )
        .agg(
            F.count("*").alias("prescription_count"),
            F.min("prescription_date").alias("first_date"),
            F.max("prescription_date").alias("last_date"),
        )
    )
    return pairs.select(
        surrogate_key("contact_id", "doctor_id").alias("bridge_key"), "*"
    )


BRIDGE_PATIENT_DOCTOR = Model(
    define_table(
        "bridge_patient_doctor",
        "One row per patient and doctor who has prescribed for them.",
        ["bridge_key"],
        foreign_keys={"patient_key": "dim_patient", "doctor_key": "dim_doctor"},
        checks=[
            *primary_key("bridge_key"),
            *foreign_key("patient_key", "dim_patient"),
            *foreign_key("doctor_key", "dim_doctor"),
        ],
    ),
    Layer.SILVER,
    [STG_PRESCRIPTIONS, DIM_PATIENT, DIM_DOCTOR],
    bridge_patient_doctor,
)
