"""Silver dimensions: the current state of each entity, identified by a hashed surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.keys import surrogate_key
from sparkmart.functions.utc import utc_date
from sparkmart.models.glossary import NAME_AND_EMAIL_COLUMNS
from sparkmart.models.lookups import PRODUCT_CATEGORIES
from sparkmart.models.model import Layer, Model, define_table
from sparkmart.models.staging import (
    EDIT_ORDER,
    STG_CONTACTS,
    STG_DEALS,
    STG_FUNNELS,
    STG_OWNERS,
    STG_PRODUCTS,
    STG_STAGES,
)
from sparkmart.operators.history import build_history
from sparkmart.operators.periods import date_series
from sparkmart.quality.checks import not_null, one_current_row, primary_key
from sparkmart.sources.registry import Sources


def dim_patient(contacts: DataFrame) -> DataFrame:
    """Build the patient dimension from the latest record for each contact."""
    latest_contacts = STG_CONTACTS.latest(contacts).drop("loaded_at")
    return latest_contacts.select(surrogate_key("contact_id").alias("patient_key"), "*")


DIM_PATIENT = Model(
    define_table(
        "dim_patient",
        "One row per patient, in their latest state.",
        ["patient_key"],
        checks=[
            *primary_key("patient_key"),
            *primary_key("contact_id"),
            not_null("email"),
        ],
    ),
    Layer.SILVER,
    [STG_CONTACTS],
    dim_patient,
)


def dim_doctor(owners: DataFrame) -> DataFrame:
    """Build the doctor dimension from the latest record for each owner.

    Former doctors are retained because facts still reference them.
    """
    return STG_OWNERS.latest(owners).select(
        surrogate_key("owner_id").alias("doctor_key"),
        F.col("owner_id").alias("doctor_id"),
        *NAME_AND_EMAIL_COLUMNS,
        "loaded_at",
    )


DIM_DOCTOR = Model(
    define_table(
        "dim_doctor",
        "One row per doctor who was ever on a roster.",
        ["doctor_key"],
        checks=[*primary_key("doctor_key"), *primary_key("doctor_id")],
    ),
    Layer.SILVER,
    [STG_OWNERS],
    dim_doctor,
)


def build_key_maps(sources: Sources) -> dict[str, DataFrame]:
    """Build ID-to-surrogate-key mappings to use in place of the two large dimensions.

    IDs and keys are stable across record versions, so selecting distinct IDs avoids ranking
    every row.
    """
    contact_ids = STG_CONTACTS.compute(sources).select("contact_id").distinct()
    doctor_ids = (
        STG_OWNERS.compute(sources)
        .select(F.col("owner_id").alias("doctor_id"))
        .distinct()
    )
    return {
        DIM_PATIENT.name: contact_ids.withColumn(
            "patient_key", surrogate_key("contact_id")
        ),
        DIM_DOCTOR.name: doctor_ids.withColumn(
            "doctor_key", surrogate_key("doctor_id")
        ),
    }


def dim_stage(stages: DataFrame) -> DataFrame:
    """Build the stage dimension. The source has one row per stage, so it is not deduplicated."""
    key = surrogate_key("pipeline_stage_id").alias("pipeline_stage_key")
    return stages.select(key, "*").drop("loaded_at")


DIM_STAGE = Model(
    define_table(
        "dim_stage",
        "One row per stage of a sales or support funnel.",
        ["pipeline_stage_key"],
        checks=[*primary_key("pipeline_stage_key"), *primary_key("pipeline_stage_id")],
    ),
    Layer.SILVER,
    [STG_STAGES],
    dim_stage,
)


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Join each product's latest record to its category. Unmatched codes get a null category."""
    return (
        STG_PRODUCTS.latest(products)
        .join(categories, "category_code", "left")
        .select(
            surrogate_key("product_id").alias("product_key"),
            "product_id",
            "product_name",
            *categories.columns,
            "price",
        )
    )


DIM_PRODUCT = Model(
    define_table(
        "dim_product",
        "One row per product, with its latest price and its category.",
        ["product_key"],
        checks=[*primary_key("product_key"), *primary_key("product_id")],
    ),
    Layer.SILVER,
    [STG_PRODUCTS, PRODUCT_CATEGORIES],
    dim_product,
)


def dim_date(deals: DataFrame) -> DataFrame:
    """Build a date dimension covering the full years from the first to the last deal update."""
    bounds = deals.agg(
        F.trunc(utc_date(F.min("updated_at")), "year").alias("first"),
        F.make_date(F.year(utc_date(F.max("updated_at"))), F.lit(12), F.lit(31)).alias(
            "last"
        ),
    )
    day_of_week = F.weekday("date_day") + 1
    return bounds.select(
        date_series(F.col("first"), F.col("last")).alias("date_day")
    ).withColumns(
        {
            "year": F.year("date_day"),
            "quarter": F.quarter("date_day"),
            "month": F.month("date_day"),
            "day_of_month": F.dayofmonth("date_day"),
            "month_start": F.trunc("date_day", "month"),
            "day_of_week": day_of_week,
            "is_weekend": day_of_week >= 6,
        }
    )


DIM_DATE = Model(
    define_table(
        "dim_date",
        "One row per day of the years in which deals were edited.",
        ["date_day"],
        checks=primary_key("date_day"),
    ),
    Layer.SILVER,
    [STG_DEALS],
    dim_date,
)


def dim_funnel(funnels: DataFrame) -> DataFrame:
    """Build the SCD Type 2 funnel dimension, tracking changes to the name and active flag."""
    tracked = ["pipeline_name", "is_active"]
    history = build_history(funnels, ["pipeline_id"], EDIT_ORDER, tracked)
    key = surrogate_key("pipeline_id", F.unix_micros("valid_from")).alias(
        "pipeline_key"
    )
    return history.select(
        key, "pipeline_id", *tracked, "valid_from", "valid_to", "is_current"
    )


DIM_FUNNEL = Model(
    define_table(
        "dim_funnel",
        "One row per version of a funnel. Filter on is_current before joining by pipeline_id.",
        ["pipeline_key"],
        checks=[
            *primary_key("pipeline_key"),
            not_null("is_current"),
            one_current_row("pipeline_id"),
        ],
    ),
    Layer.SILVER,
    [STG_FUNNELS],
    dim_funnel,
)
