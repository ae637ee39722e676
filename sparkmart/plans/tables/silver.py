"""Jobs that build one dimension or fact, overwriting its table and storing its descriptions."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparkmart.models import dimensions, facts
from sparkmart.models.model import Layer, Model
from sparkmart.sinks.audited import publish_or_raise
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.registry import Sources


def dim_patient(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the patient dimension: each contact's current state with a hashed surrogate key."""
    return _build(dimensions.DIM_PATIENT, spark, source_dir, warehouse)


def dim_doctor(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the doctor dimension from each doctor's latest roster record."""
    return _build(dimensions.DIM_DOCTOR, spark, source_dir, warehouse)


def dim_stage(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the stage dimension for deals, contacts and tickets."""
    return _build(dimensions.DIM_STAGE, spark, source_dir, warehouse)


def dim_product(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the product dimension with each product's latest price and category label."""
    return _build(dimensions.DIM_PRODUCT, spark, source_dir, warehouse)


def dim_date(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a contiguous date dimension covering the years in which deals were edited."""
    return _build(dimensions.DIM_DATE, spark, source_dir, warehouse)


def dim_funnel_scd2(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the SCD2 funnel dimension, publishing only if its keys and current flags are valid."""
    return _build_tested(dimensions.DIM_FUNNEL, spark, source_dir, warehouse)


def fct_deal(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    min_deal_amount: float = facts.MIN_DEAL_AMOUNT,
) -> DataFrame:
    """Build facts for current deals of ``min_deal_amount`` or more, with patient and stage keys."""
    return _build(
        facts.FCT_DEAL, spark, source_dir, warehouse, min_deal_amount=min_deal_amount
    )


def fct_prescription(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build facts for the latest version of each prescription, with patient and doctor keys."""
    return _build(facts.FCT_PRESCRIPTION, spark, source_dir, warehouse)


def fct_revenue(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build revenue facts per prescription, sorted by date so that date filters can skip files."""
    return _build(facts.FCT_REVENUE, spark, source_dir, warehouse)


def fct_cs_ticket(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build support ticket facts with service levels, publishing only if all levels are valid."""
    return _build_tested(facts.FCT_CS_TICKET, spark, source_dir, warehouse)


def bridge_patient_doctor(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the patient-doctor bridge table with each pair's prescription count and date range."""
    return _build(facts.BRIDGE_PATIENT_DOCTOR, spark, source_dir, warehouse)


def _build(
    model: Model,
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None,
    **settings: Any,
) -> DataFrame:
    """Publish a model along with the staging view that is its first parent."""
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    view = model.parents[0]
    parents = {
        view.name: view.publish(sources, warehouse),
        **_key_maps_for(model, sources),
    }
    return model.publish(sources, warehouse, parents, **settings)


def _build_tested(
    model: Model, spark: SparkSession, source_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    df = model.compute(sources, _key_maps_for(model, sources))
    return publish_or_raise(warehouse.table(model.spec), df)


def _key_maps_for(model: Model, sources: Sources) -> dict[str, DataFrame]:
    """Return key maps for facts, which need only keys from the patient and doctor dimensions."""
    is_fact = any(parent.layer == Layer.SILVER for parent in model.parents)
    return dimensions.build_key_maps(sources) if is_fact else {}
