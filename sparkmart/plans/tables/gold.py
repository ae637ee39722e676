"""Jobs that build a single mart.

When built directly from the raw tables, a mart joins on business keys. This gives the same rows as
going through the fact tables, without looking up surrogate keys that the aggregation would drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.models import marts
from sparkmart.models.dimensions import DIM_PATIENT, build_key_maps
from sparkmart.models.facts import MIN_DEAL_AMOUNT, get_reportable_deals
from sparkmart.models.lookups import COUNTRY_CODES
from sparkmart.models.model import Model
from sparkmart.models.staging import STG_PRESCRIPTIONS, STG_STAGES
from sparkmart.quality.suite import summarize
from sparkmart.sinks.audited import store_results
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources


def mrt_deals_funnel(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    min_deal_amount: float = MIN_DEAL_AMOUNT,
) -> DataFrame:
    """Build the mart of deal count, total amount and mean amount per funnel step."""
    sources = crm_sources(spark, source_dir)
    deals = get_reportable_deals(sources, min_deal_amount)
    mart_df = marts.mrt_deals_funnel(
        STG_STAGES.compute(sources), deals, on="pipeline_stage_id"
    )
    return _publish_and_test(marts.MRT_DEALS_FUNNEL, mart_df, warehouse)


def mrt_patient_prescriptions(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of prescription count and net quantity for every patient."""
    sources = crm_sources(spark, source_dir)
    mart_df = marts.mrt_patient_prescriptions(
        DIM_PATIENT.compute(sources),
        STG_PRESCRIPTIONS.current(sources),
        on="contact_id",
    )
    return _publish_and_test(marts.MRT_PATIENT_PRESCRIPTIONS, mart_df, warehouse)


def mrt_country_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    min_deal_amount: float = MIN_DEAL_AMOUNT,
) -> DataFrame:
    """Build the mart of contacts, deals and deal amount for every country in the lookup table."""
    sources = crm_sources(spark, source_dir)
    deals = get_reportable_deals(sources, min_deal_amount)
    mart_df = marts.mrt_country_summary(
        COUNTRY_CODES.compute(sources),
        DIM_PATIENT.compute(sources),
        deals,
        on="contact_id",
    )
    return _publish_and_test(marts.MRT_COUNTRY_SUMMARY, mart_df, warehouse)


def mrt_cs_tickets(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of tickets, open tickets and on-time resolution rate per month and owner."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return marts.MRT_CS_TICKETS.publish(crm_sources(spark, source_dir), warehouse)


def mrt_monthly_prescription_volume(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of prescriptions, patients served, packs and confirmed doses per month."""
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return marts.MRT_MONTHLY_PRESCRIPTION_VOLUME.publish(
        sources, warehouse, build_key_maps(sources)
    )


def _publish_and_test(
    mart: Model, df: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    """Overwrite the mart, then store the results of its declared checks in the quality schema."""
    warehouse = warehouse or Warehouse.scratch(df.sparkSession)
    published_df = warehouse.publish(mart.spec, df)
    store_results(warehouse, mart.name, summarize([mart.suite(published_df)]))
    return published_df
