"""Jobs that publish the staging views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.models.staging import (
    STG_CONTACTS,
    STG_DEALS,
    STG_OWNERS,
    STG_PRESCRIPTIONS,
    StagingView,
)
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources


def stg_contacts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all contact rows with normalized country codes and timezone-aware timestamps."""
    return _publish(STG_CONTACTS, spark, source_dir, warehouse)


def stg_deals(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all deal rows. Unparseable amounts become null instead of failing the job."""
    return _publish(STG_DEALS, spark, source_dir, warehouse)


def stg_prescriptions(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all prescription rows with declared types and timezone-aware timestamps."""
    return _publish(STG_PRESCRIPTIONS, spark, source_dir, warehouse)


def stg_owners(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all rows of every doctor roster with a timezone-aware load timestamp."""
    return _publish(STG_OWNERS, spark, source_dir, warehouse)


def _publish(
    view: StagingView, spark: SparkSession, source_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    view.publish(crm_sources(spark, source_dir), warehouse)
    return spark.table(warehouse.relation(view.spec).sql_name)
