"""Development builds that use a subset of a model's rows to keep iteration cheap."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.utc import timestamp_literal
from sparkmart.models.model import define_table
from sparkmart.models.staging import STG_DEALS, with_stage_id
from sparkmart.plans.schedule import NEW_YEAR
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources

PRODUCTION = "prod"
WINDOW_DAYS = 90
ROW_LIMIT = 1000
CURRENT_DEALS = define_table(
    "current_deals", "One row per deal, in its latest state.", ["deal_id"]
)


def dev_time_window(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    target: str = "dev",
    run_at: datetime = NEW_YEAR,
    window_days: int = WINDOW_DAYS,
    limit_rows: bool = False,
) -> DataFrame:
    """Build the current deals table: all deals for ``prod``, recently created ones otherwise.

    Non-production targets write to a sandbox named after the target. With ``limit_rows``, they use
    up to 1,000 arbitrary deals instead of the time window.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    deals = with_stage_id(STG_DEALS.current(crm_sources(spark, source_dir))).select(
        "deal_id", "contact_id", "stage_id", "amount", "created_at", "updated_at"
    )
    if target == PRODUCTION:
        return warehouse.publish(CURRENT_DEALS, deals)
    is_recent = F.col("created_at") >= timestamp_literal(
        run_at - timedelta(days=window_days)
    )
    subset = deals.limit(ROW_LIMIT) if limit_rows else deals.where(is_recent)
    return warehouse.sandbox(target).publish(CURRENT_DEALS, subset)


def preview(df: DataFrame, num_rows: int = 5) -> None:
    """Print the first ``num_rows`` rows of a DataFrame."""
    df.show(num_rows, truncate=60)
