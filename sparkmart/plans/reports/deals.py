"""Reports on the current state of deals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.money import (
    combine_cents,
    safe_divide,
    split_cents,
    sum_amount,
)
from sparkmart.models.dimensions import DIM_FUNNEL
from sparkmart.models.facts import get_reportable_deals
from sparkmart.models.marts import aggregate_deals
from sparkmart.models.staging import STG_DEALS, STG_STAGES, with_stage_id
from sparkmart.operators.diff import compute_column_match_stats, table_diff
from sparkmart.operators.frames import drop_columns_strict
from sparkmart.operators.history import current_versions
from sparkmart.operators.sequences import (
    SkewAwareWindow,
    sum_over_key,
    lag_row,
    row_number,
    running_sum,
)
from sparkmart.plans.schedule import OCTOBER
from sparkmart.session import new_scratch_dir
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.registry import Sources

# (class name, stages, exclusive amount threshold). The first matching rule applies.
DEAL_CLASSES = (
    ("enterprise-closed", ["closed-won"], 50_000),
    ("mid-market-closed", ["closed-won"], 10_000),
    ("enterprise-pipeline", ["proposal", "demo"], 50_000),
)
COMPARED_COLUMNS = ("amount", "close_date", "contact_id", "deal_name", "stage_id")
REFILL_CAMPAIGN_FILTER = """
    (deal_name LIKE 'Refill%' OR deal_name LIKE '%bundle%')
    AND stage_name NOT IN ('closed-lost', 'lapsed')
    AND (amount BETWEEN 50 AND 500 OR close_date IS NULL)
"""


def deal_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each deal by stage and amount. Unmatched deals are kept with a null class."""
    matches = [
        F.when(F.col("stage_name").isin(stages) & (F.col("amount") > threshold), name)
        for name, stages, threshold in DEAL_CLASSES
    ]
    deals = _deals_with_stage_name(crm_sources(spark, source_dir))
    return deals.select(
        "deal_id", "stage_name", "amount", F.coalesce(*matches).alias("deal_class")
    )


def deal_filtered_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    condition: str = REFILL_CAMPAIGN_FILTER,
    excluded: Sequence[str] = ("deal_name", "_loaded_at"),
) -> DataFrame:
    """Export the current deals that match a SQL condition to a new Parquet directory.

    The export has all raw columns except ``excluded``. The condition may reference ``stage_name``.
    """
    sources = crm_sources(spark, source_dir)
    deals = _deals_with_stage_name(sources).withColumnRenamed("loaded_at", "_loaded_at")
    filtered = deals.where(condition).select(*sources.read("raw_deals").columns)
    export = drop_columns_strict(filtered, excluded)
    output_dir = output_dir or new_scratch_dir(spark)
    export.write.parquet(output_dir)
    return spark.read.schema(export.schema).parquet(output_dir)


def deal_table_diff(
    spark: SparkSession, source_dir: str, old_cutoff: datetime = OCTOBER
) -> DataFrame:
    """Return the reportable deals added, removed or changed by loads since ``old_cutoff``."""
    sources = crm_sources(spark, source_dir)
    old = with_stage_id(get_reportable_deals(sources.loaded_between(None, old_cutoff)))
    new = with_stage_id(get_reportable_deals(sources))
    return table_diff(old, new, ["deal_id"], COMPARED_COLUMNS).select(
        "deal_id",
        "change",
        "changed_columns",
        F.col("old.amount").alias("old_amount"),
        F.col("new.amount").alias("new_amount"),
    )


def deal_migration_audit(
    spark: SparkSession, source_dir: str, legacy_table: str | None = None
) -> DataFrame:
    """Return per-column match statistics between the current deals and the legacy table.

    Uses the ``legacy_deals`` source unless ``legacy_table`` specifies a catalog table.
    """
    sources = crm_sources(spark, source_dir)
    old = spark.table(legacy_table) if legacy_table else sources.read("legacy_deals")
    new = with_stage_id(STG_DEALS.current(sources))
    return compute_column_match_stats(old, new, ["deal_id"], COMPARED_COLUMNS)


def deals_by_current_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate deals per funnel, joining only its current version to avoid fan-out."""
    sources = crm_sources(spark, source_dir)
    funnel_totals = (
        aggregate_deals(get_reportable_deals(sources), "pipeline_stage_id")
        .join(STG_STAGES.compute(sources), "pipeline_stage_id")
        .groupBy("pipeline_id")
        .agg(
            F.sum("deal_count").alias("deal_count"),
            sum_amount("total_amount").alias("total_amount"),
        )
    )
    return (
        current_versions(DIM_FUNNEL.compute(sources))
        .select("pipeline_id", "pipeline_name", "is_active")
        .join(funnel_totals, "pipeline_id", "left")
        .fillna(0, ["deal_count", "total_amount"])
    )


def patient_running_deal_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the running amount and each deal's share per contact. Undated deals sort last."""
    deals = get_reportable_deals(crm_sources(spark, source_dir)).where(
        F.col("contact_id").isNotNull()
    )
    order_by = [F.col("created_at").isNull(), "created_at", "deal_id"]
    cents, remainder = split_cents(F.col("amount"))
    windowed = SkewAwareWindow.of(
        deals, ["contact_id"], order_by, row_id=["deal_id"]
    ).with_columns(
        deal_no=row_number(),
        before=lag_row("amount"),
        running_cents=running_sum(cents),
        running_rest=running_sum(remainder),
        total_cents=sum_over_key(cents),
        total_rest=sum_over_key(remainder),
    )
    total = combine_cents(F.col("total_cents"), F.col("total_rest"))
    return windowed.rows.select(
        "deal_id",
        "contact_id",
        "deal_no",
        "amount",
        combine_cents(F.col("running_cents"), F.col("running_rest")).alias(
            "running_amount"
        ),
        F.col("before.amount").alias("previous_amount"),
        safe_divide(F.col("amount"), total).alias("share_of_contact"),
    )


def _deals_with_stage_name(sources: Sources) -> DataFrame:
    stages = with_stage_id(STG_STAGES.compute(sources)).select("stage_id", "stage_name")
    return with_stage_id(STG_DEALS.current(sources)).join(stages, "stage_id", "left")
