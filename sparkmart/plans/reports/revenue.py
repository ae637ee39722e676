"""Prescription revenue by month, region, category, product and patient. All sums are exact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.money import safe_divide, sum_money, to_money
from sparkmart.models.dimensions import DIM_PRODUCT
from sparkmart.models.facts import get_prescription_revenue, with_revenue
from sparkmart.models.lookups import COUNTRY_CODES, PRODUCT_CATEGORIES
from sparkmart.models.staging import STG_CONTACTS, STG_PRESCRIPTIONS, STG_PRODUCTS
from sparkmart.operators.frames import literal_frame
from sparkmart.operators.joins import lookup_join
from sparkmart.operators.periods import date_spine
from sparkmart.operators.ranking import top_n_per_group, top_rows
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.registry import Sources

FALLBACK_LABEL = "Other"


def monthly_revenue_trend(
    spark: SparkSession,
    source_dir: str,
    first_month: date = date(2023, 10, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Return revenue, running total and month-over-month growth for every month in a range.

    The unpartitioned windows run over the date spine, which has only one row per month.
    """
    sales = get_prescription_revenue(crm_sources(spark, source_dir))
    monthly = _aggregate_sales(
        sales.withColumn("month", F.trunc("prescription_date", "month")), "month"
    )
    calendar = date_spine(
        spark, first_month.replace(day=1), last_month, "month", grain="month"
    )
    month_window = Window.orderBy("month")
    revenue = F.col("revenue")
    previous_revenue = F.lag("revenue").over(month_window)
    return (
        calendar.join(monthly, "month", "left")
        .fillna(0)
        .withColumn("running_revenue", to_money(F.sum(revenue).over(month_window)))
        .withColumn("growth", safe_divide(revenue - previous_revenue, previous_revenue))
    )


def revenue_by_region_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue for every region and category, including combinations with no sales.

    Unmatched codes are grouped under "Other".
    """
    sources = crm_sources(spark, source_dir)
    group_by = ["region", "category_label"]
    categories = DIM_PRODUCT.compute(sources).select("product_id", "category_label")
    sales = _aggregate_sales(_regional_sales(sources), "region", "product_id")
    categorized_sales = sales.join(categories, "product_id", "left").fillna(
        FALLBACK_LABEL, group_by
    )

    category_labels = PRODUCT_CATEGORIES.compute(sources).agg(
        F.collect_set("category_label")
    )
    regions = COUNTRY_CODES.compute(sources).select("region").dropna()
    all_combinations = (
        regions.union(literal_frame(spark, [(FALLBACK_LABEL,)], "region string"))
        .withColumn("labels", F.array_append(category_labels.scalar(), FALLBACK_LABEL))
        .select("region", F.explode("labels").alias("category_label"))
    )
    region_total = F.sum("revenue").over(Window.partitionBy("region"))
    return (
        categorized_sales.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy(*group_by)
        .agg(
            F.coalesce(F.sum("prescription_count"), F.lit(0)).alias(
                "prescription_count"
            ),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("share_of_region", safe_divide(F.col("revenue"), region_total))
    )


def top_products_per_region(
    spark: SparkSession, source_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the top products by revenue in each region, including ties."""
    sources = crm_sources(spark, source_dir)
    sales = _regional_sales(sources).where("region IS NOT NULL AND revenue IS NOT NULL")
    totals = _aggregate_sales(sales, "region", "product_id")
    return (
        top_n_per_group(totals, ["region"], "revenue", top_n, "revenue_rank")
        .join(STG_PRODUCTS.current(sources), "product_id")
        .select("region", "product_id", "product_name", "revenue", "revenue_rank")
    )


def top_patients_by_revenue(
    spark: SparkSession, source_dir: str, top_n: int = 100
) -> DataFrame:
    """Return the top known patients by revenue, breaking ties by lowest ``contact_id``."""
    sources = crm_sources(spark, source_dir)
    totals = _aggregate_sales(
        get_prescription_revenue(sources).where("revenue IS NOT NULL"), "contact_id"
    )
    patients = STG_CONTACTS.current(sources).select(
        "contact_id", "first_name", "last_name"
    )
    order_by = [F.desc("revenue"), F.asc("contact_id")]
    return top_rows(patients.join(totals, "contact_id"), order_by, top_n, "position")


def _aggregate_sales(sales: DataFrame, *group_by: str) -> DataFrame:
    return sales.groupBy(*group_by).agg(
        F.count("*").alias("prescription_count"), sum_money("revenue").alias("revenue")
    )


def _regional_sales(sources: Sources) -> DataFrame:
    """Return prescriptions with revenue and the patient's ``region`` (null if unknown)."""
    country_lookup = {
        "contact_id": STG_CONTACTS.current(sources).select("contact_id", "country_code")
    }
    prescriptions = lookup_join(
        STG_PRESCRIPTIONS.current(sources), ["prescription_id"], country_lookup
    )
    sales = with_revenue(prescriptions, STG_PRODUCTS.compute(sources))
    return sales.join(COUNTRY_CODES.compute(sources), "country_code", "left")
