"""Reports on patient activity and doctors' prescribing patterns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.models.facts import MEDICATION_TYPES
from sparkmart.models.model import define_table
from sparkmart.models.staging import STG_CONTACTS, STG_DEALS, STG_PRESCRIPTIONS
from sparkmart.operators.frames import cached, with_labels, literal_frame, union_all
from sparkmart.operators.pivot import (
    get_pivot_values,
    build_pivot_column_map,
    pivot_counts,
    unpivot_counts,
)
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources

MEDICATION_MIX = define_table(
    "doctor_medication_mix",
    "One row per doctor, with a count column for each medication type found.",
    ["owner_id"],
)
MEDICATION_LEGEND = define_table(
    "doctor_medication_mix_legend",
    "One row per count column of doctor_medication_mix, with the value that it stands for.",
    ["column_name"],
)


def patient_activity_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile contacts, deals and prescriptions, keeping contact IDs found in any of them.

    A single aggregation over the union of the three inputs replaces two full outer joins.
    """
    sources = crm_sources(spark, source_dir)
    inputs = {
        "contact": STG_CONTACTS.compute(sources),
        "deal": STG_DEALS.current(sources),
        "prescription": STG_PRESCRIPTIONS.current(sources),
    }
    has_deals = F.col("deal_count") > 0
    has_prescriptions = F.col("prescription_count") > 0
    activity = (
        F.when(has_deals & has_prescriptions, "both")
        .when(has_deals, "deals_only")
        .when(has_prescriptions, "prescriptions_only")
        .otherwise("neither")
    )
    return (
        union_all(
            with_labels(df.select("contact_id"), side=name)
            for name, df in inputs.items()
        )
        .where(F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(
            F.bool_or(F.col("side") == "contact").alias("is_known"),
            F.count_if(F.col("side") == "deal").alias("deal_count"),
            F.count_if(F.col("side") == "prescription").alias("prescription_count"),
        )
        .withColumn("activity", activity)
    )


def pivot_medication_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per contact with a flag and net quantity for each accepted medication type."""
    is_type = {name: F.col("medication_type") == name for name in MEDICATION_TYPES}
    accepted_count = F.count_if(F.col("medication_type").isin(*MEDICATION_TYPES))
    return (
        STG_PRESCRIPTIONS.current(crm_sources(spark, source_dir))
        .where(F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(
            *[
                (F.count_if(matches) > 0).alias(f"has_{name}")
                for name, matches in is_type.items()
            ],
            *[
                F.sum(F.when(matches, F.col("quantity"))).alias(f"{name}_quantity")
                for name, matches in is_type.items()
            ],
            (F.count("*") - accepted_count).alias("other_count"),
        )
        .fillna(0)
    )


def pivot_discovered_values(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish prescription counts per doctor, pivoted on the medication types found in the data.

    A legend table and column comments map each column to its type. Returns the unpivoted counts.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    group_by = ["owner_id"]
    pivot_column = "medication_type"
    count_column = "prescription_count"
    df = STG_PRESCRIPTIONS.current(crm_sources(spark, source_dir)).dropna(
        subset=[*group_by, pivot_column]
    )
    with cached(
        df.groupBy(*group_by, pivot_column).agg(F.count("*").alias(count_column))
    ) as counts:
        column_map = build_pivot_column_map(get_pivot_values(counts, pivot_column))
        docs = {
            name: f"Prescriptions of type {value!r}."
            for name, value in column_map.items()
        }
        spec = replace(
            MEDICATION_MIX, column_docs={**MEDICATION_MIX.column_docs, **docs}
        )
        pivoted = warehouse.publish(
            spec, pivot_counts(counts, group_by, pivot_column, column_map, count_column)
        )
    legend = literal_frame(
        spark, column_map.items(), f"column_name string, {pivot_column} string"
    )
    warehouse.publish(MEDICATION_LEGEND, legend)
    return unpivot_counts(pivoted, group_by, pivot_column, column_map, count_column)
