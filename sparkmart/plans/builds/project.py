"""Full warehouse builds, and partial rebuilds after a failure or a model change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.models.dimensions import DIM_PATIENT
from sparkmart.models.facts import FCT_DEAL, FCT_PRESCRIPTION, MIN_DEAL_AMOUNT
from sparkmart.models.marts import FUNNEL_STEP_COLUMNS, MRT_DEALS_FUNNEL
from sparkmart.models.model import with_ancestors, with_descendants
from sparkmart.models.project import GOLD, ALL_MODELS, SILVER
from sparkmart.operators.diff import compare_by_key
from sparkmart.operators.frames import literal_frame, union_all
from sparkmart.plans.builds.runner import Build
from sparkmart.session import run_in_parallel
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources

GATED_MODELS = (DIM_PATIENT, FCT_DEAL, FCT_PRESCRIPTION, *GOLD)
TRIAL_OVERRIDES: Mapping[str, Any] = {"min_deal_amount": 500}


def warehouse_full_build(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    min_deal_amount: float = MIN_DEAL_AMOUNT,
    retry_of: str | None = None,
) -> DataFrame:
    """Load the lookup tables and build every staging view, dimension, fact and mart.

    Returns the relation name and row count of each silver and gold table. Data quality checks do
    not block this build. Pass a failed run's ID as ``retry_of`` to reuse the tables it completed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    build = Build(
        crm_sources(spark, source_dir), warehouse, {"min_deal_amount": min_deal_amount}
    )
    if retry_of:
        build.retry(ALL_MODELS, retry_of)
    else:
        build.run(ALL_MODELS)
    tables = [
        (model.name, model.layer.value, model.spec.stored_name)
        for model in (*SILVER, *GOLD)
    ]
    return literal_frame(
        spark, tables, "model string, layer string, relation string"
    ).join(build.results().select("model", "row_count"), "model")


def warehouse_gated_build(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    max_fail_pcts: Sequence[int] = (0, 5),
) -> DataFrame:
    """Build and validate each table, skipping its dependents if it exceeds the failure threshold.

    Each threshold runs in a separate sandbox to show how far the build gets at that setting.
    Returns the status and failing row count of each model.
    """
    sources, warehouse = crm_sources(spark, source_dir), warehouse or Warehouse.scratch(
        spark
    )

    def run_build(max_fail_pct: int) -> DataFrame:
        sandbox = warehouse.sandbox(f"gate_{max_fail_pct}")
        build = Build(sources, sandbox, max_fail_pct=max_fail_pct)
        build.run(GATED_MODELS)
        return build.results().select(
            F.lit(max_fail_pct).alias("max_fail_pct"),
            "model",
            "status",
            F.col("counts")["failing_rows"].alias("failing_rows"),
        )

    return union_all(
        run_in_parallel(spark, *[partial(run_build, pct) for pct in max_fail_pcts])
    )


def warehouse_partial_rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    changed_model: str = FCT_DEAL.name,
    overrides: Mapping[str, Any] = TRIAL_OVERRIDES,
) -> DataFrame:
    """Build a model change in a sandbox and compare the resulting funnel mart with production.

    Only the changed model and its downstream models are rebuilt; other inputs are read from
    production. Existing production tables are not modified, and missing ones are built first.
    """
    sources = crm_sources(spark, source_dir)
    production = warehouse or Warehouse.scratch(spark)
    affected_models = with_descendants(changed_model, ALL_MODELS)
    required_models = with_ancestors([*affected_models, MRT_DEALS_FUNNEL])
    Build(sources, production).run(
        [m for m in required_models if not m.is_published(production)]
    )

    sandbox_build = Build(
        sources, production.sandbox("trial"), overrides, defer_to=production
    )
    rebuilt_tables = sandbox_build.run(affected_models)
    prod_df = production.table(MRT_DEALS_FUNNEL.spec).read()
    candidate_df = rebuilt_tables.get(MRT_DEALS_FUNNEL.name, prod_df)
    measures = ["deal_count", "total_amount"]
    return compare_by_key(
        prod_df, candidate_df, FUNNEL_STEP_COLUMNS, measures, match_null_keys=True
    ).select(
        *FUNNEL_STEP_COLUMNS,
        *[F.col("old")[name].alias(f"prod_{name}") for name in measures],
        *[F.col("new")[name].alias(f"new_{name}") for name in measures],
    )
