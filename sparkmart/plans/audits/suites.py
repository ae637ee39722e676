"""Run the tests declared on the models, by layer. A failing test does not stop the others."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmart.models.model import Model, define_table, with_ancestors
from sparkmart.models.project import GOLD, SILVER, STAGING
from sparkmart.models.staging import STG_CONTACTS
from sparkmart.operators.frames import literal_frame
from sparkmart.plans.builds.runner import Build
from sparkmart.quality.contract import ColumnRule, Contract, ContractError
from sparkmart.quality.suite import run_suites, summarize
from sparkmart.sinks.audited import QUALITY_SCHEMA, store_failures, store_results
from sparkmart.sinks.spec import TableSpec
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.registry import Sources

logger = logging.getLogger(__name__)

MISSING_TESTS = TableSpec(
    "silver_missing_tests",
    "One row per mandatory test that a key column lacks.",
    schema=QUALITY_SCHEMA,
)
# Schema guaranteed to downstream consumers of the shared contact table.
CONTACT_CONTRACT_COLUMNS = (
    ColumnRule("contact_id", "bigint", not_null=True),
    ColumnRule("email", "string", not_null=True),
    ColumnRule("country_code", "string", max_length=2),
    ColumnRule("created_at", "timestamp_ntz", not_null=True),
    ColumnRule("lifecycle_stage", "string"),
)


def staging_test_suite(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Test the staging views, then store and return the failure count for each test."""
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    suites = [view.suite(view.compute(sources)) for view in STAGING]
    return store_results(warehouse, "staging", summarize(suites))


def silver_test_suite(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Test the published dimensions and facts, store the failing rows and return the results.

    Missing tables are built first. Key columns that lack a mandatory test are recorded in a
    separate table.
    """
    sources, warehouse = crm_sources(spark, source_dir), warehouse or Warehouse.scratch(
        spark
    )
    results = _test_stored_models("silver", SILVER, sources, warehouse)
    missing_tests = [
        (model.name, column, test)
        for model in SILVER
        for column, test in model.spec.missing_tests(
            warehouse.table(model.spec).version.columns
        )
    ]
    schema = "model string, column_name string, test string"
    warehouse.publish(MISSING_TESTS, literal_frame(spark, missing_tests, schema))
    return results


def gold_test_suite(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Test the published marts, store the failing rows and return the results.

    Missing tables are built first.
    """
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return _test_stored_models("gold", GOLD, sources, warehouse)


def model_contract_check(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    column_rules: Sequence[ColumnRule] = CONTACT_CONTRACT_COLUMNS,
    enforced: bool = True,
) -> DataFrame:
    """List the shared contact table's contract violations, and publish it only if there are none.

    If ``enforced`` is false, the table is published regardless.
    """
    contacts = STG_CONTACTS.current(crm_sources(spark, source_dir))
    df = contacts.select(
        "contact_id", "email", "country_code", "created_at", "updated_at"
    )
    spec = shared_contacts(Contract(column_rules, enforced))
    try:
        (warehouse or Warehouse.scratch(spark)).publish(spec, df)
    except ContractError as error:
        logger.warning("%s was not written: %s", spec.name, error)
    return spec.contract.violations(df)


def shared_contacts(contract: Contract | None = None) -> TableSpec:
    """Return the spec of the contact table shared with other teams."""
    return define_table(
        "shared_contacts",
        "One row per contact, for readers outside the warehouse team.",
        ["contact_id"],
        contract=contract,
    )


def _test_stored_models(
    layer: str, models: Sequence[Model], sources: Sources, warehouse: Warehouse
) -> DataFrame:
    """Test the models, writing all failures in one job and counting them from the written table."""
    unpublished = [
        model for model in with_ancestors(models) if not model.is_published(warehouse)
    ]
    Build(sources, warehouse).run(unpublished)
    tables = {model.name: warehouse.table(model.spec).read() for model in models}
    suites = [model.suite(tables[model.name], tables) for model in models]
    failures = store_failures(warehouse, layer, run_suites(suites))
    return store_results(warehouse, layer, summarize(suites, failures))
