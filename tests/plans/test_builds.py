"""Test the tables, views and audit records that builds write to the warehouse."""

from dataclasses import replace

import pytest

from sparkmart import TableSpec, Warehouse
from sparkmart.models.facts import FCT_DEAL
from sparkmart.models.model import Layer, Model
from sparkmart.models.project import GOLD, ALL_MODELS, SILVER, STAGING
from sparkmart.plans.audits.integrity import dq_row_counts
from sparkmart.plans.audits.suites import MISSING_TESTS, silver_test_suite
from sparkmart.plans.builds.development import CURRENT_DEALS, dev_time_window
from sparkmart.plans.builds.project import (
    warehouse_full_build,
    warehouse_partial_rebuild,
)
from sparkmart.plans.builds.releases import release_prescriptions
from sparkmart.plans.builds.runner import Build, BuildError
from sparkmart.plans.expected import load_expected_sql
from sparkmart.quality.checks import (
    at_least_n_rows,
    relationships,
    unique,
    values_between,
)
from sparkmart.sinks.audited import failures_spec
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.registry import UndeclaredSourceError
from tests.raw_tables import deal, write_raw_tables
from tests.support import assert_matches_sql, list_files, collect_sorted_rows


@pytest.fixture(scope="module")
def production(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark)
    warehouse_full_build(spark, awkward_dir, warehouse)
    return warehouse


def versions(warehouse):
    return {
        model.name: warehouse.table(model.spec).version.number
        for model in (*SILVER, *GOLD)
    }


@pytest.mark.parametrize("model", [*SILVER, *GOLD], ids=lambda model: model.name)
def test_table_built_from_materialized_parents_matches_expected_sql(
    production, awkward_dir, model
):
    actual = production.spark.table(production.relation(model.spec).sql_name)
    assert_matches_sql(actual.toArrow(), awkward_dir, load_expected_sql(model.name))


def test_full_build_publishes_views_and_logs_every_model(production):
    assert all(view.is_published(production) for view in STAGING)
    audit_rows = collect_sorted_rows(production.audit.read(), "model", "status")
    assert audit_rows == sorted((model.name, "success") for model in ALL_MODELS)


def test_partial_rebuild_writes_only_downstream_models_to_sandbox(
    spark, awkward_dir, production
):
    versions_before = versions(production)
    warehouse_partial_rebuild(spark, awkward_dir, production)
    assert versions(production) == versions_before
    rebuilt = {
        name
        for name, version in versions(production.sandbox("trial")).items()
        if version
    }
    assert rebuilt == {"fct_deal", "mrt_deals_funnel", "mrt_country_summary"}


def test_silver_suite_checks_stored_tables_and_overwrites_failures(
    spark, awkward_dir, production
):
    versions_before = versions(production)
    for _ in range(2):
        results = silver_test_suite(spark, awkward_dir, production)
    failures = production.table(failures_spec("silver")).read()
    assert (
        failures.count()
        == sum(count for (count,) in collect_sorted_rows(results, "failures"))
        > 0
    )
    assert versions(production) == versions_before
    missing_tests = [("fct_deal", "deal_key", test) for test in ("not_null", "unique")]
    assert collect_sorted_rows(production.table(MISSING_TESTS).read()) == missing_tests


def test_row_count_check_detects_empty_fact_table(spark, awkward_dir, warehouse, frame):
    warehouse.publish(FCT_DEAL.spec, frame("deal_id bigint"))
    report = dq_row_counts(spark, awkward_dir, warehouse, floor=1).where(
        "test = 'at_least_n_rows'"
    )
    assert collect_sorted_rows(
        report.where("status = 'error'"), "model", "row_count"
    ) == [("fct_deal", 0)]


class TestRunner:
    """Test the build runner on the DAG ``root -> left -> leaf`` and ``root -> right``."""

    @pytest.fixture
    def build(self, spark, empty_dir, warehouse):
        return lambda **options: Build(
            crm_sources(spark, empty_dir), warehouse, **options
        )

    @pytest.fixture
    def models(self, spark):
        def select(df, expression="id"):
            return df.selectExpr(f"{expression} AS id")

        checks = [
            values_between("id", 0, 18),
            values_between("id", 0, 17).named("smaller"),
        ]
        root = Model(TableSpec("root"), Layer.SILVER, [], lambda: spark.range(20))
        left = Model(
            TableSpec("left", checks=checks),
            Layer.SILVER,
            [root],
            select,
            ["expression"],
        )
        right = Model(TableSpec("right"), Layer.SILVER, [root], select)
        return [root, left, right, Model(TableSpec("leaf"), Layer.GOLD, [left], select)]

    def test_retry_reruns_only_failed_and_skipped_models(
        self, build, models, warehouse
    ):
        first = build(parameters={"expression": "int(raise_error('planted'))"})
        second = build()
        with pytest.raises(BuildError, match="could not build left"):
            first.run(models)
        statuses = dict(collect_sorted_rows(first.results(), "model", "status"))
        assert statuses == dict(
            root="success", left="error", right="success", leaf="skipped"
        )
        second.retry(models, first.run_id)
        statuses = dict(collect_sorted_rows(second.results(), "model", "status"))
        assert statuses == dict(
            root="reused", left="success", right="reused", leaf="success"
        )
        assert [warehouse.table(model.spec).version.number for model in models] == [
            1,
            1,
            1,
            1,
        ]

    @pytest.mark.parametrize(("max_fail_pct", "status"), [(9.9, "error"), (10, "warn")])
    def test_quality_gate_counts_rows_once(
        self, build, models, warehouse, max_fail_pct, status
    ):
        gated_build = build(max_fail_pct=max_fail_pct)
        assert "right" in gated_build.run(models)
        result = gated_build.results().where("model = 'left'")
        assert collect_sorted_rows(result, "status", "counts.failing_rows") == [
            (status, 2)
        ]
        assert warehouse.table(failures_spec("left")).read().count() == 3
        assert warehouse.table(models[-1].spec).exists == (status == "warn")

    @pytest.mark.parametrize(
        ("expression", "checks", "verdict"),
        [
            ("1", [unique("id")], ("error", 20)),
            ("id", [at_least_n_rows(500)], ("error", 0)),
            (
                "id - 1",
                [relationships("id", "root"), values_between("id", 0, 99)],
                ("warn", 1),
            ),
        ],
    )
    def test_quality_gate_counts_rows_failing_table_level_checks(
        self, build, models, warehouse, expression, checks, verdict
    ):
        root, left, _, leaf = models
        gated_build = build(max_fail_pct=5, parameters={"expression": expression})
        gated_build.run(
            [root, replace(left, spec=TableSpec("left", checks=checks)), leaf]
        )
        result = gated_build.results().where("model = 'left'")
        assert collect_sorted_rows(result, "status", "counts.failing_rows") == [verdict]
        assert warehouse.table(leaf.spec).exists == (verdict[0] == "warn")

    def test_invalid_build_fails_before_writing(self, build, models, warehouse):
        with pytest.raises(UndeclaredSourceError):
            build().run([*models[:-1], replace(models[-1], inputs=["raw_invoices"])])
        with pytest.raises(ValueError, match="takes misspelt"):
            build(parameters={"misspelt": 1}).run(models)
        with pytest.raises(ValueError, match="before one of its parents"):
            build().run(models[::-1])
        assert not list_files(warehouse.root, "*")


def test_dev_target_builds_subset_isolated_from_production(spark, tmp_path, warehouse):
    created_times = ["2024-10-03", "2024-10-02 23:59:59", *[None] * 1200]
    deals = [
        deal(n, "2024-11-01", created_at=time) for n, time in enumerate(created_times)
    ]
    source_dir = write_raw_tables(tmp_path, raw_deals=deals)
    assert dev_time_window(spark, source_dir, warehouse).count() == 1
    assert (
        dev_time_window(spark, source_dir, warehouse, limit_rows=True).count() == 1000
    )
    assert not warehouse.table(CURRENT_DEALS).exists
    assert dev_time_window(spark, source_dir, warehouse, target="prod").count() == 1202


def test_rollback_skips_rejected_release_candidates(warehouse, frame):
    ids = [[], [1], [1, 1, 2], [1, 2]]
    candidates = [frame("prescription_id int", *zip(values)) for values in ids]
    assert collect_sorted_rows(
        release_prescriptions(candidates, warehouse, roll_back=True)
    ) == [
        (1, 0, 0, "rejected", None),
        (2, 1, 0, "published", 1),
        (3, 3, 1, "rejected", 1),
        (4, 2, 0, "published", 2),
        (5, None, None, "rolled_back", 1),
    ]
