"""Test that job parameters take effect and that side outputs are readable."""

from datetime import date, datetime

import pytest

from sparkmart.models.staging import STG_CONTACTS
from sparkmart.operators.schema_change import OnSchemaChange, SchemaChangeError
from sparkmart.plans.audits.integrity import dq_orphan_tolerance
from sparkmart.plans.audits.thresholds import ticket_test_suite
from sparkmart.plans.builds.patient_mart import refresh_patient_mart
from sparkmart.plans.history.point_in_time import fct_deal_daily, patients_as_of
from sparkmart.plans.history.snapshots import (
    SNAP_PATIENTS,
    VERSIONED_DEALS,
    snap_refresh_impact,
)
from sparkmart.plans.incremental.deals import inc_deal_lookback, inc_deal_start_date
from sparkmart.plans.incremental.prescriptions import inc_microbatch_backfill
from sparkmart.plans.incremental.tickets import (
    TICKETS_BY_STRATEGY,
    inc_schema_strategies,
)
from sparkmart.plans.reports.deals import deal_filtered_export
from sparkmart.plans.reports.patients import MEDICATION_LEGEND, pivot_discovered_values
from sparkmart.plans.schedule import Schedule
from sparkmart.plans.tables.gold import mrt_deals_funnel
from sparkmart.sinks.audited import DataTestError, failures_spec, results_spec
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.registry import MissingSourceError
from tests.raw_tables import (
    contact,
    deal,
    prescription,
    make_ticket,
    write_raw_file,
    write_raw_tables,
)
from tests.support import at, list_files, collect_sorted_rows


def until(*days):
    return Schedule([at(day) for day in days])


def test_earlier_start_date_reprocesses_deals_without_new_loads(
    spark, tmp_path, warehouse
):
    updates = [("2024-01-01", "old"), ("2024-02-01", "new")]
    deals = [
        deal(1, day, deal_name=name, close_date="2024-05-31") for day, name in updates
    ]
    source_dir = write_raw_tables(tmp_path, raw_deals=deals)
    for cutoffs, start_date, expected_name in [
        (["2024-01-02", "2024-02-02"], date(2024, 6, 1), "old"),
        (["2024-03-02"], date(2024, 5, 31), "new"),
    ]:
        result = inc_deal_start_date(
            spark, source_dir, warehouse, until(*cutoffs), start_date
        )
        assert collect_sorted_rows(result, "deal_name") == [(expected_name,)]


def test_longer_lookback_includes_late_arriving_rows(spark, tmp_path):
    late_deals = [
        deal(2, "2024-06-10", "2024-07-05"),
        deal(3, "2024-06-09", "2024-07-05"),
    ]
    source_dir = write_raw_tables(
        tmp_path, raw_deals=[deal(1, "2024-06-20"), *late_deals]
    )
    assert collect_sorted_rows(
        inc_deal_lookback(spark, source_dir, lookback_days=10), "deal_id"
    ) == [(1,), (2,)]


def test_microbatch_respects_begin_lookback_and_backfill_in_any_year(
    spark, tmp_path, warehouse
):
    created_and_loaded = [
        ("01", "01"),
        ("02", "02"),
        ("03", "20"),
        ("04", "20"),
        ("05", "20"),
    ]
    rows = [
        prescription(n, f"2025-02-{loaded}", created_at=f"2025-02-{created}")
        for n, (created, loaded) in enumerate(created_and_loaded, 1)
    ]
    args = spark, write_raw_tables(tmp_path, raw_prescriptions=rows), warehouse
    options = {"schedule": until("2025-02-10", "2025-03-01"), "begin": date(2025, 2, 2)}
    result = inc_microbatch_backfill(*args, **options, lookback_days=5)
    assert collect_sorted_rows(result, "prescription_id", "run_no") == [(2, 1), (5, 2)]
    result = inc_microbatch_backfill(*args, **options, backfill=[date(2025, 2, 3)] * 2)
    assert collect_sorted_rows(result, "prescription_id", "run_no") == [
        (2, 1),
        (3, 3),
        (5, 2),
    ]


def test_daily_snapshot_resumes_from_stored_day_and_applies_late_data(
    spark, tmp_path, warehouse
):
    batches = [
        [*(deal(n, "2024-01-05", stage_id=1) for n in (1, 2)), deal(3, "2024-01-01")],
        [
            deal(1, "2024-01-06", "2024-01-11", stage_id=2),
            deal(2, "2024-01-04", "2024-01-11"),
        ],
    ]
    for day, rows in zip([date(2024, 1, 10), date(2024, 1, 11)], batches):
        write_raw_file(tmp_path / f"raw_deals.parquet/{day}.parquet", "raw_deals", rows)
        result = fct_deal_daily(spark, str(tmp_path), warehouse, [(day, day)])
    stages = [
        stage
        for _, _, stage in collect_sorted_rows(
            result, "snapshot_date", "deal_id", "stage_id"
        )
    ]
    assert stages == [1, 1, None, 2, 1, None]


def test_export_writes_to_output_path_without_excluded_columns(spark, tmp_path):
    deals = [deal(n, "2024-01-01", amount="2") for n in (1, 2)]
    source_dir = write_raw_tables(tmp_path, raw_deals=deals)
    excluded = [
        "contact_id",
        "stage_id",
        "close_date",
        "created_at",
        "updated_at",
        "_loaded_at",
    ]
    deal_filtered_export(
        spark, source_dir, str(tmp_path / "out"), "deal_id = 2", excluded
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (2, None, 2.0)
    ]


@pytest.mark.parametrize(("max_orphan_pct", "status"), [(49, "warn"), (50, "pass")])
def test_orphan_check_respects_filter_and_threshold(
    spark, tmp_path, max_orphan_pct, status
):
    deals = [deal(n, "2024-01-01", contact_id=n) for n in (1, 2, 3)]
    source_dir = write_raw_tables(
        tmp_path, raw_deals=deals, raw_contacts=[contact(1, "2024-01-01")]
    )
    report = dq_orphan_tolerance(spark, source_dir, "contact_id < 3", max_orphan_pct)
    assert collect_sorted_rows(
        report.where("checked_rows > 0"), "checked_rows", "status"
    ) == [(2, status)]


def test_patients_as_of_returns_version_valid_at_timestamp(spark, tmp_path):
    updates = [
        contact(1, f"2024-0{month}-01", pipeline_stage_id=month) for month in (1, 2, 3)
    ]
    source_dir = write_raw_tables(tmp_path, raw_contacts=updates)
    patients = patients_as_of(spark, source_dir, datetime(2024, 2, 1))
    assert collect_sorted_rows(patients, "pipeline_stage_id", "valid_to") == [
        (2, at("2024-03-01"))
    ]


def test_pivot_column_map_and_mart_test_results_are_persisted(
    spark, tmp_path, warehouse
):
    source_dir = write_raw_tables(
        tmp_path,
        raw_prescriptions=[
            prescription(1, "2024-01-01", owner_id=1, medication_type="Eye drops")
        ],
        raw_stages=[
            {"stage_id": n, "sort_order": n, "stage_name": name}
            for n, name in enumerate([None, "demo", "demo"])
        ],
    )
    pivot_discovered_values(spark, source_dir, warehouse)
    assert collect_sorted_rows(warehouse.table(MEDICATION_LEGEND).read()) == [
        ("v1_eye_drops", "Eye drops")
    ]
    mrt_deals_funnel(spark, source_dir, warehouse)
    results = warehouse.table(results_spec("mrt_deals_funnel")).read()
    assert collect_sorted_rows(results, "test", "status") == [
        ("not_null", "error"),
        ("unique", "warn"),
    ]


def test_ticket_suite_raises_only_on_error_and_stores_tolerated_rows(
    spark, tmp_path, warehouse
):
    tickets = [
        make_ticket(n, "2024-01-01", subject="", contact_id=404) for n in range(3)
    ]
    args = spark, write_raw_tables(tmp_path, raw_tickets=tickets), warehouse
    report = ticket_test_suite(
        *args, 2, 3, {"contact_id": {"warn_above": 3}}, stop_on_error=True
    )
    failed = collect_sorted_rows(
        report.where("failures > 0"), "column_name", "status", "build_allowed"
    )
    assert failed == [("contact_id", "pass", True), ("created_at", "warn", True)]
    with pytest.raises(DataTestError, match=r"failed relationships\(contact_id\)$"):
        ticket_test_suite(
            *args, 0, 2, {"created_at": {"error_above": None}}, stop_on_error=True
        )
    assert warehouse.table(failures_spec("tickets")).read().count() == 6


def test_trial_refresh_is_idempotent_and_leaves_production_unchanged(
    spark, tmp_path, warehouse
):
    contacts = [contact(1, "2024-01-01"), contact(1, "2024-08-01")]
    deals = [
        deal(n, "2024-09-01", contact_id=1, created_at=f"2024-0{n}-01") for n in (2, 9)
    ]
    source_dir = write_raw_tables(tmp_path, raw_contacts=contacts, raw_deals=deals)
    versions = []
    for _ in range(2):
        assert collect_sorted_rows(
            snap_refresh_impact(spark, source_dir, warehouse), "deal_id"
        ) == [(2,)]
        versions.append(
            [warehouse.table(s).version for s in (SNAP_PATIENTS, VERSIONED_DEALS)]
        )
    assert versions[0] == versions[1]
    assert warehouse.table(SNAP_PATIENTS).read().count() == 2


def test_rejected_schema_change_leaves_table_unchanged(spark, tmp_path, warehouse):
    source_dir = write_raw_tables(
        tmp_path, raw_tickets=[make_ticket(n, f"2024-{n:02}-01") for n in (9, 11)]
    )
    with pytest.raises(SchemaChangeError):
        inc_schema_strategies(
            spark, source_dir, warehouse, on_overwrite=OnSchemaChange.FAIL
        )
    assert [
        warehouse.table(s).read().count() for s in TICKETS_BY_STRATEGY.values()
    ] == [2, 2, 1]
    assert inc_schema_strategies(spark, source_dir, warehouse).count() == 6


def test_catalog_source_can_be_repointed_by_alias(spark, tmp_path, warehouse):
    old = [contact(1, "2024-03-10 02:30"), contact(2, "2024-03-10 02:30")]
    new = [
        contact(1, "2024-01-01", "2024-05-01"),
        *(contact(n, "2024-05-01") for n in (2, 3)),
    ]
    schema = f"{warehouse.prefix}landing"
    spark.sql(f"CREATE SCHEMA {schema}")
    for table, source, rows in [
        ("v1", "raw_contacts", old),
        ("v2", "raw_contacts", old + new),
        (
            "raw_prescriptions",
            "raw_prescriptions",
            [prescription(1, "2024-01-01", contact_id=2)],
        ),
    ]:
        write_raw_file(tmp_path / table / "0.parquet", source, rows)
        spark.catalog.createTable(f"{schema}.{table}", str(tmp_path / table), "parquet")

    with pytest.raises(MissingSourceError, match="v3"):
        refresh_patient_mart(spark, f"catalog:{schema}?raw_contacts=v3", warehouse)
    assert not list_files(warehouse.root, "*")
    for source in (f"catalog:{schema}?raw_contacts={alias}" for alias in ("v1", "v2")):
        mart = refresh_patient_mart(spark, source, warehouse)
    assert collect_sorted_rows(mart.drop("email")) == [
        (1, at("2024-03-10 02:30"), "kept", 0),
        (2, at("2024-05-01"), "updated", 1),
        (3, at("2024-05-01"), "inserted", 0),
    ]
    staged = STG_CONTACTS.publish(crm_sources(spark, source), warehouse)
    assert collect_sorted_rows(
        spark.table(warehouse.relation(STG_CONTACTS.spec).sql_name)
    ) == collect_sorted_rows(staged)
