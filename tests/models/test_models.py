"""Test model logic on small handwritten inputs, and the conventions every model must follow."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest

from sparkmart.models import dimensions, facts, marts
from sparkmart.models.model import Layer, Model, with_descendants
from sparkmart.models.project import ALL_MODELS, SILVER
from sparkmart.models.staging import STG_CONTACTS, STG_DEALS
from sparkmart.sources.crm import crm_sources
from tests.raw_tables import contact, deal, prescription, make_ticket, write_raw_tables
from tests.support import at, list_files, get_final_plan, collect_sorted_rows

MODELS = {
    member.name: member
    for module in (dimensions, facts, marts)
    for member in vars(module).values()
    if isinstance(member, Model)
}


@pytest.fixture
def sources_with(spark, tmp_path):
    return lambda **tables: crm_sources(spark, write_raw_tables(tmp_path, **tables))


@pytest.mark.parametrize("name", MODELS)
def test_every_model_documents_its_grain_and_columns(spark, empty_dir, name):
    spec = MODELS[name].spec
    df = MODELS[name].compute(crm_sources(spark, empty_dir))
    assert spec.description.startswith("One row per")
    assert spec.key and {*spec.key, *spec.foreign_keys} <= set(df.columns)
    assert set(df.columns) <= set(spec.column_docs)
    pii_columns = set(
        spec.properties(df.columns).get("personal_data", "").split(",")
    ) - {""}
    assert {"email", "notes"} & set(df.columns) <= pii_columns <= set(df.columns)


def test_declared_check_counts_per_layer():
    check_counts = Counter(
        model.layer for model in ALL_MODELS for _ in model.spec.checks
    )
    assert check_counts == {Layer.STAGING: 14, Layer.SILVER: 32, Layer.GOLD: 6}


def test_reports_keys_missing_required_tests():
    assert all(model.spec.missing_tests() == [] for model in SILVER)
    assert replace(facts.FCT_DEAL.spec, checks=[]).missing_tests() == [
        ("deal_id", "not_null"),
        ("deal_id", "unique"),
        ("patient_key", "relationships"),
        ("pipeline_stage_key", "relationships"),
    ]


def test_finds_transitive_downstream_models():
    names = [model.name for model in with_descendants("stg_owners", ALL_MODELS)]
    assert names == [
        "stg_owners",
        "dim_doctor",
        "fct_prescription",
        "mrt_patient_prescriptions",
    ]


def test_staging_view_is_not_materialised(sources_with, warehouse):
    sources = sources_with(
        raw_contacts=[contact(1, "2024-03-10 02:30", country_code=" de ")] * 2
    )
    STG_CONTACTS.publish(sources, warehouse)
    view_df = warehouse.spark.table(warehouse.relation(STG_CONTACTS.spec).sql_name)
    assert (
        collect_sorted_rows(view_df, "country_code", "updated_at")
        == [("DE", at("2024-03-10 02:30"))] * 2
    )
    assert not list_files(warehouse.root)


def test_current_records_support_column_pruning(sources_with):
    deals_df = STG_DEALS.current(sources_with(raw_deals=[deal(1, "2024-01-01")]))
    assert "deal_name" not in get_final_plan(deals_df.select("amount"))


def test_deals_are_filtered_on_latest_amount(sources_with):
    amounts = {1: ["900", "n/a"], 2: ["-5", " 500 "], 3: ["900", "0"]}
    updates = [
        deal(deal_id, f"2024-01-0{day}", amount=amount)
        for deal_id, raw_amounts in amounts.items()
        for day, amount in enumerate(raw_amounts, start=1)
    ]
    sources = sources_with(raw_deals=updates)
    assert collect_sorted_rows(facts.FCT_DEAL.compute(sources), "deal_id") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        facts.FCT_DEAL.compute(sources, min_deal_amount=500), "deal_id"
    ) == [(2,)]


def test_sla_buckets_use_calendar_days(sources_with):
    resolved_times = [
        "2024-01-02 23:59",
        "2024-01-03",
        "2024-01-04 23:59",
        "2024-01-05",
        None,
    ]
    tickets = [
        make_ticket(n, "2024-02-01", created_at="2024-01-01 23:59", resolved_at=time)
        for n, time in enumerate(resolved_times)
    ]
    fact_df = facts.FCT_CS_TICKET.compute(sources_with(raw_tickets=tickets))
    buckets = [
        bucket for _, bucket in collect_sorted_rows(fact_df, "ticket_id", "sla_bucket")
    ]
    assert buckets == ["same_day", "on_time", "on_time", "breached", "breached"]


def test_revenue_rounds_price_to_cents_and_keeps_unmatched_rows(sources_with):
    products = [{"product_id": 1, "price": 1.005, "_loaded_at": "2024-01-01"}]
    returns = [prescription(n, "2024-01-01", product_id=n, quantity=-3) for n in (1, 2)]
    fact_df = facts.FCT_REVENUE.compute(
        sources_with(raw_products=products, raw_prescriptions=returns)
    )
    actual = collect_sorted_rows(
        fact_df.selectExpr("revenue", "product_key = '-1'", "doctor_key")
    )
    assert actual == [(None, True, "-1"), (Decimal("-3.03"), False, "-1")]


def test_model_accepts_mocked_upstream_models(spark, empty_dir, frame):
    patients = [(1, "DE"), (2, "DE"), (3, "FR")]
    mocks = {
        "country_codes": frame("country_code string", ("DE",), ("FR",), ("AT",)),
        "dim_patient": frame("patient_key int, country_code string", *patients),
        "fct_deal": frame(
            "patient_key int, amount double", (1, 0.1), (1, 0.2), (None, 9.0)
        ),
    }
    mart_df = marts.MRT_COUNTRY_SUMMARY.compute(crm_sources(spark, empty_dir), mocks)
    assert collect_sorted_rows(mart_df) == [
        ("AT", 0, 0, 0.0),
        ("DE", 2, 2, 0.3),
        ("FR", 1, 0, 0.0),
    ]
