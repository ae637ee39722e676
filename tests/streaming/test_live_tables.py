"""Test streaming jobs with edge-case batches, restarts and a replay of the last batch."""

from datetime import date
from decimal import Decimal

import pytest

from sparkmart.plans.streams import live
from sparkmart.plans.tables.silver import dim_patient
from sparkmart.streaming import tables
from sparkmart.streaming.bronze import get_bronze_dir
from sparkmart.streaming.feed import Feed
from tests.raw_tables import contact, deal, prescription, make_ticket, write_raw_file
from tests.support import at, list_files, collect_sorted_rows


@pytest.fixture
def stream(spark, tmp_path, warehouse):
    """Run a job after each batch, then rerun it as if it crashed before its checkpoint commit."""

    def run_with_replay(job, source, *batches):
        for batch_id, records in enumerate(batches):
            write_raw_file(
                tmp_path / f"{source}.parquet/{batch_id}.parquet", source, records
            )
            rows_before_replay = collect_sorted_rows(
                job(spark, str(tmp_path), warehouse)
            )
        last_commit_files = list_files(warehouse.root, f"commits/*{len(batches) - 1}*")
        assert last_commit_files
        for path in last_commit_files:
            path.unlink()
        replayed_df = job(spark, str(tmp_path), warehouse)
        assert collect_sorted_rows(replayed_df) == rows_before_replay
        return replayed_df

    return run_with_replay


def test_bronze_ingests_exactly_once_and_preserves_source_duplicates(stream):
    duplicate = prescription(1, "2024-01-01 23:59")
    next_day_record = prescription(2, "2024-01-02")
    bronze_df = stream(
        live.stream_bronze_ingest,
        "raw_prescriptions",
        [duplicate, duplicate],
        [duplicate, next_day_record],
    )
    expected = [*[(1, date(2024, 1, 1))] * 3, (2, date(2024, 1, 2))]
    assert collect_sorted_rows(bronze_df, "prescription_id", "load_date") == expected
    assert dict(bronze_df.dtypes)["_loaded_at"] == "timestamp_ntz"


def test_batch_jobs_can_read_bronze_tables(spark, awkward_dir, warehouse):
    for _ in range(2):
        live.stream_bronze_ingest(spark, awkward_dir, warehouse, source="raw_contacts")
    patients_df = dim_patient(spark, get_bronze_dir(warehouse))
    assert collect_sorted_rows(patients_df) == collect_sorted_rows(
        dim_patient(spark, awkward_dir)
    )


def test_deal_upsert_ignores_stale_updates(stream):
    first_batch = [deal(1, "2024-02-01"), deal(2, "2024-02-01", amount="1")]
    second_batch = [
        deal(1, "2024-01-01", "2024-03-01", amount="9"),
        deal(2, "2024-02-01", "2024-03-01", amount="2"),
    ]
    deals_df = stream(live.stream_deal_upsert, "raw_deals", first_batch, second_batch)
    assert collect_sorted_rows(deals_df, "deal_id", "amount") == [(1, None), (2, 2.0)]


def test_late_contact_update_is_inserted_into_scd2_history(stream):
    first_batch = [
        contact(1, "2024-01-01", email="a"),
        contact(1, "2024-03-01", email="a"),
    ]
    late_batch = [contact(1, "2024-02-01", "2024-04-01", email="b")]
    history_df = stream(
        live.stream_contact_scd2, "raw_contacts", first_batch, late_batch
    )
    assert collect_sorted_rows(
        history_df, "valid_from", "valid_to", "email", "is_current"
    ) == [
        (at("2024-01-01"), at("2024-02-01"), "a", False),
        (at("2024-02-01"), at("2024-03-01"), "b", False),
        (at("2024-03-01"), None, "a", True),
    ]


def test_date_correction_moves_revenue_and_removes_empty_day(stream, tmp_path):
    product = {"product_id": 1, "price": 2.5, "_loaded_at": "2024-01-01"}
    write_raw_file(tmp_path / "raw_products.parquet", "raw_products", [product])

    def make_sale(loaded_at, day, quantity):
        return prescription(
            1, loaded_at, product_id=1, prescription_date=day, quantity=quantity
        )

    batches = [
        [make_sale("2024-02-02", "2024-01-01", 1), prescription(2, "2024-02-02")],
        [make_sale("2024-02-01", "2024-01-09", 9)],
        [make_sale("2024-02-03", "2024-01-02", 4)],
    ]
    revenue_df = stream(live.stream_daily_revenue, "raw_prescriptions", *batches)
    assert collect_sorted_rows(revenue_df) == [(date(2024, 1, 2), 1, Decimal("10.00"))]


def test_ticket_update_deduplication_keeps_first_arrival(stream):
    first_batch = [make_ticket(1, "2024-01-01", "2024-01-04", stage_id=1)] * 2
    second_batch = [
        make_ticket(2, "2024-01-01", "2024-01-04 00:00:00.000001", stage_id=2),
        make_ticket(1, "2024-01-01", "2030-01-01", stage_id=9),
    ]
    updates_df = stream(
        live.stream_ticket_late_rows, "raw_tickets", first_batch, second_batch
    )
    assert collect_sorted_rows(updates_df, "ticket_id", "stage_id", "route") == [
        (1, 1, "main"),
        (2, 2, "late"),
    ]


def test_processing_time_trigger_picks_up_new_files(tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = tables.upsert_deals(
        Feed(str(landing_dir), 1, interval="100 milliseconds"), warehouse
    )
    try:
        for deal_id in (1, 2):
            write_raw_file(
                tmp_path / "draft", "raw_deals", [deal(deal_id, "2024-01-01")]
            )
            (tmp_path / "draft").rename(landing_dir / f"{deal_id}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    table = warehouse.table(tables.LIVE_DEALS)
    assert (table.version.number, table.read().count()) == (2, 2)
