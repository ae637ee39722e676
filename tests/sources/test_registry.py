import pytest

from sparkmart.models.staging import STG_DEALS
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.registry import Sources, SourceTable, UndeclaredSourceError
from tests.raw_tables import deal, write_raw_file, write_raw_tables
from tests.support import at, collect_sorted_rows, count_scanned_rows


def test_reading_undeclared_source_raises(spark, empty_dir):
    with pytest.raises(UndeclaredSourceError, match="raw_invoices"):
        crm_sources(spark, empty_dir).read("raw_invoices")


def test_load_window_includes_start_and_excludes_end(spark, tmp_path):
    deals = [deal(n, f"2024-01-0{n}") for n in (1, 2, 3)]
    sources = crm_sources(spark, write_raw_tables(tmp_path, raw_deals=deals))
    window = sources.loaded_between(at("2024-01-02"), at("2024-01-03"))
    assert collect_sorted_rows(window.read("raw_deals"), "deal_id", "_loaded_at") == [
        (2, at("2024-01-02"))
    ]
    assert sources.newest_load(["raw_deals", "raw_contacts"]) == at("2024-01-03")
    assert sources.newest_load(["raw_contacts"]) is None


def test_load_window_prunes_daily_partitions(spark, tmp_path, warehouse):
    files = {
        n: tmp_path / f"raw_deals.parquet/load_date=2024-01-0{n}/a.parquet"
        for n in (1, 2, 3)
    }
    for n, path in files.items():
        write_raw_file(path, "raw_deals", [deal(n, f"2024-01-0{n} 01:00")])
    sources = crm_sources(spark, tmp_path)
    STG_DEALS.publish(sources, warehouse)
    assert spark.table(warehouse.relation(STG_DEALS.spec).sql_name).count() == 3

    # Corrupt the other days' files so the scan fails unless their partitions are pruned.
    for n in (1, 3):
        files[n].write_text("not parquet")
    df = sources.loaded_between(at("2024-01-02"), at("2024-01-02 12:00")).read(
        "raw_deals"
    )
    assert collect_sorted_rows(df, "deal_id") == [(2,)]
    assert "load_date" not in df.columns


def test_load_date_column_enables_data_skipping(spark, tmp_path):
    dates_df = spark.range(3, numPartitions=3).selectExpr(
        "DATE '2024-01-01' + int(id) AS load_date"
    )
    loads_df = dates_df.selectExpr(
        "*", "CAST(load_date AS TIMESTAMP_NTZ) AS _loaded_at"
    )
    loads_df.write.parquet(str(tmp_path / "raw_deals.parquet"))
    batch_df = (
        crm_sources(spark, tmp_path)
        .loaded_between(at("2024-01-03"), None)
        .read("raw_deals")
    )
    assert batch_df.count() == count_scanned_rows(batch_df) == 1


def test_load_window_skips_files_without_load_date_column(spark, tmp_path):
    source_dir = tmp_path / "ann's tables"
    for minute in range(40):
        path = source_dir / f"raw_deals.parquet/{minute}.parquet"
        write_raw_file(path, "raw_deals", [deal(minute, f"2024-01-01 00:{minute:02}")])
    sources = crm_sources(spark, source_dir)
    batch_df = sources.loaded_between(at("2024-01-01 00:38"), None).read("raw_deals")
    assert collect_sorted_rows(batch_df, "deal_id") == [(38,), (39,)]
    assert count_scanned_rows(batch_df) == 2
    assert sources.loaded_between(at("2025-01-01"), None).read("raw_deals").count() == 0


def test_source_supports_non_parquet_formats(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("code\n01\n")
    codes = SourceTable(
        "codes", "code string", file_format="csv", options={"header": "true"}
    )
    assert collect_sorted_rows(
        Sources(spark, str(tmp_path), {"codes": codes}).read("codes")
    ) == [("01",)]
