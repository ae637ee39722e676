import csv

import pytest

from sparkmart import TableSpec
from sparkmart.operators.schema_change import SchemaChangeError
from sparkmart.plans.ingest.csv_files import load_lookups
from sparkmart.sources.seeds import load_seed, read_seed
from tests.support import sort_rows, collect_sorted_rows, visible_rows


def write_csv(path, *rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    return str(path)


def test_strings_are_preserved_and_only_empty_fields_are_null(spark, tmp_path):
    values = [
        "01",
        " padded ",
        'a, "b"',
        '"',
        "a\nb",
        "a\r\nb",
        "c\r",
        "\\",
        "Žü😀",
        "#",
        "null",
    ]
    rows = [(value, value) for value in values]
    path = write_csv(tmp_path / "seed.csv", ("code", "label"), *rows, ("x", ""))
    seed_df = read_seed(spark, path, "code string, label string")
    assert collect_sorted_rows(seed_df) == sort_rows([*rows, ("x", None)])


def test_reads_seed_with_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "seed.csv").write_bytes("code,flag\r\n01,true\r\n".encode("utf-8-sig"))
    seed_df = read_seed(spark, str(tmp_path / "seed.csv"), "code string, flag boolean")
    assert collect_sorted_rows(seed_df) == [("01", True)]


class TestReload:
    @pytest.fixture
    def table(self, warehouse, tmp_path):
        table = warehouse.table(TableSpec("lookup"))
        load_seed(table, write_csv(tmp_path / "first.csv", ["code"], [1]), "code int")
        return table

    def test_replaces_existing_rows(self, table, tmp_path):
        load_seed(table, write_csv(tmp_path / "next.csv", ["code"], [2]), "code int")
        assert visible_rows(table) == [(2,)]

    @pytest.mark.parametrize(
        "rows", [(["code"], ["x"]), (["other"], [2]), (["code", "b"], [2, 3])]
    )
    def test_schema_mismatch_leaves_table_unchanged(self, table, tmp_path, rows):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            load_seed(table, write_csv(tmp_path / "next.csv", *rows), "code int")
        assert visible_rows(table) == [(1,)]

    def test_schema_change_requires_full_refresh(self, table, tmp_path):
        path = write_csv(tmp_path / "next.csv", ["code", "label"], [2, "two"])
        with pytest.raises(SchemaChangeError, match="new column label"):
            load_seed(table, path, "code int, label string")
        load_seed(table, path, "code int, label string", full_refresh=True)
        assert visible_rows(table) == [(2, "two")]


def test_load_lookups_returns_both_lookups_in_common_schema(spark, tmp_path):
    write_csv(
        tmp_path / "country_codes.csv",
        ["country_code", "country_name", "region"],
        "0NR",
    )
    header = ["category_code", "category_label", "is_prescription_required"]
    write_csv(tmp_path / "product_categories.csv", header, ["007", "Pills", "true"])
    assert collect_sorted_rows(load_lookups(spark, str(tmp_path))) == [
        ("country_codes", "0", "N", "R", None),
        ("product_categories", "007", "Pills", None, True),
    ]
