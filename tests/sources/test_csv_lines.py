"""Tests for CSV line parsing. The malformed lines are synthetic."""

import itertools
from datetime import date

import pytest

from sparkmart.plans.ingest.csv_files import REJECTED_LINES, prescription_csv_load
from sparkmart.sources.csv_lines import parse_lines, split_lines, cast_fields_strict
from tests.support import at, collect_sorted_rows, run_sql


@pytest.fixture
def parse(frame):
    """Return a parser that maps each non-skipped line to its rejection reason or parsed values."""

    def parse_to_dict(schema, lines, required=()):
        parsed_df = parse_lines(
            frame("line string", *zip(lines)), "line", schema, required
        )
        return {
            line: reason or tuple(values)
            for line, *values, reason in collect_sorted_rows(parsed_df)
        }

    return parse_to_dict


def parse_csv_line_reference(line):
    """Split a CSV line into fields with a state machine. Return ``None`` for invalid quoting."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character if state == "quoted" else ""
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def test_all_short_lines_match_reference_parser(parse):
    def get_expected_result(line):
        fields = parse_csv_line_reference(line)
        if fields is None:
            return "misplaced or open quote"
        return (
            tuple(field or None for field in fields)
            if len(fields) == 2
            else "not 2 fields"
        )

    lines = [
        "".join(chars)
        for n in range(1, 9)
        for chars in itertools.product('x,"', repeat=n)
    ]
    assert parse("a string, b string", lines) == {
        line: get_expected_result(line) for line in lines
    }


def test_skips_headers_and_empty_lines_and_validates_required_fields(parse):
    parsed = parse(
        "id int, note string", ["", "id,note", ",x", '"1", x '], required=["id"]
    )
    assert parsed == {",x": "id is missing", '"1", x ': (1, " x ")}


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "int",
            {"+7": 7, "-2147483648": -(2**31)},
            ["2147483648", " 1", "1.0", "one", "١"],
        ),
        ("double", {"-0.50": -0.5}, ["NaN", "1e3", ".5", "1d"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-01-01 x"],
        ),
        (
            "timestamp",
            {"2024-03-10 02:30:00": at("2024-03-10 02:30")},
            [
                "2024-01-01 24:00:00",
                "2024-01-01T00:00:00",
                "2024-01-01",
                "2024-04-31 00:00:00",
            ],
        ),
    ],
)
def test_accepts_only_valid_values_in_expected_format(parse, data_type, good, bad):
    expected = {text: (value,) for text, value in good.items()}
    expected |= dict.fromkeys(bad, f"x is no {data_type}")
    assert parse(f"x {data_type}", expected) == expected


def test_long_field_is_not_truncated(parse):
    note = 'a "quoted", word ' * 50_000
    line = '1,"' + note.replace('"', '""') + '"'
    many_fields = '"x",' * 100_000
    parsed = parse("id int, note string", [line, many_fields])
    assert parsed == {line: (1, note), many_fields: "not 2 fields"}


def test_each_record_is_accepted_or_rejected_once_after_reload(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        accepted_df = prescription_csv_load(spark, awkward_dir, warehouse)
    rejected_df = warehouse.table(REJECTED_LINES).read().dropna()
    records_sql = (
        "FROM prescription_csv WHERE line <> '' AND line NOT LIKE 'prescription_id,%'"
    )
    stored_ids = sorted(
        collect_sorted_rows(accepted_df, "line_id")
        + collect_sorted_rows(rejected_df, "line_id")
    )
    assert [n for (n,) in stored_ids] == run_sql(awkward_dir, records_sql)[
        "line_id"
    ].to_pylist()


@pytest.mark.parametrize("line", ["1e3,2024-03-10 02:30:00", "1,2024-03-10T02:30:00"])
def test_strict_cast_rejects_values_accepted_by_default_cast(frame, line):
    def parse_strict(text):
        schema = "dose double, at timestamp_ltz"
        split_df = split_lines(frame("line string", (text,)), "line", schema)
        return collect_sorted_rows(split_df.select(*cast_fields_strict(schema)))

    assert parse_strict('"",2024-03-10 02:30:00') == [(None, at("2024-03-10 02:30"))]
    with pytest.raises(Exception, match="cannot read as"):
        parse_strict(line)
