import pytest

from sparkmart import TableSpec
from sparkmart.quality.checks import Severity, not_null, unique, values_between
from sparkmart.quality.contract import ColumnRule, Contract, ContractError
from sparkmart.quality.suite import Suite, failing_rows, summarize
from tests.support import list_files, get_final_plan, collect_sorted_rows


def test_status_follows_severity_and_thresholds(frame):
    error_check = not_null("id").with_severity(Severity.ERROR)
    cases = {
        "default of the suite": (not_null("id"), "warn"),
        "own severity": (error_check, "error"),
        "tolerated": (error_check.tolerating(warn_above=2, error_above=2), "pass"),
        "never an error": (error_check.tolerating(error_above=None), "warn"),
        "between the thresholds": (
            error_check.tolerating(warn_above=1, error_above=2),
            "warn",
        ),
    }
    checks = [check.named(name) for name, (check, _) in cases.items()]
    suite = Suite(
        "t", frame("id int", (None,), (None,)), checks, default_severity=Severity.WARN
    )
    statuses = dict(collect_sorted_rows(summarize([suite]), "test", "status"))
    assert statuses == {name: status for name, (_, status) in cases.items()}


def test_suite_rejects_duplicate_check_names(frame):
    with pytest.raises(ValueError, match="names of their own"):
        Suite(
            "t",
            frame("id int"),
            [values_between("id", 0, 1), values_between("id", 0, 2)],
        )


def test_row_checks_run_in_single_scan(spark):
    checks = [values_between("id", 0, limit).named(str(limit)) for limit in (1, 2, 9)]
    failures_df = failing_rows(spark.range(4), checks)
    assert collect_sorted_rows(failures_df, "test", "id") == [
        ("1", 2),
        ("1", 3),
        ("2", 3),
    ]
    assert get_final_plan(failures_df).count("Range (") == 1


def test_failures_include_failing_record_as_json(frame):
    df = frame("id int, name string", (1, None), (1, "x"))
    failures_df = Suite("t", df, [not_null("name"), unique("id")]).failures()
    assert collect_sorted_rows(failures_df, "test", "record") == [
        ("not_null", '{"id":1,"name":null}'),
        ("unique", '{"id":1,"row_count":2}'),
    ]


class TestContract:
    PROMISED = [ColumnRule("code", "string", not_null=True, max_length=2)]

    def test_lists_every_violation(self, frame):
        rules = [
            *self.PROMISED,
            ColumnRule("at", "timestamp_ntz"),
            ColumnRule("gone", "int"),
        ]
        codes = [None, "", "😀😀", "abc", "abcd"]
        df = frame(
            "code string, at timestamp, more int", *[(c, None, None) for c in codes]
        )
        assert collect_sorted_rows(Contract(rules).violations(df)) == [
            ("at", "wrong_type", None),
            ("code", "null_values", 1),
            ("code", "too_long", 2),
            ("gone", "missing", None),
            ("more", "extra", None),
        ]

    def test_violation_blocks_write(self, frame, warehouse):
        spec = TableSpec("t", contract=Contract(self.PROMISED))
        with pytest.raises(ContractError, match="code: too_long"):
            warehouse.publish(spec, frame("code string", ("abc",)))
        assert not list_files(warehouse.root, "*")
        assert collect_sorted_rows(
            warehouse.publish(spec, frame("code string", ("ab",)))
        ) == [("ab",)]

    def test_enforcement_can_be_disabled(self, frame, warehouse):
        spec = TableSpec("t", contract=Contract(self.PROMISED, enforced=False))
        assert collect_sorted_rows(
            warehouse.publish(spec, frame("other int", (1,)))
        ) == [(1,)]
