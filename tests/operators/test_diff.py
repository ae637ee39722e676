import pytest

from sparkmart.operators.diff import (
    compute_column_match_stats,
    compare_by_key,
    table_diff,
)
from sparkmart.operators.ranking import latest_per_key
from tests.support import get_final_plan, collect_sorted_rows

SCHEMA = "id int, name string, size int"


@pytest.fixture
def versions(frame):
    old_df = frame(SCHEMA, (0, "same", None), (1, None, 1), (2, "x", 2), (3, "gone", 3))
    new_df = frame(SCHEMA, (0, "same", None), (1, "", 9), (2, None, 2), (4, None, None))
    return old_df, new_df


def test_diff_reports_changes_and_distinguishes_null_from_empty_string(versions):
    changes_df = table_diff(*versions, ["id"], ["name", "size"])
    assert collect_sorted_rows(changes_df, "id", "change", "changed_columns") == [
        (1, "changed", "name,size"),
        (2, "changed", "name"),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_match_stats_count_each_key_once_per_column(versions):
    assert collect_sorted_rows(
        compute_column_match_stats(*versions, ["id"], ["name", "size"])
    ) == [
        ("name", 1, 0, 1, 1, 1, 1, 1 / 3),
        ("size", 2, 1, 0, 0, 1, 1, 2 / 3),
    ]


def test_null_keys_match_when_enabled(frame):
    df = frame(SCHEMA, (None, "same", None))
    compared_df = compare_by_key(df, df, ["id"], ["name", "size"], match_null_keys=True)
    assert collect_sorted_rows(compared_df, "id", "change") == [(None, "unchanged")]


def test_diff_reuses_shuffles_from_latest_per_key(versions):
    old_df, new_df = (latest_per_key(df, ["id"], ["size"]) for df in versions)
    assert (
        get_final_plan(table_diff(old_df, new_df, ["id"], ["name"])).count("Exchange ")
        == 2
    )
