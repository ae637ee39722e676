"""Each data quality check must report exactly the violations seeded in a synthetic table."""

import random

import pytest
from pyspark.sql import functions as F

from sparkmart.operators.frames import literal_frame
from sparkmart.quality import checks
from sparkmart.quality.finders import find_gaps_and_overlaps, find_orphans_by_column
from sparkmart.quality.suite import Suite, summarize
from tests.support import (
    FINE_GRAINED_SPLITTING,
    at,
    get_final_plan,
    collect_sorted_rows,
)

NOW = at("2025-01-01")
SCHEMA = "id int, parent int, code string, n int, seen timestamp, is_current boolean"
ROWS = [
    (1, 1, "a", 1, NOW, True),
    (1, 9, "a\n", 0, at("2025-01-01 00:00:00.000001"), True),
    (1, 9, "", -5, None, False),
    (2, -1, None, 10, None, True),
    (None, None, "A", 11, None, None),
    (None, None, None, None, None, False),
]


def is_even(column):
    """Build a custom row check that fails on odd values."""
    return checks.RowCheck(
        test="is_even", column=column, fails=lambda: F.col(column) % 2 != 0
    )


CASES = {
    "nulls but not empty text": (checks.not_null("code"), 2),
    "nulls among current rows": (checks.not_null_where("code", "is_current"), 1),
    "rows with any null, once": (checks.no_nulls_in_columns(["id", "code"]), 3),
    "unlisted values": (checks.accepted_values("code", ["a"]), 3),
    "all values listed": (checks.accepted_values("id", [1, 2]), 0),
    "false but not null": (checks.expression_is_true("positive", "n > 0"), 2),
    "outside inclusive bounds": (checks.values_between("n", 0, 10), 2),
    "pairs with one null": (checks.pair_equal("id", "n"), 4),
    "whole text must match": (checks.matches_pattern("code", "a|A"), 2),
    "strictly later": (checks.not_in_future("seen", NOW), 1),
    "repeated values, not rows": (checks.unique("id"), 1),
    "repeated combinations": (checks.unique("id", "parent"), 1),
    "distinct combinations": (checks.unique("id", "n"), 0),
    "orphan rows": (checks.relationships("parent", "parents", "key"), 3),
    "the unknown member": (
        checks.relationships("parent", "parents", "key", exempt=[-1]),
        2,
    ),
    "too many unresolved": (checks.mostly_resolved("id", "parents", 49.9, "key"), 1),
    "unresolved at the limit": (checks.mostly_resolved("id", "parents", 50, "key"), 0),
    "two current rows": (checks.one_current_row("id"), 1),
    "one current row": (checks.one_current_row("parent"), 0),
    "negative groups": (
        checks.group_rule("net", ["id"], {"net": "sum(n)"}, "net >= 0"),
        1,
    ),
    "count at both bounds": (checks.row_count_between(6, 6), 0),
    "too many rows": (checks.row_count_between(None, 5), 1),
    "too few rows": (checks.at_least_n_rows(7), 1),
    "other count": (checks.equal_row_count("parents"), 1),
    "same count": (checks.equal_row_count("twin"), 0),
    "right type": (checks.has_type("seen", "timestamp_ltz"), 0),
    "zone matters": (checks.has_type("seen", "timestamp_ntz"), 1),
    "own test": (is_even("n"), 3),
}


@pytest.fixture(scope="module")
def failures(spark):
    df = literal_frame(spark, ROWS, SCHEMA)
    tables = {
        "parents": literal_frame(spark, [(1,), (1,), (None,)], "key int"),
        "twin": df,
    }
    suite = Suite(
        "t", df, [check.named(case) for case, (check, _) in CASES.items()], tables
    )
    return dict(collect_sorted_rows(summarize([suite]), "test", "failures"))


@pytest.mark.parametrize("case", CASES)
def test_check_reports_expected_failure_count(failures, case):
    assert failures[case] == CASES[case][1]


def test_orphan_counts_are_partially_aggregated_before_single_shuffle(frame):
    child_df = frame("a int, b int", (1, 1), (2, 1), (2, None), (2, 5))
    parents = {
        "a": frame("id int", (1,), (1,), (7,), (None,)),
        "b": frame("id int", (5,)),
    }
    orphans_df = find_orphans_by_column(child_df, parents)
    assert collect_sorted_rows(orphans_df) == [("a", 2, 3), ("b", 1, 2)]
    _, pre_shuffle_plan = get_final_plan(orphans_df).split("Exchange ")
    assert "partial_count" in pre_shuffle_plan


def test_detects_gaps_overlaps_and_empty_intervals(frame):
    history_df = frame(
        "id string, valid_from int, valid_to int",
        *[("sound", 1, 2), ("sound", 2, None), ("ended", 1, 2), ("empty", 2, 2)],
        *[("gap", 1, 2), ("gap", 3, None), ("overlap", 1, 5), ("overlap", 3, None)],
        *[("never closed", 1, None), ("never closed", 2, None)],
    )
    assert collect_sorted_rows(find_gaps_and_overlaps(history_df, ["id"])) == [
        ("empty", "empty", 2, 2),
        ("gap", "gap", 2, 3),
        ("never closed", "overlap", 2, None),
        ("overlap", "overlap", 3, 5),
    ]
    assert (
        checks.sound_intervals("id", allow_gaps=True).find(history_df, {}).count() == 3
    )


def test_version_is_compared_with_all_earlier_non_empty_versions(frame):
    history_df = frame(
        "id int, valid_from int, valid_to int",
        *[
            (1, 1, None),
            (1, 2, 3),
            (1, 5, 6),
            (2, 1, 2),
            (2, 2, 2),
            (2, 9, None),
            (2, None, 4),
        ],
    )
    assert collect_sorted_rows(find_gaps_and_overlaps(history_df, ["id"])) == [
        (1, "overlap", 2, 3),
        (1, "overlap", 5, 6),
        (2, "empty", None, 4),
        (2, "empty", 2, 2),
        (2, "gap", 2, 9),
    ]


def test_gaps_and_overlaps_match_brute_force_with_skewed_key(frame):
    rng, versions = random.Random(3), []
    for key in [0] * 200 + rng.choices(range(1, 20), k=150):
        start = rng.randrange(40 if key else 900)
        is_open = rng.random() < 0.1 and (key or start > 800)
        versions.append(
            (key, start, None if is_open else start + rng.randrange(-1, 12))
        )
    history_df = frame("id int, valid_from int, valid_to int", *versions)
    violations_df = find_gaps_and_overlaps(history_df, ["id"], FINE_GRAINED_SPLITTING)
    assert "_slice" in get_final_plan(violations_df)

    expected = set()
    for key in range(20):
        intervals = [
            range(start, 999 if end is None else end)
            for k, start, end in versions
            if k == key
        ]
        coverage = [
            sum(point in interval for interval in intervals) for point in range(999)
        ]
        for point, count in enumerate(coverage):
            if count > 1 or (
                count == 0 and any(coverage[:point]) and any(coverage[point:])
            ):
                expected.add((key, "overlap" if count else "gap", point))
    actual = collect_sorted_rows(violations_df.where("fault != 'empty'"))
    assert {
        (k, kind, n) for k, kind, start, end in actual for n in range(start, end or 999)
    } == expected
