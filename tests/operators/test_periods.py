from datetime import date

from sparkmart.operators.periods import (
    build_daily_snapshots,
    date_spine,
    count_open_items_per_day,
    build_snapshots_as_of,
)
from tests.support import at, collect_sorted_rows

LOG_SCHEMA = "id int, edited timestamp, stage string"


def january(day):
    return date(2024, 1, day)


def test_date_spine_includes_both_bounds_and_leap_days(spark):
    assert date_spine(spark, date(2024, 2, 28), date(2024, 3, 1), "day").count() == 3
    assert (
        date_spine(
            spark, january(1), date(2025, 1, 1), "quarter", grain="quarter"
        ).count()
        == 5
    )
    assert date_spine(spark, january(2), january(1), "day").count() == 0


def test_daily_snapshots_assign_midnight_update_to_new_day(frame):
    change_log = frame(
        LOG_SCHEMA,
        (1, at("2020-05-05"), "old"),
        (1, at("2024-01-02 00:00"), "brief"),
        (1, at("2024-01-02 23:59:59.999999"), None),
        (1, at("2024-01-04 00:00"), "too late"),
        (2, at("2024-01-03 12:00"), "new"),
    )
    snapshots = build_daily_snapshots(
        change_log, ["id"], ["edited"], january(1), january(3)
    )
    assert collect_sorted_rows(snapshots, "id", "snapshot_date", "stage") == [
        (1, january(1), "old"),
        (1, january(2), None),
        (1, january(3), None),
        (2, january(3), "new"),
    ]


def test_as_of_snapshots_include_update_at_exact_timestamp(frame):
    change_log = frame(
        LOG_SCHEMA,
        (1, at("2024-01-02"), "a"),
        (1, at("2024-01-03 00:00:00.000001"), "b"),
    )
    timestamps = [at(f"2024-01-0{day}") for day in (4, 1, 3, 2)]
    snapshots = collect_sorted_rows(
        build_snapshots_as_of(change_log, ["id"], ["edited"], timestamps),
        "as_of",
        "stage",
    )
    assert [(as_of.day, stage) for as_of, stage in snapshots] == [
        (2, "a"),
        (3, "a"),
        (4, "b"),
    ]


def test_reopened_item_counts_as_open(frame):
    change_log = frame(
        "id int, edited timestamp, closed boolean",
        (1, at("2023-12-01"), False),
        (1, at("2024-01-02"), True),
        (1, at("2024-01-04"), False),
        (2, at("2024-01-03 08:00"), True),
        (2, at("2024-01-03 09:00"), False),
        (2, at("2024-01-05"), None),
    )
    daily = count_open_items_per_day(
        change_log, ["id"], "edited", "closed", january(1), january(5)
    )
    assert [counts for _, *counts in collect_sorted_rows(daily)] == [
        [1, 0],
        [0, 0],
        [1, 1],
        [2, 2],
        [1, 1],
    ]
