from pyspark.sql import functions as F

from sparkmart.operators import ranking
from tests.support import get_final_plan, collect_sorted_rows

LOG_SCHEMA = "id int, edited int, loaded int, value string"
ROWS = [
    (1, 1, 9, "late"),
    (1, 2, 2, "first"),
    (1, 2, 3, None),
    (1, 2, 3, None),
    (2, 1, 1, "only"),
]


def test_latest_per_key_returns_full_row_including_nulls(frame):
    latest = ranking.latest_per_key(
        frame(LOG_SCHEMA, *ROWS), ["id"], ["edited", "loaded"]
    )
    assert collect_sorted_rows(latest) == [(1, 2, 3, None), (2, 1, 1, "only")]


def test_earliest_per_key_returns_earliest_row(frame):
    earliest = ranking.earliest_per_key(frame(LOG_SCHEMA, *ROWS), ["id"], ["loaded"])
    assert collect_sorted_rows(earliest, "value") == [("first",), ("only",)]


def test_latest_per_key_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    plan = get_final_plan(ranking.latest_per_key(df, ["key"], ["id"]))
    assert "WindowGroupLimit" in plan.split("Exchange hashpartitioning")[1]


def test_latest_per_flagged_key_returns_latest_row_even_if_unflagged(frame):
    change_log = frame(LOG_SCHEMA, *ROWS)
    is_new = F.col("loaded") > 5
    latest = ranking.latest_per_flagged_key(
        change_log, ["id"], ["edited"], is_new, ["edited"]
    )
    assert collect_sorted_rows(latest) == [(2,)]


def test_top_n_per_group_keeps_ties_with_equal_rank(frame):
    sales = frame("shop int, sold int", (1, 9), (1, 5), (1, 5), (1, 4), (2, 1))
    top = ranking.top_n_per_group(sales, ["shop"], "sold", 2, "place")
    assert collect_sorted_rows(top) == [(1, 5, 2), (1, 5, 2), (1, 9, 1), (2, 1, 1)]


def test_top_rows_are_numbered_without_global_sort(spark):
    top = ranking.top_rows(
        spark.range(100).repartition(3), [F.desc("id")], 2, "position"
    )
    assert collect_sorted_rows(top) == [(1, 99), (2, 98)]
    assert "TakeOrderedAndProject" in get_final_plan(top)
