"""Test that skew-aware windows match standard window results and split hot keys."""

import random

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import sequences
from sparkmart.operators.sequences import SkewAwareWindow
from sparkmart.operators.skew import DEFAULT_SKEW_CONFIG, HotKeys, SkewConfig
from tests.support import (
    FINE_GRAINED_SPLITTING,
    configured,
    get_final_plan,
    sort_rows,
    collect_sorted_rows,
)


def make_skewed_rows(count=900):
    """Return (key, position, value) rows with mostly null values and hot keys 0 and null."""
    rng = random.Random(3)
    return [
        (
            rng.choice([0, None, rng.randrange(1, 80)]),
            position,
            rng.choice([None] * 12 + [1, 5]),
        )
        for position in rng.sample(range(10 * count), count)
    ]


def brute_force_windows(rows):
    for key, position, _ in rows:
        partition = sorted((p, v) for k, p, v in rows if k == key)
        index = [p for p, _ in partition].index(position)
        running_values = [v for _, v in partition[: index + 1] if v is not None]
        partition_values = [v for _, v in partition if v is not None]
        yield (
            position,
            index + 1,
            partition[index - 1][0] if index else None,
            partition[index + 1][0] if index + 1 < len(partition) else None,
            running_values[-1] if running_values else None,
            sum(running_values) if running_values else None,
            sum(partition_values) if partition_values else None,
        )


@pytest.mark.parametrize(
    "splitting", [DEFAULT_SKEW_CONFIG, FINE_GRAINED_SPLITTING, SkewConfig(1, 1, 50)]
)
def test_window_functions_match_brute_force(frame, splitting):
    rows, value = make_skewed_rows(), F.col("value")
    df = frame("key int, position int, value int", *rows).repartition(3)
    result = SkewAwareWindow.of(
        df, ["key"], ["position"], splitting=splitting
    ).with_columns(
        number=sequences.row_number(),
        before=sequences.lag_row("position"),
        after=sequences.lead_row("position"),
        known=sequences.last_non_null(value),
        running=sequences.running_sum(value),
        total=sequences.sum_over_key(value),
    )
    assert (result.sliced is None) == (splitting is DEFAULT_SKEW_CONFIG)
    columns = [
        "number",
        "before.position",
        "after.position",
        "known",
        "running",
        "total",
    ]
    assert collect_sorted_rows(result.rows, "position", *columns) == sort_rows(
        brute_force_windows(rows)
    )


def test_hot_key_is_split_into_small_slices(spark):
    df = spark.range(900_000).selectExpr("IF(id % 3 = 0, -1, id DIV 5) AS key", "id")
    window = SkewAwareWindow.of(df, ["key"], ["id"])
    slice_sizes = [
        size
        for (size,) in collect_sorted_rows(
            window.sliced.groupBy("key", "_slice").count(), "count"
        )
    ]
    assert sum(slice_sizes) == 300_000
    assert max(slice_sizes) < 75_000


def test_exact_duplicates_count_toward_hot_key_detection(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "1 AS at", "1 AS loaded"
    )
    window = SkewAwareWindow.of_log(df, ["key"], ["at", "loaded"])
    assert collect_sorted_rows(window.sliced, "key") == [(-1,)]
    assert window.whole.count() == 400_000


def test_hot_key_split_count_is_capped_regardless_of_row_count(spark):
    df = spark.range(200_000).withColumn("key", F.col("id") % 2)
    hot_keys = HotKeys.find(
        df, F.xxhash64("key"), ["id"], SkewConfig(10, 4, max_pieces=64)
    )
    assert len(hot_keys.pieces) == 2
    assert sum(hot_keys.pieces.values()) == 64


def test_deduplication_and_windows_share_one_shuffle_without_hot_keys(frame):
    df = frame("key int, at int, loaded int", (1, 1, 1), (1, 1, 2), (1, 2, 3))
    window = SkewAwareWindow.of_log(df, ["key"], ["at", "loaded"])
    with_lag = window.with_columns(before=sequences.lag_row("loaded"))
    numbered = with_lag.where(F.col("before").isNotNull()).with_columns(
        n=sequences.row_number()
    )
    assert collect_sorted_rows(numbered.rows, "before.loaded", "n") == [(2, 1)]
    assert get_final_plan(numbered.rows).count("Exchange ") == 1


def test_hot_key_split_count_scales_with_shuffle_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "id % 3 AS key")
    with configured(spark, {"spark.sql.shuffle.partitions": "20"}):
        hot_keys = HotKeys.find(
            df, F.xxhash64("key"), ["id"], SkewConfig(10, 4, max_pieces=64)
        )
    assert sum(hot_keys.pieces.values()) == 16 * 20
