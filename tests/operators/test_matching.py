import pytest
from pyspark.sql import functions as F

from sparkmart.operators.matching import semi_join, anti_join
from sparkmart.operators.skew import DEFAULT_SKEW_CONFIG
from tests.support import (
    FINE_GRAINED_SPLITTING,
    SIXTEEN_PARTITIONS_CONF,
    configured,
    get_final_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("splitting", [None, FINE_GRAINED_SPLITTING])
def test_semi_and_anti_joins_are_null_safe_and_do_not_fan_out(frame, splitting):
    df = frame(
        "id bigint, n int", *[(1, 1), (1, 2), (None, 3), (2, 4)] * 100, (3, 5), (4, 6)
    )
    keys = frame("id int", (1,), (1,), (None,), (3,))

    def count_by_n(result):
        return dict(collect_sorted_rows(result.groupBy("n").count()))

    assert count_by_n(semi_join(df, keys, ["id"])) == {1: 100, 2: 100, 3: 100, 5: 1}
    assert count_by_n(anti_join(df, keys, ["id"], None, splitting)) == {4: 100, 6: 1}
    assert count_by_n(anti_join(df, keys, ["id"], df.n > 1, splitting)) == {
        1: 100,
        4: 100,
        6: 1,
    }


def test_anti_join_spreads_unmatched_duplicates_across_partitions(spark):
    df = spark.range(900_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS id"
    )
    with configured(spark, SIXTEEN_PARTITIONS_CONF):
        unmatched = anti_join(
            df, spark.range(3000), ["id"], splitting=DEFAULT_SKEW_CONFIG
        )
        partition_sizes = [
            size
            for (size,) in collect_sorted_rows(
                unmatched.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 898_000
    assert max(partition_sizes) < 900_000 / 12


def test_anti_join_supports_aqe_skew_join_optimization(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 1, id) AS key", "id"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with configured(spark, SIXTEEN_PARTITIONS_CONF | low_skew_thresholds):
        keys = spark.range(600_000).selectExpr("id DIV 2 AS key")
        assert "skew=true" in get_final_plan(anti_join(df, keys, ["key"]))
