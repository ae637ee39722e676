import random

import pytest
from pyspark.sql import functions as F

from sparkmart.operators.joins import KeyLookup, asof_join, lookup_join, resolve_keys
from sparkmart.operators.skew import DEFAULT_SKEW_CONFIG
from tests.support import (
    FINE_GRAINED_SPLITTING,
    NO_BROADCAST_CONF,
    SIXTEEN_PARTITIONS_CONF,
    configured,
    sort_rows,
    collect_sorted_rows,
)


@pytest.mark.parametrize("splitting", [DEFAULT_SKEW_CONFIG, FINE_GRAINED_SPLITTING])
def test_salted_lookup_join_matches_left_join(spark, frame, splitting):
    rng = random.Random(2)
    rows = [
        (n, rng.choice([0, None, rng.randrange(90)]), rng.randrange(4))
        for n in range(600)
    ]
    dimensions = {
        "a": frame(
            "a int, a_name string", *[(n, f"a{n}") for n in range(60)], (None, "never")
        ),
        "b": frame("b int, b_name string", (0, "b0"), (1, "b1")),
    }
    expected = [
        (n, f"a{a}" if a in range(60) else None, f"b{b}" if b < 2 else None)
        for n, a, b in rows
    ]
    with configured(spark, NO_BROADCAST_CONF):
        joined = lookup_join(
            frame("id int, a int, b int", *rows), ["id"], dimensions, splitting
        )
        assert collect_sorted_rows(joined, "id", "a_name", "b_name") == expected


@pytest.mark.parametrize("hot_value", ["7", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot_value):
    facts = spark.range(900_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_value}, id % 9999) AS ref"
    )
    dimension = spark.range(9999).selectExpr("id AS ref", "id AS name")
    with configured(spark, SIXTEEN_PARTITIONS_CONF):
        joined = lookup_join(facts, ["id"], {"ref": dimension})
        partition_sizes = collect_sorted_rows(
            joined.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes)[0] < 900_000 / 6


def test_lookup_join_rejects_key_types_that_hash_differently(frame):
    with pytest.raises(TypeError, match="ref"):
        lookup_join(frame("id int, ref int"), ["id"], {"ref": frame("ref bigint")})


@pytest.mark.parametrize("unknown_key", [None, "-1"])
def test_resolve_keys_preserves_unmatched_facts(frame, unknown_key):
    facts = frame("id int, owner int", (1, 10), (2, 404), (3, None))
    doctor_lookup = KeyLookup(
        frame("doctor int, key string", (10, "k")), "owner", "key", "doctor"
    )
    resolved = resolve_keys(facts, ["id"], [doctor_lookup], unknown_key)
    assert collect_sorted_rows(resolved, "id", "key") == [
        (1, "k"),
        (2, unknown_key),
        (3, unknown_key),
    ]


@pytest.mark.parametrize("splitting", [DEFAULT_SKEW_CONFIG, FINE_GRAINED_SPLITTING])
def test_asof_join_matches_brute_force(frame, splitting):
    rng = random.Random(4)
    keys = [0, None] * 30 + [*range(35)]
    times = [None] * 40 + [*range(400)]
    starts = sort_rows(
        {(rng.choice(keys[:-5]), 4 * rng.randrange(100)) for _ in range(300)}
    )
    versions = [
        (key, ts, ts + rng.choice([2, 4]), rng.choice([None, "x"]))
        for key, ts in starts
    ]
    events = [(n, rng.choice(keys), rng.choice(times)) for n in range(600)]

    def find_version(key, time):
        if key is not None and time is not None:
            for version_key, valid_from, valid_to, value in versions:
                if version_key == key and valid_from <= time < valid_to:
                    return valid_from, value
        return None, None

    joined = asof_join(
        frame("id int, key int, time int", *events),
        frame("key int, valid_from int, valid_to int, value string", *versions),
        ["key"],
        "time",
        ["id"],
        splitting,
    )
    expected = [(n, *find_version(key, time)) for n, key, time in events]
    assert collect_sorted_rows(joined, "id", "valid_from", "value") == expected
