import pytest

from sparkmart.operators.frames import (
    drop_columns_strict,
    broadcast_if_small,
    cached,
    conform_to_schema,
)
from tests.support import (
    NO_BROADCAST_CONF,
    configured,
    get_final_plan,
    collect_sorted_rows,
)


def test_conform_to_schema_reorders_casts_adds_and_drops_columns(frame):
    df = conform_to_schema(
        frame("b int, extra int", (1, 2)), {"a": "string", "b": "bigint"}
    )
    assert df.dtypes == [("a", "string"), ("b", "bigint")]
    assert collect_sorted_rows(df) == [(None, 1)]


def test_drop_columns_strict_raises_on_unknown_column(frame):
    df = frame("id int, email string")
    assert drop_columns_strict(df, ["email"]).columns == ["id"]
    with pytest.raises(ValueError, match="e_mail"):
        drop_columns_strict(df, ["e_mail"])


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        df.count() / 0
    assert not df.is_cached


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(9, False), (10, True)])
def test_broadcasts_only_within_row_limit(spark, max_rows, is_broadcast):
    with configured(spark, NO_BROADCAST_CONF):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10
