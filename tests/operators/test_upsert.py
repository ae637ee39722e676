import pytest

from sparkmart.operators.schema_change import (
    OnSchemaChange,
    SchemaChangeError,
    reconcile_columns,
)
from sparkmart.operators.upsert import upsert
from tests.support import get_final_plan, collect_sorted_rows

SCHEMA = "id int, edited int, value string"


def test_upsert_returns_latest_row_and_action_per_key(frame):
    target = frame(SCHEMA, *[(key, 5, "old") for key in (None, 1, 2, 3, 4)])
    rows = [(None, 6, None), (1, 5, "tie"), (2, 4, "late"), (3, 5, "old"), (5, 1, "")]
    batch = frame(SCHEMA, *rows)
    assert collect_sorted_rows(upsert(target, batch, ["id"], newer_by=["edited"])) == [
        (None, 6, None, "updated"),
        (1, 5, "tie", "updated"),
        (2, 5, "old", "unchanged"),
        (3, 5, "old", "unchanged"),
        (4, 5, "old", "untouched"),
        (5, 1, "", "inserted"),
    ]


def test_upsert_preserves_columns_missing_from_batch(frame):
    target = frame(SCHEMA, (1, 5, "kept"), (2, 5, "alone"))
    merged = upsert(target, frame("id int, edited int", (1, 1), (3, 1)), ["id"])
    assert collect_sorted_rows(merged, *target.columns) == [
        (1, 1, "kept"),
        (2, 5, "alone"),
        (3, 1, None),
    ]


def test_upsert_uses_single_shuffle(spark):
    df = spark.range(50)
    assert (
        get_final_plan(upsert(df, df.where("id > 20"), ["id"])).count("Exchange ") == 1
    )


@pytest.mark.parametrize("policy", OnSchemaChange)
def test_only_sync_all_columns_allows_type_changes(policy):
    existing = {"id": "int"}
    incoming = {"id": "bigint"}
    if policy == OnSchemaChange.SYNC_ALL_COLUMNS:
        assert reconcile_columns(existing, incoming, policy) == incoming
    else:
        with pytest.raises(SchemaChangeError, match="id changed from int to bigint"):
            reconcile_columns(existing, incoming, policy)
