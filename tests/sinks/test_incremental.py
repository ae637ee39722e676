import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sparkmart import Partitioning, TableSpec
from sparkmart.operators.schema_change import OnSchemaChange, SchemaChangeError
from sparkmart.sinks import incremental
from sparkmart.sinks.batch_keys import MAX_BROADCAST_KEYS
from sparkmart.sinks.totals import AggregateTable
from tests.support import (
    at,
    configured,
    list_files,
    sort_rows,
    collect_sorted_rows,
    visible_rows,
)

SCHEMA = "id int, edited int, day date"
BY_RANGE = Partitioning.by_id_range("id", width=10)
BY_DAY = Partitioning.by_column("day")
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, n) for n in (1, 2, 3))


@pytest.fixture
def table_with(warehouse, frame):
    """Return a factory for a table keyed by id, with the given partitioning and initial rows."""

    def create_table(partitioning, *rows, schema=SCHEMA):
        table = warehouse.table(
            TableSpec("target", key=["id"], partitioning=partitioning)
        )
        table.replace(frame(schema, *rows))
        return table

    return create_table


def rewritten(table):
    """Return the partitions written by the latest commit."""
    return list(table.version.writes[0].partitions)


@pytest.mark.parametrize("partitioning", [None, BY_RANGE, BY_DAY])
def test_out_of_order_upserts_match_full_build(warehouse, frame, partitioning):
    rng = random.Random(8)
    changes = [
        (rng.randrange(-20, 40), n, rng.choice([MONDAY, TUESDAY, None]))
        for n in range(150)
    ]
    table = warehouse.table(TableSpec("target", key=["id"], partitioning=partitioning))
    for batch in (changes[50:100], [], changes[100:], changes[:50], changes[50:100]):
        incremental.upsert_latest(table, frame(SCHEMA, *batch), ["edited"])
    assert visible_rows(table) == sort_rows({row[0]: row for row in changes}.values())


@pytest.mark.parametrize(("n_ranges", "max_keys"), [(1, 99), (3, 99), (40, 99), (3, 0)])
def test_mixed_strategies_match_across_partition_counts_and_broadcast_limits(
    spark, table_with, frame, n_ranges, max_keys
):
    schema = "id int, edited timestamp"
    days = [at(f"2024-01-0{n}") for n in range(1, 10)]
    unchanged_rows = [(key, days[1]) for key in (None, *range(2, 119))]
    partitioning = Partitioning.by_id_range("id", width=120 // n_ranges)
    table = table_with(
        partitioning, (0, days[1]), (1, days[1]), *unchanged_rows, schema=schema
    )
    with configured(spark, {MAX_BROADCAST_KEYS: str(max_keys)}):
        incremental.merge(table, frame(schema, (119, days[8])), None)
        incremental.merge(table, frame(schema, (119, days[2])), None)
        newer_df = incremental.filter_after_high_water_mark(
            frame(schema, (1, days[3])), table, "edited"
        )
        incremental.delete_insert(table, newer_df.union(newer_df))
        incremental.append(table, frame(schema, (0, days[4])))
    assert len(table.partitions) == n_ranges + 1
    changed_rows = [
        (0, days[1]),
        (0, days[4]),
        (1, days[3]),
        (1, days[3]),
        (119, days[2]),
    ]
    assert visible_rows(table) == sort_rows(unchanged_rows + changed_rows)


def test_merge_rewrites_only_affected_id_ranges(table_with, frame):
    table = table_with(
        BY_RANGE, (1, 1, None), (11, 5, None), (12, 1, None), (21, 1, None)
    )
    batch = frame(SCHEMA, (11, 2, None), (11, 3, None), (45, 1, None))
    incremental.merge(table, batch, ["edited"])
    assert rewritten(table) == ["1", "4"]
    assert [row[:2] for row in visible_rows(table)] == [
        (1, 1),
        (11, 3),
        (12, 1),
        (21, 1),
        (45, 1),
    ]


def test_merge_applies_deletes_and_returns_row_counts(table_with, frame):
    table = table_with(BY_RANGE, *[(key, 5, MONDAY) for key in (1, 2, 3, 4)])
    batch = frame(
        SCHEMA, (1, 6, TUESDAY), (2, 6, MONDAY), (3, 4, TUESDAY), (5, 1, None)
    )
    options = {
        "newer_by": ["edited"],
        "audited": ["day"],
        "delete_where": F.col("day") > MONDAY,
    }
    counts = incremental.merge(table, batch, None, **options)
    assert counts == {"inserted": 1, "updated": 1, "unchanged": 2}
    assert [row[:2] for row in visible_rows(table)] == [(2, 6), (3, 5), (4, 5), (5, 1)]


def test_merge_requires_key(warehouse, frame):
    with pytest.raises(ValueError, match="no key"):
        incremental.merge(warehouse.table(TableSpec("keyless")), frame(SCHEMA), None)


def test_append_is_idempotent_per_run_and_preserves_existing_files(table_with, frame):
    table = table_with(None, (1, 1, None))
    files_before = set(table.read().inputFiles())
    for run in (1, 2, 2, 1):
        incremental.append(table, frame(SCHEMA, (1, 1, None)), run=run)
    assert visible_rows(table) == [(1, 1, None)] * 3
    assert files_before < set(table.read().inputFiles())


def test_compaction_preserves_rows_and_run_history(table_with, frame):
    table = table_with(BY_DAY, (0, 0, MONDAY), (1, 0, TUESDAY))
    for run in (2, 3):
        incremental.append(table, frame(SCHEMA, (run, 0, TUESDAY)), run=run)
    rows_before = visible_rows(table)
    table.compact(max_writes=2)
    assert (rewritten(table), len(table.version.writes)) == (["2024-01-02"], 2)
    assert visible_rows(table) == rows_before
    assert table.has_run(3)


@pytest.mark.parametrize("partitioning", [None, BY_RANGE, BY_DAY])
def test_delete_insert_replaces_all_rows_for_key_in_single_commit(
    table_with, frame, partitioning
):
    table = table_with(partitioning, (1, 8, MONDAY), (1, 9, None), (2, 1, MONDAY))
    incremental.delete_insert(table, frame(SCHEMA, (1, 1, TUESDAY), (1, 1, TUESDAY)))
    assert visible_rows(table) == [(1, 1, TUESDAY), (1, 1, TUESDAY), (2, 1, MONDAY)]
    assert table.version.number == 2


def test_delete_insert_preserves_rows_outside_match_condition(table_with, frame):
    table = table_with(BY_DAY, (1, 1, MONDAY), (2, 1, TUESDAY), (3, 1, None))
    batch = frame(SCHEMA, *[(key, 2, TUESDAY) for key in (1, 2, 3)])
    incremental.delete_insert(table, batch, match_where=F.col("day") >= TUESDAY)
    assert [row[:2] for row in visible_rows(table)] == [
        (1, 1),
        (1, 2),
        (2, 2),
        (3, 1),
        (3, 2),
    ]


def test_merge_by_partition_moves_row_and_drops_empty_partition(table_with, frame):
    table = table_with(BY_DAY, (1, 1, MONDAY), (2, 1, TUESDAY), (3, 1, None))
    incremental.merge_by_partition(table, frame(SCHEMA, (1, 2, TUESDAY)), ["edited"])
    assert visible_rows(table) == [(1, 2, TUESDAY), (2, 1, TUESDAY), (3, 1, None)]
    assert rewritten(table) == ["2024-01-02"]
    assert "2024-01-01" not in table.partitions


def test_rebuild_days_overwrites_only_date_range_including_empty_days(
    table_with, frame
):
    table = table_with(BY_DAY, (1, 1, MONDAY), (2, 1, TUESDAY), (3, 1, WEDNESDAY))
    source_df = frame(SCHEMA, (4, 2, MONDAY), (5, 2, TUESDAY), (6, 2, None))
    for _ in range(2):
        incremental.rebuild_days(table, source_df, TUESDAY, WEDNESDAY)
    assert visible_rows(table) == [(1, 1, MONDAY), (5, 2, TUESDAY)]


@pytest.mark.parametrize(
    ("stored", "lookback", "taken"),
    [
        ([], None, [1, 2, 3, 4]),
        ([3], None, [4]),
        ([1, 3], timedelta(days=1), [2, 3, 4]),
    ],
)
def test_high_water_mark(table_with, frame, stored, lookback, taken):
    schema = "id int, edited timestamp"
    rows = {n: (n, at(f"2024-01-0{n}")) for n in (1, 2, 3, 4)}
    table = table_with(None, *[rows[n] for n in stored], schema=schema)
    source_df = frame(schema, *rows.values())
    batch = incremental.filter_after_high_water_mark(
        source_df, table, "edited", lookback
    )
    assert [key for key, _ in collect_sorted_rows(batch)] == taken


class TestChangedColumns:
    """The batch schema replaces ``name`` with ``code``. Ids 11 and 21 are in unaffected ranges."""

    @pytest.fixture
    def table(self, table_with):
        return table_with(
            BY_RANGE, (1, "a"), (11, "b"), (21, "c"), schema="id int, name string"
        )

    @pytest.fixture
    def batch(self, frame):
        return frame("id int, code int", (1, 7), (2, 8))

    def test_ignore_preserves_target_schema(self, table, batch):
        incremental.merge(table, batch, None, on_schema_change=OnSchemaChange.IGNORE)
        assert visible_rows(table) == [(1, "a"), (2, None), (11, "b"), (21, "c")]

    def test_append_adds_column_without_rewriting_other_ranges(self, table, batch):
        incremental.merge(
            table, batch, None, on_schema_change=OnSchemaChange.APPEND_NEW_COLUMNS
        )
        assert visible_rows(table) == [
            (1, "a", 7),
            (2, None, 8),
            (11, "b", None),
            (21, "c", None),
        ]
        assert rewritten(table) == ["0"]

    def test_sync_does_not_restore_old_values_when_column_is_re_added(
        self, table, batch, frame
    ):
        sync_options = {"on_schema_change": OnSchemaChange.SYNC_ALL_COLUMNS}
        incremental.merge(table, batch, None, **sync_options)
        assert visible_rows(table) == [(1, 7), (2, 8), (11, None), (21, None)]
        incremental.merge(
            table, frame("id int, name string", (2, "d")), None, **sync_options
        )
        assert visible_rows(table) == [(1, None), (2, "d"), (11, None), (21, None)]

    @pytest.mark.parametrize(
        ("strategy", "kept"),
        [
            (incremental.append, {1: "a", 11: "b", 21: "c"}),
            (incremental.delete_insert, {11: "b", 21: "c"}),
            (incremental.overwrite_partitions, {11: "b", 21: "c"}),
        ],
    )
    def test_strategies_support_schema_change_policies(
        self, table, batch, strategy, kept
    ):
        rows = [
            *((key, name, None) for key, name in kept.items()),
            (1, None, 7),
            (2, None, 8),
        ]
        for policy, column_indices in [
            (OnSchemaChange.IGNORE, [0, 1]),
            (OnSchemaChange.APPEND_NEW_COLUMNS, [0, 1, 2]),
            (OnSchemaChange.SYNC_ALL_COLUMNS, [0, 2]),
        ]:
            strategy(table, batch, on_schema_change=policy)
            assert visible_rows(table) == sort_rows(
                [row[n] for n in column_indices] for row in rows
            )
            parquet_df = table.spark.read.parquet(
                *table.read().inputFiles(), mergeSchema=True
            )
            assert ("name" in parquet_df.columns) == (1 in column_indices)
            table.rollback()

    @pytest.mark.parametrize(
        "strategy", ["merge", "append", "delete_insert", "overwrite_partitions"]
    )
    def test_default_policy_fails_before_writing(self, table, batch, strategy):
        files_before = list_files(table.relation.location, "*")
        with pytest.raises(
            SchemaChangeError, match="new column code; missing column name"
        ):
            getattr(incremental, strategy)(
                table, batch, *[None] * (strategy == "merge")
            )
        assert list_files(table.relation.location, "*") == files_before


@pytest.mark.parametrize("newer_by", [[], ["edited"]])
def test_aggregates_match_details_across_merges_and_after_interrupted_run(
    warehouse, frame, newer_by
):
    rng, expected = random.Random(6), {}
    details = warehouse.table(TableSpec("details", key=["id"], partitioning=BY_RANGE))
    totals = AggregateTable(
        warehouse.table(TableSpec("totals", key=["day"])), details, "rows", ["edited"]
    )
    for batch_index, day in enumerate([MONDAY, None, TUESDAY, WEDNESDAY, None]):
        batch = [
            (key, rng.randrange(4, 8), day)
            for key in rng.sample([None, *range(25)], 20)
        ]
        if batch_index == 2:
            incremental.merge(details, frame(SCHEMA, *batch), None, newer_by=newer_by)
        else:
            totals.merge(frame(SCHEMA, *batch), newer_by)
            recomputed_df = (
                details.read().groupBy("day").agg(F.count("*"), F.sum("edited"))
            )
            assert visible_rows(totals.table) == collect_sorted_rows(recomputed_df)
        for row in batch:
            if not newer_by or row[1] >= expected.get(row[0], row)[1]:
                expected[row[0]] = row
    assert visible_rows(details) == sort_rows(expected.values())


def test_audited_merge_returns_counts_when_no_rows_are_written(warehouse, frame):
    partitioning = Partitioning.by_id_range("id")
    table = warehouse.table(TableSpec("audited", key=["id"], partitioning=partitioning))

    def merge_rows(*rows):
        batch = frame("id bigint, value string", *rows)
        is_deleted = F.col("value") == "gone"
        return incremental.merge(
            table, batch, None, audited=["value"], delete_where=is_deleted
        )

    assert merge_rows((1, "a")) == {"inserted": 1, "updated": 0, "unchanged": 0}
    assert merge_rows() == {"inserted": 0, "updated": 0, "unchanged": 0}
    assert merge_rows((1, "gone")) == {"inserted": 0, "updated": 1, "unchanged": 0}
    assert table.read().count() == 0
