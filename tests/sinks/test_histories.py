import pytest

from sparkmart import Partitioning, TableSpec
from sparkmart.operators.history import build_history_from_extracts
from sparkmart.operators.schema_change import SchemaChangeError
from sparkmart.operators.snapshots import CheckStrategy, TimestampStrategy
from sparkmart.sinks.histories import (
    apply_extracts,
    merge_edits_into_history,
    replace_versions,
    take_snapshot,
)
from tests.support import at, collect_sorted_rows, visible_rows

SOURCE_SCHEMA = "id int, stage string, edited timestamp"
VERSION_COLUMNS = ["id", "valid_from", "valid_to", "stage"]


def day(day_of_month):
    return at(f"2024-01-{day_of_month:02}")


@pytest.fixture
def table(warehouse):
    partitioning = Partitioning.by_open_versions("id", width=10)
    return warehouse.table(
        TableSpec("history", key=["id", "valid_from"], partitioning=partitioning)
    )


def test_timestamp_strategy_creates_version_only_for_newer_timestamp(table, frame):
    for stage, edit_day in [("a", 2), ("same time", 2), ("older", 1), ("a", 3)]:
        take_snapshot(
            table,
            frame(SOURCE_SCHEMA, (1, stage, day(edit_day))),
            ["id"],
            TimestampStrategy("edited"),
        )
    assert collect_sorted_rows(table.read(), *VERSION_COLUMNS) == [
        (1, day(2), day(3), "a"),
        (1, day(3), None, "a"),
    ]
    assert table.read().select("version_id").distinct().count() == 2


def test_check_strategy_compares_only_checked_columns_and_is_null_safe(table, frame):
    for run, stage in enumerate(["a", "a", None, None], start=1):
        strategy = CheckStrategy(day(10 + run), ["stage"])
        take_snapshot(
            table, frame(SOURCE_SCHEMA, (1, stage, day(run))), ["id"], strategy
        )
    assert collect_sorted_rows(table.read(), *VERSION_COLUMNS) == [
        (1, day(11), day(13), "a"),
        (1, day(13), None, None),
    ]


def test_check_strategy_ignores_stale_record_after_no_op_update(table, frame):
    for run, (stage, edit_day) in enumerate(
        [("a", 1), ("a", 5), ("late", 3), ("b", 5)], start=1
    ):
        strategy = CheckStrategy(day(10 + run), ["stage"], updated_at="edited")
        take_snapshot(
            table, frame(SOURCE_SCHEMA, (1, stage, day(edit_day))), ["id"], strategy
        )
    assert collect_sorted_rows(table.read(), *VERSION_COLUMNS) == [
        (1, day(11), day(14), "a"),
        (1, day(14), None, "b"),
    ]


def test_closing_missing_keys_is_opt_in_and_closed_versions_are_not_rewritten(
    table, frame
):
    strategy = TimestampStrategy("edited")
    take_snapshot(table, frame(SOURCE_SCHEMA, (1, "a", day(1))), ["id"], strategy)
    take_snapshot(table, frame(SOURCE_SCHEMA), ["id"], strategy)
    assert collect_sorted_rows(table.read(), "valid_to") == [(None,)]
    take_snapshot(
        table, frame(SOURCE_SCHEMA), ["id"], strategy, close_missing_at=day(4)
    )
    closed_version_files = set(table.read().inputFiles())
    take_snapshot(table, frame(SOURCE_SCHEMA, (2, "b", day(5))), ["id"], strategy)
    assert collect_sorted_rows(table.read(), *VERSION_COLUMNS) == [
        (1, day(1), day(4), "a"),
        (2, day(5), None, "b"),
    ]
    assert closed_version_files < set(table.read().inputFiles())


def test_key_reinserted_unchanged_does_not_overlap_closed_version(table, frame):
    source_df = frame(SOURCE_SCHEMA, (1, "a", day(1)))
    strategy = TimestampStrategy("edited")
    for run_day, df in [
        (2, source_df),
        (3, frame(SOURCE_SCHEMA)),
        (4, source_df),
        (5, source_df),
    ]:
        take_snapshot(table, df, ["id"], strategy, close_missing_at=day(run_day))
    assert collect_sorted_rows(table.read(), *VERSION_COLUMNS) == [
        (1, day(1), day(3), "a"),
        (1, day(4), None, "a"),
    ]


def test_snapshot_schema_evolution_is_opt_in_and_never_drops_columns(table, frame):
    strategy = TimestampStrategy("edited")
    take_snapshot(table, frame(SOURCE_SCHEMA, (1, "a", day(1))), ["id"], strategy)
    evolved_df = frame("id int, edited timestamp, size int", (1, day(2), 7))
    with pytest.raises(
        SchemaChangeError, match="new column size; missing column stage"
    ):
        take_snapshot(table, evolved_df, ["id"], strategy)
    take_snapshot(table, evolved_df, ["id"], strategy, add_columns=True)
    expected = [(day(1), "a", None), (day(2), None, 7)]
    assert collect_sorted_rows(table.read(), "valid_from", "stage", "size") == expected
    assert len(visible_rows(table)) == 2


def test_apply_extracts_rejects_missing_column(table, frame):
    apply_extracts(table, frame(SOURCE_SCHEMA, (1, "a", day(1))), ["id"], "edited")
    with pytest.raises(SchemaChangeError, match="missing column stage"):
        apply_extracts(
            table, frame("id int, edited timestamp", (1, day(2))), ["id"], "edited"
        )


def test_snapshot_requires_partitioning_by_open_versions(warehouse, frame):
    with pytest.raises(ValueError, match="by_open_versions"):
        take_snapshot(
            warehouse.table(TableSpec("t")),
            frame(SOURCE_SCHEMA),
            ["id"],
            TimestampStrategy("edited"),
        )


def test_applying_extracts_incrementally_matches_full_build(table, frame):
    stages_by_key = {1: "aaba", 2: "a-a-", 3: "--aa", 4: "aa--"}
    rows = [
        (key, stage, day(extract_day))
        for key, stages in stages_by_key.items()
        for extract_day, stage in enumerate(stages, start=1)
        if stage != "-"
    ]
    extracts_df = frame(SOURCE_SCHEMA, *rows)
    for cutoff_day in (2, 3, 3, 4):
        available_df = extracts_df.where(extracts_df.edited <= day(cutoff_day))
        apply_extracts(table, available_df, ["id"], "edited", close_missing=True)
    expected_df = build_history_from_extracts(
        extracts_df, ["id"], "edited", close_missing=True
    )
    assert visible_rows(table) == collect_sorted_rows(expected_df)
    assert table.version.number == 3


def test_replace_versions_rewrites_only_partitions_with_removed_versions(table, frame):
    schema = "id int, valid_from timestamp, valid_to timestamp"
    march, april, may, june = (at(f"2024-0{month}-15") for month in (3, 4, 5, 6))
    unchanged_version = (1, day(1), march)
    other_key_version = (11, day(1), None)
    initial_versions = [unchanged_version, (1, march, may), (1, may, None)]
    replace_versions(table, frame(schema, *initial_versions, other_key_version), ["id"])
    files_before = set(table.read(["-202403", "1"]).inputFiles())
    new_versions = [
        unchanged_version,
        (1, march, april),
        (1, april, may),
        (1, may, june),
        (1, june, None),
    ]
    for _ in range(2):
        replace_versions(table, frame(schema, *new_versions), ["id"])
    assert visible_rows(table) == [*new_versions, other_key_version]
    assert len(files_before) == 2 and files_before < set(table.read().inputFiles())
    assert len(table.version.writes) == 2


def test_late_arriving_edit_shortens_previous_version(warehouse, frame):
    table = warehouse.table(TableSpec("history", key=["id", "valid_from"]))
    schema = f"{SOURCE_SCHEMA}, loaded int"
    initial_df = frame(
        schema, (1, "a", day(1), 1), (1, "c", day(3), 5), (2, "x", day(1), 1)
    )
    late_df = frame(schema, (1, "b", day(2), 6), (1, "superseded", day(3), 4))
    for batch in (initial_df, late_df, late_df):
        merge_edits_into_history(table, batch, ["id"], "edited", "loaded")
    assert collect_sorted_rows(table.read(), *VERSION_COLUMNS) == [
        (1, day(1), day(2), "a"),
        (1, day(2), day(3), "b"),
        (1, day(3), None, "c"),
        (2, day(1), None, "x"),
    ]
