import random
from datetime import timedelta
from itertools import groupby, zip_longest

import pytest

from sparkmart.operators import history
from sparkmart.operators.skew import DEFAULT_SKEW_CONFIG
from tests.support import FINE_GRAINED_SPLITTING, at, sort_rows, collect_sorted_rows

LOG_SCHEMA = "id int, edited timestamp, loaded int, stage string"
ORDER_COLUMNS = ["edited", "loaded"]
VERSION_COLUMNS = ["id", "stage", "valid_from", "valid_to"]


def day(offset):
    return at("2024-01-01") + timedelta(days=offset)


def make_random_log():
    """Generate a change log with corrections and duplicates. Hot key 0 has a third of the rows."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice([0, *rng.sample(range(1, 60), 2)]),
            day(rng.randrange(200)),
            loaded,
            stage,
        )
        for loaded, stage in enumerate(rng.choices(["a", "a", "a", "b", None], k=700))
    ]
    return rows + rows[:50]


def brute_force_history(log_rows):
    updates = {
        (key, edited): stage
        for key, edited, _, stage in sorted(log_rows, key=lambda r: r[:3])
    }
    for key, key_updates in groupby(updates.items(), lambda item: item[0][0]):
        versions = [
            (stage, next(run)[0][1])
            for stage, run in groupby(key_updates, lambda item: item[1])
        ]
        end_times = [valid_from for _, valid_from in versions[1:]]
        for version_no, (version, valid_to) in enumerate(
            zip_longest(versions, end_times), start=1
        ):
            yield key, *version, valid_to, version_no, valid_to is None


@pytest.mark.parametrize("splitting", [DEFAULT_SKEW_CONFIG, FINE_GRAINED_SPLITTING])
@pytest.mark.parametrize("only", [None, [0, 7], [7]])
def test_history_matches_brute_force(frame, splitting, only):
    log_rows = make_random_log()
    keys_df = only and frame("id int", *[(key,) for key in only * 2])
    history_df = history.build_history(
        frame(LOG_SCHEMA, *log_rows),
        ["id"],
        ORDER_COLUMNS,
        ["stage"],
        keys_df,
        splitting,
    )
    expected = [
        version
        for version in brute_force_history(log_rows)
        if only is None or version[0] in only
    ]
    assert collect_sorted_rows(
        history_df, *VERSION_COLUMNS, "version_no", "is_current"
    ) == sort_rows(expected)


def test_reverted_values_and_changes_to_null_create_new_versions(frame):
    stages = ["a", "b", "a", "a", None, None]
    log_df = frame(
        LOG_SCHEMA, *[(1, day(n), n, stage) for n, stage in enumerate(stages)]
    )
    stage_history_df = history.build_history(log_df, ["id"], ORDER_COLUMNS, ["stage"])
    assert collect_sorted_rows(stage_history_df, "version_no", "stage") == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (4, None),
    ]
    full_history_df = history.build_history(log_df, ["id"], ORDER_COLUMNS)
    assert collect_sorted_rows(
        history.count_versions_per_key(full_history_df, ["id"])
    ) == [(1, 6)]
    assert collect_sorted_rows(
        history.current_versions(full_history_df), "valid_from"
    ) == [(day(5),)]


@pytest.mark.parametrize(
    ("moment", "expected"),
    [(0, []), (1, [(1, "a", day(1), day(3))]), (3, [(1, None, day(3), None)])],
)
def test_valid_from_is_inclusive_and_valid_to_is_exclusive(frame, moment, expected):
    log_df = frame(
        LOG_SCHEMA, (1, day(1), 1, "a"), (1, day(3), 2, "b"), (1, day(3), 3, None)
    )
    history_df = history.build_history(log_df, ["id"], ORDER_COLUMNS)
    assert (
        collect_sorted_rows(history.as_of(history_df, day(moment)), *VERSION_COLUMNS)
        == expected
    )
    assert (
        collect_sorted_rows(
            history.get_version_as_of(
                log_df, ["id"], ORDER_COLUMNS, ["stage"], day(moment)
            )
        )
        == expected
    )


@pytest.fixture
def extracts(frame):
    """Return four extracts: key 1 is in all and changes once; key 2 is absent from the second and last."""
    key_1_rows = [(1, stage, day(n)) for n, stage in enumerate("aabb")]
    key_2_rows = [(2, "a", day(0)), (2, "a", day(0)), (2, "a", day(2))]
    return frame("id int, stage string, taken timestamp", *key_1_rows, *key_2_rows)


def test_keys_missing_from_an_extract_stay_open_by_default(extracts):
    assert collect_sorted_rows(
        history.build_history_from_extracts(extracts, ["id"], "taken"), *VERSION_COLUMNS
    ) == [
        (1, "a", day(0), day(2)),
        (1, "b", day(2), None),
        (2, "a", day(0), None),
    ]


def test_closed_key_reappearing_with_same_values_creates_new_version(extracts):
    history_df = history.build_history_from_extracts(
        extracts, ["id"], "taken", close_missing=True
    )
    expected = [(2, "a", day(0), day(1)), (2, "a", day(2), day(3))]
    assert collect_sorted_rows(history_df.where("id = 2"), *VERSION_COLUMNS) == expected
