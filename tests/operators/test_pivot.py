import pytest

from sparkmart.operators.pivot import (
    get_pivot_values,
    build_pivot_column_map,
    pivot_counts,
    unpivot_counts,
)
from tests.support import configured, sort_rows, collect_sorted_rows

VALUES = ["tablet", "Tablet", " tablet", "", "a.b`c", "é" * 500]


def test_pivot_round_trip_keeps_similar_values_distinct(frame):
    df = frame(
        "owner int, kind string", *[(1, value) for value in VALUES], (2, ""), (2, "")
    )
    column_map = build_pivot_column_map(get_pivot_values(df, "kind"))
    pivoted = pivot_counts(
        df.selectExpr("*", "1 AS n"), ["owner"], "kind", column_map, "n"
    )
    assert len({name.lower() for name in pivoted.columns}) == 1 + len(VALUES)
    expected = [(1, v, 1) for v in VALUES] + [(2, v, 0 if v else 2) for v in VALUES]
    assert collect_sorted_rows(
        unpivot_counts(pivoted, ["owner"], "kind", column_map, "n")
    ) == sort_rows(expected)


def test_exceeding_pivot_max_values_raises_instead_of_truncating(spark, frame):
    df = frame("kind string", *[(value,) for value in VALUES])
    with configured(spark, {"spark.sql.pivotMaxValues": "5"}):
        with pytest.raises(ValueError, match="over 5 values"):
            get_pivot_values(df, "kind")
