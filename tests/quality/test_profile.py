"""Validate sketch-based profiling estimates against exact counts."""

from datetime import date

import pytest

from sparkmart.plans.audits import profiles
from sparkmart.quality.profile import (
    estimate_distinct_counts,
    find_dominant_values,
    detect_volume_anomalies,
)
from tests.support import sort_rows, collect_sorted_rows, run_sql

SOURCE_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


def fetch_sql_rows(source_dir, query):
    return [tuple(row.values()) for row in run_sql(source_dir, query).to_pylist()]


@pytest.mark.parametrize("tables", SOURCE_DIR_FIXTURES)
def test_distinct_estimates_are_within_five_percent(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    expected = []
    for table, columns in profiles.IDENTIFYING_COLUMNS.items():
        for column in columns:
            query = f"""
                SELECT '{table}' t, '{column}' c, date_trunc('month', _loaded_at)::DATE AS m,
                    count(*), count(*) - count({column}), count(DISTINCT {column})
                FROM {table} GROUP BY ROLLUP (m)"""
            expected += fetch_sql_rows(source_dir, query)
    actual = collect_sorted_rows(profiles.quality_distinct_estimates(spark, source_dir))
    for (*counts, estimate), (*expected_counts, exact) in zip(
        actual, sort_rows(expected), strict=True
    ):
        assert counts == expected_counts
        assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


@pytest.mark.parametrize("tables", SOURCE_DIR_FIXTURES)
def test_reports_all_dominant_values_and_excludes_rare_values(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            profiles.quality_dominant_values(spark, source_dir)
        )
    }
    for table, columns in profiles.DEFAULT_PRONE_COLUMNS.items():
        for column in columns:
            value_expr = (
                f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
                if "_at" in column
                else column
            )
            query = f"""
                SELECT {value_expr}::VARCHAR, count(*), sum(count(*)) OVER ()::BIGINT
                FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"""
            for value, count, total in fetch_sql_rows(source_dir, query):
                reported = actual.pop((table, column, value), None)
                if reported is None:
                    assert count < 0.01 * total
                else:
                    assert count >= 0.005 * total
                    assert reported == (pytest.approx(count, abs=0.005 * total), total)
    assert not actual


def test_sketches_stay_within_error_bounds_after_overflow_and_merge(spark):
    df = spark.range(1_000_000, numPartitions=16).selectExpr(
        "id % 4 AS period",
        "id DIV 2 AS pairs",
        "CASE WHEN id < 10000 THEN -1 WHEN id % 99 = 0 THEN -2 WHEN id % 201 = 0 THEN -3"
        " ELSE id END AS value",
    )
    profile_df = estimate_distinct_counts(df, ["pairs"], "period")
    estimates = dict(collect_sorted_rows(profile_df, "period", "distinct_estimate"))
    assert estimates == pytest.approx(
        {None: 500_000} | dict.fromkeys(range(4), 250_000), rel=0.05
    )
    dominant_counts = dict(
        collect_sorted_rows(
            find_dominant_values(df, ["value"], 0.01), "value", "count_estimate"
        )
    )
    assert dominant_counts == pytest.approx({"-1": 10_000, "-2": 10_000}, abs=5_000)


def test_daily_volume_warns_only_above_double_or_below_half_baseline(frame):
    volumes = {1: 2, 2: 2, 3: 4, 4: 7, 6: 2}
    rows = [
        ("a", date(2024, 1, day))
        for day, count in volumes.items()
        for _ in range(count)
    ]
    report_df = detect_volume_anomalies(
        frame("source string, day date", *rows), "source", "day", 2
    )
    assert [row[2:] for row in collect_sorted_rows(report_df)] == [
        (2, None, "pass"),
        (2, None, "pass"),
        (4, 2.0, "pass"),
        (7, 3.0, "warn"),
        (0, 5.5, "warn"),
        (2, 3.5, "pass"),
    ]
