from datetime import timedelta

import pytest

from sparkmart.plans.ingest.arrivals import source_freshness
from sparkmart.sources import freshness
from sparkmart.sources.crm import DAILY_FRESHNESS, crm_sources
from sparkmart.sources.registry import FreshnessLimits
from tests.raw_tables import deal, write_raw_tables
from tests.support import at, collect_sorted_rows

LOADED_AT = at("2024-01-01")


@pytest.fixture
def sources(spark, tmp_path):
    return crm_sources(
        spark, write_raw_tables(tmp_path, raw_deals=[deal(1, "2024-01-01")])
    )


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [
        (-0.5, (-1, "pass", True)),
        (86_400.9, (86_400, "pass", True)),
        (86_401, (86_401, "warn", True)),
        (172_800, (172_800, "warn", True)),
        (172_801, (172_801, "error", False)),
    ],
)
def test_freshness_limit_must_be_exceeded_by_a_full_second(sources, seconds, expected):
    checked_at = LOADED_AT + timedelta(seconds=seconds)
    report_df = freshness.check_freshness(
        sources, {"raw_deals": DAILY_FRESHNESS}, checked_at
    )
    assert collect_sorted_rows(report_df, "age_seconds", "status", "build_allowed") == [
        expected
    ]


def test_empty_source_blocks_build_and_limits_can_be_overridden(spark, sources):
    limits = dict.fromkeys(
        ["raw_contacts", "raw_prescriptions", "raw_products", "raw_tickets"]
    )
    limits["raw_deals"] = FreshnessLimits(warn_after_hours=1, error_after_hours=3)
    report_df = source_freshness(
        spark, sources.folder, LOADED_AT + timedelta(hours=2), limits
    )
    assert collect_sorted_rows(
        report_df, "source_table", "status", "build_allowed"
    ) == [
        ("raw_deals", "warn", False),
        ("raw_owners", "error", False),
    ]
    with pytest.raises(freshness.StaleSourceError, match="stale sources: raw_owners$"):
        freshness.require_fresh(report_df)


def test_scheduled_run_requires_load_within_error_limit(sources):
    deadline = LOADED_AT + timedelta(hours=48)
    freshness.require_recent_loads(sources, ["raw_deals"], deadline)
    with pytest.raises(freshness.StaleSourceError):
        freshness.require_recent_loads(
            sources, ["raw_deals"], deadline + timedelta(microseconds=1)
        )
