"""Test three nightly runs with a late-arriving contact, a dropped deal and out-of-order updates."""

import pytest

from sparkmart.models.dimensions import DIM_PATIENT
from sparkmart.models.facts import FCT_DEAL
from sparkmart.models.marts import MRT_COUNTRY_SUMMARY
from sparkmart.plans.builds import nightly
from sparkmart.plans.history.snapshots import SNAP_PATIENTS
from sparkmart.sinks.table import Table
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.freshness import StaleSourceError
from tests.raw_tables import contact, deal, write_raw_tables
from tests.support import at, collect_sorted_rows

FIRST, SECOND, THIRD, AFTER_A_PAUSE = (at(f"2024-01-{day:02}") for day in (3, 4, 5, 20))
TABLES = (nightly.PATIENTS, nightly.DEALS, SNAP_PATIENTS, MRT_COUNTRY_SUMMARY.spec)


@pytest.fixture
def folder(tmp_path):
    return write_raw_tables(
        tmp_path,
        country_codes=[{"country_code": "DE"}],
        raw_contacts=[
            contact(1, "2024-01-02", country_code="de"),
            contact(2, "2024-01-01", "2024-01-03", country_code="DE"),
            contact(1, "2024-01-01", "2024-01-04", country_code="FR"),
        ],
        raw_deals=[
            deal(1, "2024-01-01", "2024-01-02", contact_id=1, amount="10"),
            deal(2, "2024-01-02", contact_id=2, amount="5"),
            deal(1, "2024-01-03", contact_id=1, amount="n/a"),
            deal(1, "2024-01-02", "2024-01-04", contact_id=1, amount="99"),
        ],
    )


@pytest.fixture
def run(spark, folder, warehouse):
    def run_nightly(*run_times, **options):
        report = nightly.warehouse_nightly_run(
            spark, folder, warehouse, run_times, **options
        )
        return collect_sorted_rows(report.drop("country_code"))

    return run_nightly


def versions(warehouse):
    return [warehouse.table(spec).version.number for spec in TABLES]


def test_nightly_runs_match_full_build_and_repeated_or_stale_runs_are_noops(
    spark, folder, warehouse, run
):
    expected = [(FIRST, 1, 1, 10.0), (SECOND, 2, 1, 5.0), (THIRD, 2, 1, 5.0)]
    assert run(FIRST) + run(SECOND, THIRD) == expected
    for model in (DIM_PATIENT, FCT_DEAL):
        actual = warehouse.table(model.spec).read()
        assert collect_sorted_rows(actual) == collect_sorted_rows(
            model.compute(crm_sources(spark, folder))
        )

    versions_before = versions(warehouse)
    assert run(SECOND, THIRD, AFTER_A_PAUSE) == expected[1:]
    assert versions(warehouse) == versions_before
    failed_runs = warehouse.audit.read().where("status = 'error'")
    assert collect_sorted_rows(failed_runs, "run_id") == [(AFTER_A_PAUSE.isoformat(),)]


@pytest.mark.parametrize(
    "lost", [nightly.DEALS, nightly.PENDING_DEALS], ids=lambda spec: spec.name
)
def test_next_run_recovers_from_failure_between_table_writes(run, monkeypatch, lost):
    def stage_or_fail(table, *args, original_stage=Table.stage):
        if table.spec is lost:
            raise InterruptedError("planted")
        return original_stage(table, *args)

    run(FIRST)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "stage", stage_or_fail)
        run(SECOND)
    assert run(THIRD) == [(THIRD, 2, 1, 5.0)]


def test_fail_if_stale_raises_on_stale_sources(run, warehouse):
    with pytest.raises(StaleSourceError, match="raw_contacts, raw_deals"):
        run(AFTER_A_PAUSE, fail_if_stale=True)
    assert not any(versions(warehouse))


def test_nightly_run_continues_from_full_build(spark, folder, warehouse, run):
    for model in (DIM_PATIENT, FCT_DEAL):
        model.publish(crm_sources(spark, folder).loaded_between(None, FIRST), warehouse)
    assert run(SECOND) == [(SECOND, 2, 1, 5.0)]
