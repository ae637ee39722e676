"""Incremental jobs can be stopped, continued, repeated and fully refreshed."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from inspect import signature

import pytest

from sparkmart import Warehouse
from sparkmart.plans.catalog import discover_jobs
from sparkmart.plans.expected import load_expected_sql, list_jobs_with_sql
from sparkmart.plans.history.snapshots import (
    SNAP_PATIENTS,
    snap_doctors_roster,
    snap_patients,
)
from sparkmart.plans.history.versions import scd2_contact_merge
from sparkmart.plans.incremental.contacts import inc_contact_merge
from sparkmart.plans.incremental.deals import inc_deal_append, inc_full_refresh_repair
from sparkmart.plans.schedule import JULY, OCTOBER, Schedule
from sparkmart.sinks.table import ProtectedTableError
from tests.raw_tables import contact, deal, write_raw_file, write_raw_tables
from tests.support import (
    EXPLICIT_JOB_ARGUMENTS,
    assert_matches_sql,
    list_files,
    collect_sorted_rows,
)

FULL_REFRESH = Schedule(full_refresh=True)
SCHEDULED_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if {"warehouse", "schedule"} <= set(signature(job).parameters)
    and job is not inc_full_refresh_repair
    and name in list_jobs_with_sql()
}


@pytest.fixture(scope="module")
def outcomes(spark, awkward_dir):
    """Per job: its result after a stop and a repeat, and the files that the repeat added."""

    def stop_continue_and_repeat(job):
        warehouse = Warehouse.scratch(spark)
        schedule = signature(job).parameters["schedule"].default
        job(
            spark,
            awkward_dir,
            warehouse,
            replace(schedule, cutoffs=schedule.cutoffs[:1]),
        )
        job(
            spark,
            awkward_dir,
            warehouse,
            **EXPLICIT_JOB_ARGUMENTS.get(job.__name__, {}),
        )
        files = list_files(warehouse.root)
        return (
            job(spark, awkward_dir, warehouse).toArrow(),
            list_files(warehouse.root) - files,
        )

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(stop_continue_and_repeat, job)
        for name, job in SCHEDULED_JOBS.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SCHEDULED_JOBS)
def test_a_job_continues_from_its_table_and_a_repeat_changes_nothing(
    outcomes, awkward_dir, name
):
    result, new_files = outcomes[name].result()
    assert_matches_sql(result, awkward_dir, load_expected_sql(name))
    assert not new_files


def test_an_open_schedule_takes_whatever_has_arrived_since(spark, tmp_path, warehouse):
    for number in (1, 2):
        path = tmp_path / f"raw_deals.parquet/{number}.parquet"
        write_raw_file(path, "raw_deals", [deal(number, f"2030-01-0{number}")])
        for _ in range(2):
            table = inc_deal_append(spark, str(tmp_path), warehouse, Schedule())
    assert collect_sorted_rows(table, "deal_id", "run_no") == [(1, 1), (2, 2)]


def test_a_full_refresh_picks_up_what_the_high_water_mark_missed(
    spark, tmp_path, warehouse
):
    contacts = [contact(1, "2024-06-01"), contact(2, "2024-05-01", loaded="2024-08-01")]
    folder = write_raw_tables(tmp_path, raw_contacts=contacts)
    assert inc_contact_merge(spark, folder, warehouse).count() == 1
    assert inc_contact_merge(spark, folder, warehouse, FULL_REFRESH).count() == 2


def test_version_keys_survive_a_full_refresh(spark, awkward_dir, warehouse):
    merged = collect_sorted_rows(scd2_contact_merge(spark, awkward_dir, warehouse))
    assert (
        collect_sorted_rows(
            scd2_contact_merge(spark, awkward_dir, warehouse, FULL_REFRESH)
        )
        == merged
    )


def test_a_protected_table_refuses_every_unintended_refresh(
    spark, empty_dir, warehouse
):
    with pytest.raises(ProtectedTableError):
        inc_full_refresh_repair(spark, empty_dir, warehouse, Schedule())
    with pytest.raises(ProtectedTableError):
        inc_full_refresh_repair(spark, empty_dir, warehouse, FULL_REFRESH)


def test_a_snapshot_loses_its_history_only_on_purpose(spark, tmp_path, warehouse):
    contacts = [contact(1, "2024-06-01"), contact(1, "2024-08-01")]
    folder = write_raw_tables(tmp_path, raw_contacts=contacts)
    assert snap_patients(spark, folder, warehouse, Schedule([JULY, None])).count() == 2
    with pytest.raises(ProtectedTableError):
        snap_patients(spark, folder, warehouse, FULL_REFRESH)
    with warehouse.table(SNAP_PATIENTS).unprotected():
        assert snap_patients(spark, folder, warehouse, FULL_REFRESH).count() == 1
    assert warehouse.table(SNAP_PATIENTS).version.protected


def test_a_roster_delivered_out_of_turn_needs_a_full_refresh(
    spark, tmp_path, warehouse
):
    def deliver(month, specialty, **options):
        roster = [
            {"owner_id": 1, "specialty": specialty, "_loaded_at": f"2024-{month}-01"}
        ]
        write_raw_file(
            tmp_path / f"raw_owners.parquet/{month}.parquet", "raw_owners", roster
        )
        return snap_doctors_roster(spark, str(tmp_path), warehouse, **options).count()

    assert [deliver("02", "skin"), deliver("03", "heart"), deliver("01", "eyes")] == [
        1,
        2,
        2,
    ]
    assert deliver("01", "eyes", full_refresh=True) == 3


@pytest.mark.parametrize("cutoffs", [[], [OCTOBER, JULY], [None, JULY]])
def test_cutoffs_must_ascend(cutoffs):
    with pytest.raises(ValueError, match="ascending"):
        Schedule(cutoffs)
