"""Compare each job's output with its expected SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from sparkmart.plans.catalog import discover_jobs
from sparkmart.plans.expected import load_expected_sql, list_jobs_with_sql
from tests.support import EXPLICIT_JOB_ARGUMENTS, assert_matches_sql

JOBS = discover_jobs()
SOURCE_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since each leaves most cores idle on small inputs."""

    def run_job(name, source_dir):
        return JOBS[name](
            spark, source_dir, **EXPLICIT_JOB_ARGUMENTS.get(name, {})
        ).toArrow()

    module_items = [item for item in request.session.items if item.path == request.path]
    cases = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_jobs_with_sql())
@pytest.mark.parametrize("tables", SOURCE_DIR_FIXTURES)
def test_job_output_matches_expected_sql(request, results, name, tables):
    source_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        results[name, tables].result(), source_dir, load_expected_sql(name)
    )


def test_only_approximate_streaming_and_other_source_jobs_lack_expected_sql():
    missing_sql = {name for name in JOBS if not name.startswith("stream_")} - set(
        list_jobs_with_sql()
    )
    approximate_jobs = {"quality_distinct_estimates", "quality_dominant_values"}
    assert missing_sql == {*approximate_jobs, "load_lookups", "refresh_patient_mart"}
