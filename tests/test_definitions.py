"""Tests that each job with a plain SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from grainhouse.definitions import list_definition_names, load_sql_definition
from grainhouse.jobs import JOBS
from tests.comparing import assert_same_rows, run_sql

DEFINED_JOBS = [name for name in JOBS if name in list_definition_names()]
SESSION_FIXTURE_BY_DATASET = {
    "small_extracts": "spark",
    "awkward": "cramped_spark",
    "empty": "spark",
}


@pytest.fixture(scope="module", params=SESSION_FIXTURE_BY_DATASET)
def runs(request):
    """Yield the input directory and a future per selected job. Small jobs are mostly idle, so they run concurrently."""
    input_dir = request.getfixturevalue(request.param)
    session = request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[request.param])
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["runs"] == request.param
    ]
    pool = ThreadPoolExecutor(8)
    yield input_dir, {
        name: pool.submit(lambda job=JOBS[name]: job(session, input_dir).toArrow())
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(runs, name):
    input_dir, futures = runs
    assert_same_rows(
        futures[name].result(), run_sql(input_dir, load_sql_definition(name))
    )
