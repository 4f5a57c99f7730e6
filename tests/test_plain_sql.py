"""Test that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from placeknot.jobs import discover_jobs
from placeknot.plain_sql import plain_sql
from tests.compare import assert_same_rows, connect

JOBS_WITH_SQL = {name: job for name, job in discover_jobs().items() if plain_sql(job)}
INPUT_DIR_FIXTURES = [
    "odd_dir",
    *(
        pytest.param(fixture_name, marks=pytest.mark.slow)
        for fixture_name in ("sample_dir", "empty_dir")
    ),
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Jobs run concurrently because a small job uses only one core."""

    def run_job(job, input_dir):
        return job(spark, input_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["folder"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", INPUT_DIR_FIXTURES)
@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, job, folder):
    expected = (
        connect(request.getfixturevalue(folder)).sql(plain_sql(job)).to_arrow_table()
    )
    assert expected.num_rows > 0 or folder == "empty_dir"
    assert_same_rows(results[job, folder].result(), expected)
