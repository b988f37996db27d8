"""Test that every job with a reference SQL query matches it on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.sessions import create_stress_session
from tillwatch.plans import sql
from tillwatch.plans.catalog import JOBS

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {"ordinary": data_dir, "awkward": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single job on tables this small leaves most cores idle."""

    def run_job(job: str, tables: str):
        session = (
            create_stress_session(spark) if tables == "awkward" else spark.newSession()
        )
        return JOBS[job](session, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", sql.list_job_names())
@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
def test_job_matches_reference_sql(results, folders, job, tables):
    assert_matches_sql(results[job, tables].result(), folders[tables], job)
