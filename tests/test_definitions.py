"""Check that every job with reference SQL matches the result of that SQL on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendlake.jobs import all_jobs, get_reference_sql
from tests.support.compare import assert_same_rows, run_reference_sql

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}
DATA_SETS = ("sample", "awkward", "empty")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since serial execution leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["data_set"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, data_set): pool.submit(
                _run_job, spark, name, request.getfixturevalue(data_set)
            )
            for name, data_set in cases
        }
        pool.shutdown(cancel_futures=True)


def _run_job(spark, name, folder):
    return JOBS[name](spark, folder).toArrow()


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(request, results, name, data_set):
    expected = run_reference_sql(JOBS[name], request.getfixturevalue(data_set))
    actual = results[name, data_set].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        actual, expected, ordered="\nORDER BY" in get_reference_sql(JOBS[name])
    )
