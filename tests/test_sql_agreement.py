"""Check that every job expressible in SQL returns the same result as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedgauge.jobs import JOBS
from tests.compare import REFERENCE_SQL, assert_results_equal, run_sql


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test case. Jobs run concurrently, as small ones leave most cores idle."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["tables"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(results, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(REFERENCE_SQL[name], data_dir)
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_results_equal(results[name, data_dir].result(), expected)
