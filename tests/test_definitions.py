"""Test each job against its SQL definition on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chalkline.catalog import JOBS
from tests.support.duck import DEFINITIONS, assert_matches_sql_definition


@pytest.fixture(scope="module")
def results(request, spark, small_dir, awkward_dir, empty_dir):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""
    data_dirs = {"small": small_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_job(name, dataset):
        return JOBS[name](spark, data_dirs[dataset]).toArrow(), data_dirs[dataset]

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(results, name, tables):
    result, data_dir = results[name, tables].result()
    assert_matches_sql_definition(result, name, data_dir)
    assert result.num_rows or tables != "awkward"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() - DEFINITIONS.keys()))
def test_job_without_sql_definition_accepts_empty_tables(results, name, tables):
    result, _ = results[name, tables].result()
    assert not any(value for row in result.to_pylist() for value in row.values())
