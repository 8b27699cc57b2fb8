"""Compare each job that has a reference query in its ``*_sql`` module with DuckDB's result.

Each job runs on sample data, empty tables and edge-case data. The edge-case run uses the execution
strategies intended for very large tables.
"""

from importlib import import_module
from importlib.util import find_spec

import pytest

from marketweave.plans.catalog import get_all_jobs
from marketweave.session import session_options
from marketweave.sources.scratch import scratch_scope
from tests.support import LARGE_SCALE_OPTIONS, assert_same_table, run_sql, side_by_side

SESSION_OPTIONS = {
    "small_data": {},
    "awkward_data": LARGE_SCALE_OPTIONS,
    "empty_data": {},
}


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def job_results(request, spark):
    data_dirs = {data: request.getfixturevalue(data) for data in SESSION_OPTIONS}

    def run_job(name, data):
        session = spark.newSession()
        with session_options(session, SESSION_OPTIONS[data]), scratch_scope():
            return JOBS_WITH_SQL[name](session, data_dirs[data]).toArrow()

    with side_by_side(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("data", SESSION_OPTIONS)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, job_results, name, data):
    expected = run_sql(
        request.getfixturevalue(data), get_reference_sql(JOBS_WITH_SQL[name])
    )
    assert data != "awkward_data" or len(expected) > 0
    assert_same_table(job_results[request.node.nodeid].result(), expected)
