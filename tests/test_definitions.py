"""Test that every job with a SQL definition returns the same rows as its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from longshot.definitions import list_definitions
from longshot.jobs import get_all_jobs
from tests.awkward import write_edge_case_tables
from tests.comparing import assert_same_rows, run_reference_query

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in get_all_jobs().items() if name in list_definitions()
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def results(request, spark, small_source, tiny_source, tmp_path_factory):
    """Yield an (actual, expected) future per selected job. Jobs run concurrently, as one leaves most cores idle."""
    use_edge_cases = request.param == "awkward"
    source = (
        write_edge_case_tables(tiny_source, tmp_path_factory.mktemp("awkward"))
        if use_edge_cases
        else small_source
    )
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_jobs = [case["name"] for case in cases if case["results"] == request.param]

    def run_job_and_reference(name):
        return JOBS_WITH_REFERENCE_SQL[name](
            spark, source
        ).toArrow(), run_reference_query(name, source)

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job_and_reference, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_query(results, name):
    assert_same_rows(*results[name].result())
