"""Test that each job with a reference SQL statement matches its rows, column names and types."""

from __future__ import annotations

from contextlib import nullcontext
from threading import Lock

import pytest

from shopstrata.jobs import JOBS
from shopstrata.statements import list_sql_jobs, load_statement
from tests.compare import assert_matches_sql
from tests.overlap import started_cases


@pytest.fixture(scope="module")
def comparisons(request, archives):
    def compare_with_sql(job: str, archive: str) -> None:
        session, folder = archives[archive]
        # All sessions share one catalog, so publish one warehouse at a time to avoid table name collisions.
        with catalog_lock if job == "warehouse_publish" else nullcontext():
            assert_matches_sql(JOBS[job](session, folder), folder, load_statement(job))

    catalog_lock = Lock()
    with started_cases(
        request, test_job_matches_its_statement, compare_with_sql
    ) as futures:
        yield futures


@pytest.mark.parametrize("archive", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_its_statement(request, comparisons, job, archive):
    comparisons[request.node.nodeid].result()


def test_every_job_is_documented():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
