"""Tests that every job with a SQL definition returns the same rows as its SQL on edge-case data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rentmill.catalog import find_jobs, sql_definition
from tests.support.compare import assert_matches_sql
from tests.support.plans import get_physical_plan, recording_written_plans

JOBS = {name: job for name, job in find_jobs().items() if sql_definition(name)}
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir) -> Iterator[dict[str, Future]]:
    """Yield a future per selected job. Checks run concurrently because no job uses all cores."""

    def check_job(name: str) -> None:
        with recording_written_plans() as plans:
            result_df = JOBS[name](spark, awkward_dir)
        assert_matches_sql(result_df, awkward_dir, sql_definition(name))
        plans.append(get_physical_plan(result_df))
        assert not [op for op in FORBIDDEN_OPERATORS for plan in plans if op in plan]

    tests = (item for item in request.session.items if item.module is request.module)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check_job, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(outcomes, name):
    outcomes[name].result()
