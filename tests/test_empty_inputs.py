"""Test that on empty inputs, jobs return empty or all-zero results or fail only a quality gate."""

from concurrent.futures import ThreadPoolExecutor

from rentmill.catalog import find_jobs
from rentmill.quality.checks import QualityError
from tests.support.inputs import write_inputs

QUALITY_GATED_JOBS = (
    "bronze_append_load",
    "bronze_full_refresh",
    "bronze_refresh_keep_markup",
    "bronze_upsert_load",
    "daily_refresh",
)
FIXED_ROW_COUNTS = {
    "column_profile": 13,
    "quality_suite": 22,
    "source_freshness": 1,
    "warehouse_build": 4,
}


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    data_dir = write_inputs(tmp_path)
    jobs = {
        name: job
        for name, job in find_jobs().items()
        if ".recipes." not in job.__module__
    }

    def run_job(name: str) -> int | str:
        try:
            return len(jobs[name](spark, data_dir).collect())
        except QualityError:
            return "stopped"
        except Exception as error:
            return repr(error)

    with ThreadPoolExecutor(4) as pool:
        outcomes = dict(zip(jobs, pool.map(run_job, jobs), strict=True))
    assert (
        outcomes
        == dict.fromkeys(jobs, 0)
        | dict.fromkeys(QUALITY_GATED_JOBS, "stopped")
        | FIXED_ROW_COUNTS
    )
