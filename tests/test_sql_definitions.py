"""Run every job on typical and edge-case tables, comparing results with DuckDB wherever reference SQL exists."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from skyledger.cli import available_jobs
from tests.support.compare import assert_rows_match_sql, get_reference_sql

JOBS = list(available_jobs().values())


@pytest.fixture(scope="module")
def outcome(spark, request):
    """Yield a function returning a job's dtypes and rows. Jobs on tiny tables mostly wait, so they run concurrently."""

    def run_job(job, data_dir):
        result_df = job(spark, data_dir)
        return result_df.dtypes, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures = {}
    for case in selected_cases:
        with suppress(pytest.skip.Exception):
            futures[case["job"], case["folder"]] = pool.submit(
                run_job, case["job"], request.getfixturevalue(case["folder"])
            )
    yield lambda job, folder: futures[job, folder].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "degenerate_dir", "empty_dir"]
)
@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(outcome, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows_match_sql(*outcome(job, folder), get_reference_sql(job), data_dir)


@pytest.mark.parametrize("folder", ["degenerate_dir", "empty_dir"])
@pytest.mark.parametrize("job", [job for job in JOBS if not get_reference_sql(job)])
def test_job_without_reference_sql_returns_no_nan_or_infinity(outcome, job, folder):
    _, rows = outcome(job, folder)
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
