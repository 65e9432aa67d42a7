"""Compare every job that has an exact result with its SQL or brute-force reference."""

import pytest

from postfeed.jobs import all_jobs, get_job_options
from tests.support.compare import assert_rows, expected_rows, is_exact

JOBS = all_jobs()
EXACT_JOBS = [name for name, job in JOBS.items() if is_exact(job)]
EXACT_BATCH_JOBS = [
    name for name in EXACT_JOBS if "live" not in get_job_options(JOBS[name])
]


@pytest.mark.parametrize("name", EXACT_BATCH_JOBS)
def test_large_scale_plans_match_reference_on_edge_cases(
    large_scale_spark, odd_dir, name
):
    expected = expected_rows(JOBS[name], odd_dir)
    assert expected
    assert_rows(JOBS[name](large_scale_spark, odd_dir), expected)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
