"""Compare jobs that have exactly defined results with their reference SQL."""

import pytest

from newsloom.jobs import JOBS
from newsloom.plans import sql
from tests.comparing import JobResults, assert_same_rows, run_in_duckdb

EXACT_JOBS = [name for name in JOBS if name in sql.names()]


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    results = JobResults(spark, awkward_dir)
    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_on_awkward_rows"
    )
    results.compute(item.callspec.params["name"] for item in selected_tests)
    return results


@pytest.mark.parametrize("name", ["replay_all_impressions", "classification_metrics"])
def test_matches_reference_sql_on_sample_data_without_broadcasts(
    spark, sample_dir, without_broadcasts, name
):
    assert_same_rows(
        JOBS[name](spark, sample_dir).toArrow(), run_in_duckdb(name, sample_dir)
    )
