"""Test every job against its reference SQL and on empty input tables."""

import pytest

from flowcast import statements
from flowcast.cli import discover_jobs
from tests import made_up
from tests.comparison import assert_matches_sql
from tests.plans import assert_scalable, run_with_plans

pytestmark = pytest.mark.side_by_side

JOBS = discover_jobs()
SKEW_PRONE_JOBS = [
    "compact_cell_store",
    "monitor_networks",
    "neighbourhood_speed",
    "point_in_time_forecasts",
    "serving_skew_report",
    "stream_archive_restart",
    "stream_deduplicated_cells",
    "stream_monitor_sessions",
    "strict_batch_load",
]


@pytest.mark.parametrize("job", statements.list_sql_jobs())
def test_job_matches_sql_on_sample_data(spark, sample_dir, job):
    assert_matches_sql(JOBS[job](spark, sample_dir), job, sample_dir)


@pytest.mark.parametrize("job", statements.list_sql_jobs())
def test_job_matches_sql_on_edge_cases_without_broadcasts(
    shuffling_spark, awkward_dir, job
):
    result, plans = run_with_plans(JOBS[job], shuffling_spark, awkward_dir)
    assert_matches_sql(result, job, awkward_dir)
    assert_scalable(plans)


@pytest.mark.parametrize(
    "job", ["compact_cell_store", "quarantine_messages", "strict_batch_load"]
)
def test_job_scans_source_once_for_all_outputs(shuffling_spark, folder_with, job):
    data_dir = folder_with(**made_up.make_edge_case_tables())
    _, plans = run_with_plans(JOBS[job], shuffling_spark, data_dir)
    # Every plan that reads the cache repeats the cached subplan under InMemoryRelation, but it only runs once.
    outer_plans, cached_plans = zip(
        *(plan.partition("InMemoryRelation")[::2] for plan in plans)
    )
    assert (
        sum(plan.count("Generate inline") for plan in [*outer_plans, cached_plans[0]])
        == 1
    )


@pytest.mark.parametrize("job", SKEW_PRONE_JOBS)
def test_job_matches_sql_with_skewed_keys(shuffling_spark, folder_with, job):
    data_dir = folder_with(**made_up.make_skewed_tables())
    assert_matches_sql(JOBS[job](shuffling_spark, data_dir), job, data_dir)


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_handles_empty_tables(spark, folder_with, job):
    assert len(JOBS[job](spark, folder_with()).collect()) == (
        121 if job == "confusion_matrix" else 0
    )
