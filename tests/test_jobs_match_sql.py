"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from perdure.jobs.catalog import JOBS, get_job_sql
from tests.compare import assert_same_rows, run_sql

JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_export(spark, data_root, side_by_side, name):
    data_dir = str(data_root / "sf0.01")
    actual = side_by_side(
        lambda job_name: JOBS[job_name](spark, data_dir).toArrow(), name
    )
    assert_same_rows(actual, run_sql(get_job_sql(name), data_dir))


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if not name.startswith("stream_")]
)
def test_job_matches_sql_on_edge_cases_with_split_groups(
    spark, odd_dir, split_groups, side_by_side, name
):
    expected = run_sql(get_job_sql(name), odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        side_by_side(lambda job_name: JOBS[job_name](spark, odd_dir).toArrow(), name),
        expected,
    )
