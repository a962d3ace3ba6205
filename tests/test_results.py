"""Tests that compare each job's result with its reference SQL query, where one exists."""

import re
from functools import partial

import pytest

from tests.helpers import JOBS, assert_matches_sql, get_executed_plan, get_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def check_job(spark, data_dir: str, name: str) -> None:
    result = JOBS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result)
    )
    assert_matches_sql(result, data_dir, get_reference_sql(name))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_typical_tables(spark, small_dir, name, together):
    together(partial(check_job, spark, small_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, name, together):
    together(partial(check_job, spark, awkward_dir))
