"""Test that every job with a plain SQL equivalent returns exactly the same rows as that query."""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tillhouse.catalog import JOBS
from tillhouse.plain_sql import SQL_FILES

pytestmark = pytest.mark.overlapped

JOBS_WITH_SQL = [name for name in JOBS if name in SQL_FILES]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in SQL_FILES]

EXPENSIVE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["awkward", "random", "empty", "sf0.01"])
def test_job_matches_plain_sql(spark, folders, data, name):
    result_df = JOBS[name](spark, folders[data])
    assert not EXPENSIVE_OPERATOR_PATTERN.search(get_physical_plan(result_df))
    assert_matches_sql(result_df, name, folders[data])


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_has_same_schema_on_edge_case_and_empty_input(
    spark, folders, name
):
    edge_case_result_df = JOBS[name](spark, folders["awkward"])
    empty_result_df = JOBS[name](spark, folders["empty"])
    assert not EXPENSIVE_OPERATOR_PATTERN.search(get_physical_plan(edge_case_result_df))
    assert edge_case_result_df.dtypes == empty_result_df.dtypes
    assert len(edge_case_result_df.collect()) >= len(empty_result_df.collect())
