"""Test that each query with exact results matches its reference SQL in columns, types and rows."""

import pytest

from tests.stated_results import EXPECTED_SQL_BY_JOB
from tests.support import assert_matches_sql, get_physical_plan, sample_dir

parametrize_queries = pytest.mark.parametrize(
    "query", EXPECTED_SQL_BY_JOB, ids=lambda query: query.__name__
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@parametrize_queries
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, query):
    assert (
        assert_matches_sql(
            query(spark, awkward_dir), EXPECTED_SQL_BY_JOB[query], awkward_dir
        )
        > 0
    )


@parametrize_queries
def test_matches_reference_sql_on_sample_data(spark, query):
    data_dir = sample_dir("sf0.01")
    result_df = query(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert assert_matches_sql(result_df, EXPECTED_SQL_BY_JOB[query], data_dir) > 0
