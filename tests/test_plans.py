"""Physical plan shape of the core queries."""

import pytest

from kith.plans import graph_queries, mutual_queries, review_queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        mutual_queries.mutual_friends_all,
        mutual_queries.mutual_friends_paired,
        graph_queries.triangle_count,
        review_queries.user_rating_in_place,
        review_queries.top_businesses_join_first,
    ],
)
def test_no_python_or_cartesian(spark, small, query):
    plan = _plan(query(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_top_k_is_take_ordered(spark, small):
    assert "TakeOrderedAndProject" in _plan(review_queries.top_businesses_join_first(spark, small))


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(review_queries.business_star_totals(spark, small))
    assert "ReadSchema: struct<business_id:string,stars:string>" in plan


def test_group_limit_before_shuffle(spark, small):
    plan = _plan(graph_queries.closest_friends_per_user(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
