"""Physical-plan properties: no Cartesian products and no Python evaluation
in the relational jobs."""

import pytest

from tessera.plans import clicks, links

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trace_needs_no_product(spark, sf001):
    from tessera.plans import examples
    text = plan_text(examples.trace_of_square(spark, sf001))
    assert not [f for f in FORBIDDEN if f in text]
    # One join of entries with their mirrors; no aggregation over (i, j) cells.
    assert text.count("Join") == 1


def test_pagerank_result_plan_is_clean(spark, sf001):
    ranks = links.pagerank_all_distinct(spark, sf001)
    assert not [f for f in FORBIDDEN if f in plan_text(ranks)]
