"""Test that a PageRank iteration without hubs shuffles twice: from items to groups and back."""

import pytest

from lendlake.operators import graph
from tests.support.costs import plans_written


def test_iteration_without_hubs_uses_two_shuffles_and_no_broadcast(spark):
    edges = spark.createDataFrame(
        [(0, 0), (1, 0), (1, 1), (2, 1)], "item long, group long"
    )
    with plans_written() as plans:
        ranks = dict(graph.page_rank(edges, 0.5, 1e-3).collect())
    assert ranks == pytest.approx({0: 5 / 3, 1: 8 / 3, 2: 5 / 3}, rel=1e-3)
    iteration_plans = [plan for plan in plans if "InMemoryTableScan" in plan]
    assert iteration_plans
    for plan in iteration_plans:
        assert "Broadcast" not in plan
        assert (
            plan.count("ENSURE_REQUIREMENTS") <= 2 * graph._RANK_CHECKPOINT_INTERVAL + 1
        )
