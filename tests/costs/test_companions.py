"""Test that pairs are counted within each item's partition, so rare pairs are never shuffled."""

from math import comb

from lendlake.operators.cooccurrence import top_partners
from tests.support.compare import assert_same_rows
from tests.support.costs import stages_run


def test_single_occurrence_pairs_are_not_shuffled(spark):
    edges = [
        (100 * group + offset, group) for group in range(20) for offset in range(100)
    ]
    edges += [(item, -1 - item) for item in range(2000)] + [(0, 50), (1, 50)]
    df = spark.createDataFrame(edges, "item long, group long")
    with stages_run(spark) as stages:
        result = top_partners(df, min_shared=2, k=3)
    assert_same_rows(result, [(0, 1, 2, 1), (1, 0, 2, 1)])
    assert sum(stage.rows_shuffled for stage in stages) < 20 * comb(100, 2) / 4
