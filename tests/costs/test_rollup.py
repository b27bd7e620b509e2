"""Test that cube aggregation scales by adding tasks, keeping rows per task bounded."""

from lendlake.operators import joins
from lendlake.operators.aggregates import cube_distinct_counts
from tests.support.compare import assert_same_rows
from tests.support.costs import stages_run


def test_cube_cells_and_subtotals_use_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 100)
    df = spark.range(2000).selectExpr("id % 2 AS side", "id * 64 AS reader")
    with stages_run(spark) as stages:
        cells = cube_distinct_counts(df, ["side"], {"readers": "reader"}).collect()
    assert_same_rows(
        cells, [(0, 0, 1000, 1000), (0, 1, 1000, 1000), (1, None, 2000, 2000)]
    )
    large_stages = [stage for stage in stages if stage.rows_received >= 2000]
    assert large_stages and all(
        stage.rows_received <= 100 * stage.tasks for stage in large_stages
    )
