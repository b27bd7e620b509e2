"""Test that the open-loan sweep line scales by adding tasks, keeping rows per task bounded."""

from datetime import date

from pyspark.sql import functions as F

from lendlake.operators import joins
from lendlake.operators.intervals import compute_open_loan_counts
from tests.support.compare import assert_same_rows
from tests.support.costs import stages_run


def test_open_loan_counts_use_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 100)
    day = F.lit(date(2023, 1, 1))
    loans = spark.range(1000).withColumns({"loan_date": day, "due_date": day})
    with stages_run(spark) as stages:
        counts = (
            compute_open_loan_counts(loans, ["id"]).select("id", "open_loans").collect()
        )
    assert_same_rows(
        counts, [(book, open_loans) for book in range(1000) for open_loans in (0, 1)]
    )
    assert stages and all(stage.rows_received <= 100 * stage.tasks for stage in stages)
