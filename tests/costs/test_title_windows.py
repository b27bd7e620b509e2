"""Test that windowed loan counts scale by adding tasks, keeping rows per task bounded."""

from datetime import date, timedelta

from lendlake.operators import joins
from lendlake.streaming.totals import stream_high_demand_titles
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.costs import stages_run


def test_weekly_and_window_aggregations_use_bounded_partitions(
    spark, export, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 100)
    days = [date(2023, 1, 1) + timedelta(loan_id % 97) for loan_id in range(1200)]
    source = export(
        books=[(book, f"Title {book}", days[0], None) for book in range(30)],
        book_instances=[(book, book, None, "c") for book in range(30)],
        book_loans=[
            (loan_id, loan_id % 30, None, day, day) for loan_id, day in enumerate(days)
        ],
    )
    with stages_run(spark) as stages:
        result = stream_high_demand_titles(spark, source)
    assert_same_rows(result, run_reference_sql(stream_high_demand_titles, source))
    weekly_stage, window_stage = (
        stage for stage in stages if stage.rows_received and stage.rows_written
    )
    assert weekly_stage.tasks >= 12
    assert window_stage.tasks >= 4 * weekly_stage.rows_written / 100
