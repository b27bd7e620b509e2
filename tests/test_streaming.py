"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest

from lendlake import Database, OutputTable
from lendlake.errors import SourceChangedError
from lendlake.plans.lending.admissions import admit_loans
from lendlake.plans.reports.loans import member_debts
from lendlake.streaming import Pacing, intake, patterns, totals
from tests.support.compare import assert_same_rows, run_reference_sql, query
from tests.support.exports import read_rows, write_rows
from tests.support.stops import run_with_crashes

FEED_BY_JOB = {
    intake.stream_land_requests: "loan_requests",
    intake.admit_loan_stream: "loan_requests",
    intake.stream_hold_orphan_copies: "staged_rows",
    totals.stream_hourly_library_requests: "loan_requests",
    totals.stream_high_demand_titles: "book_loans",
    totals.stream_member_debts: "book_loans",
    patterns.stream_member_visits: "loan_requests",
    patterns.stream_contested_copies: "loan_requests",
}
DAY = date(2024, 1, 8)


def append_feed_file(source_dir: Path, table_name: str, rows: list) -> None:
    table_dir = source_dir / f"{table_name}.parquet"
    write_rows(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
    )


def make_request(request_id: int, minute: int, user_id: int = 1) -> tuple:
    return (
        request_id,
        datetime(2024, 1, 8, 9 + minute // 60, minute % 60),
        None,
        user_id,
        DAY,
        DAY,
    )


@pytest.fixture(autouse=True)
def early_merges(monkeypatch):
    """Lower the compaction threshold so that three batches trigger compaction in every table."""
    monkeypatch.setattr("lendlake.sources.output.FOLDERS_PER_TIER", 2)


@pytest.mark.parametrize("job", FEED_BY_JOB, ids=lambda job: job.__name__)
def test_out_of_order_batches_with_crash_before_each_commit(
    spark, awkward, tmp_path, output, job
):
    rows = read_rows(awkward, FEED_BY_JOB[job])
    random.Random(3).shuffle(rows)
    for batch_index in range(3):
        append_feed_file(tmp_path, FEED_BY_JOB[job], rows[batch_index::3])
    source = Database(spark, tmp_path, awkward)
    result_df = run_with_crashes(
        lambda: job(spark, source, output, pacing=Pacing(max_files=1))
    )
    assert_same_rows(result_df, run_reference_sql(job, awkward))
    for manifest_dir in Path(output).rglob("_manifests"):
        table = OutputTable(spark, str(manifest_dir.parent))
        assert len(table.locations) - len(table.inherited) < len(table.arrivals())
        assert len(table.batches) <= 2


def test_empty_feed_returns_no_rows_then_ingests_new_files(spark, tmp_path, output):
    (tmp_path / "loan_requests.parquet").mkdir()
    assert intake.stream_land_requests(spark, tmp_path, output).count() == 0
    append_feed_file(tmp_path, "loan_requests", [make_request(1, 0)])
    assert_same_rows(
        intake.stream_land_requests(spark, tmp_path, output), [make_request(1, 0)]
    )


def test_invalid_requests_are_quarantined_once(spark, awkward, output):
    intake.stream_land_requests(spark, awkward, output)
    quarantine_df = OutputTable(spark, f"{output}/quarantine/landed_requests").read()
    expected_sql = """
        SELECT DISTINCT request_id, if(due_date < loan_date, 'bad_dates', 'missing_value')
        FROM loan_requests WHERE (due_date >= loan_date) IS NOT TRUE
    """
    assert_same_rows(
        quarantine_df.select("request_id", "reason"), query(awkward, expected_sql)
    )


def test_late_request_merges_two_visit_sessions_after_restart(spark, tmp_path, output):
    append_feed_file(
        tmp_path, "loan_requests", [make_request(1, 0), make_request(2, 60)]
    )
    assert patterns.stream_member_visits(spark, tmp_path, output).count() == 2
    append_feed_file(
        tmp_path, "loan_requests", [make_request(3, 30), make_request(1, 0)]
    )
    expected = [(1, datetime(2024, 1, 8, 9), datetime(2024, 1, 8, 10), 3)]
    assert_same_rows(patterns.stream_member_visits(spark, tmp_path, output), expected)


def test_admission_does_not_double_count_its_own_loans(spark, export, tmp_path, output):
    source = export(users=[(1, "Ana")], book_loans=[(50, None, 1, DAY, DAY)])
    append_feed_file(tmp_path, "loan_requests", [make_request(9, 0)])
    intake.admit_loan_stream(spark, Database(spark, tmp_path, source), output)
    append_feed_file(
        tmp_path,
        "loan_requests",
        [make_request(9, 0), make_request(2, 0), make_request(3, 0)],
    )
    counts_df = intake.admit_loan_stream(
        spark, Database(spark, output, tmp_path, source), output
    )
    assert_same_rows(counts_df, [(1, 2, 1, 0)])
    decisions_df = OutputTable(spark, f"{output}/loan_decisions").read()
    assert_same_rows(
        decisions_df.select("request_id", "loan_id"), [(9, 51), (2, 52), (3, None)]
    )
    assert Database(spark, output)["book_loans"].count() == 3


def test_debt_stream_tracks_new_loans_and_rejects_source_overwrite(
    spark, export, tmp_path, output
):
    source = export(
        users=[(1, "Ana")],
        libraries=[(1, "Central", 0, 1)],
        book_instances=[(1, None, 1, "a")],
        book_loans=[(50, 1, 1, DAY, DAY)],
    )
    loans_dir = str(tmp_path / "desk")
    next_day = date(2024, 1, 9)
    for loan_count in (2, 3):
        append_feed_file(
            tmp_path,
            "loan_requests",
            [(loan_count, datetime(2024, 1, 8), 1, 1, DAY, DAY)],
        )
        admit_loans(spark, Database(spark, tmp_path, source), loans_dir)
        db = Database(spark, loans_dir, source)
        debts_df = totals.stream_member_debts(spark, db, output, as_of=next_day)
        assert_same_rows(debts_df, [(1, 0, loan_count, 40 * loan_count)])
        assert_same_rows(
            member_debts(spark, db, as_of=next_day), [("Ana", str(40 * loan_count))]
        )
    OutputTable(spark, f"{loans_dir}/book_loans").replace(db["book_loans"])
    with pytest.raises(SourceChangedError):
        totals.stream_member_debts(
            spark, Database(spark, loans_dir, source), output, as_of=next_day
        )
