"""Test loan admission against sequential reference implementations."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendlake import Database, OutputTable
from lendlake.errors import RefusedRowsError, SourceChangedError
from lendlake.plans.lending.admissions import (
    admit_loans,
    admit_loans_then_bill,
    borrow_books,
)
from lendlake.plans.lending.alternatives import (
    admit_loans_free_copy,
    admit_loans_three_at_a_time,
)
from tests.support import models
from tests.support.compare import assert_same_rows, run_reference_sql, collect_rows
from tests.support.exports import read_rows
from tests.support.stops import run_with_crashes

DAY = date(2024, 2, 15)
NOON = datetime(2024, 2, 15, 12)


@pytest.mark.parametrize("data_set", ["sample", "awkward", "empty"])
def test_concurrent_loan_limit_matches_reference(spark, request, data_set):
    source = request.getfixturevalue(data_set)
    expected = models.reference_admit_by_open_loans(source, limit=3)
    assert_same_rows(admit_loans_three_at_a_time(spark, source), expected)


@pytest.mark.parametrize("data_set", ["sample", "awkward", "empty"])
def test_free_copy_admission_matches_reference(spark, request, data_set):
    source = request.getfixturevalue(data_set)
    assert_same_rows(
        admit_loans_free_copy(spark, source), models.reference_admit_free_copy(source)
    )


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(rng=st.randoms(use_true_random=True), limit=st.integers(1, 8))
def test_all_admission_rules_match_reference_under_high_contention(
    spark, export, rng, limit
):
    def random_loan() -> tuple:
        loan_date = DAY + timedelta(days=rng.randrange(60))
        due_date = loan_date + timedelta(days=rng.randint(-1, 5))
        return (
            rng.choice([1, 1, 2, 9, None]),
            rng.choice([1, 1, 2, 9, None]),
            loan_date,
            due_date,
        )

    source = export(
        users=[(1, "Ana"), (2, "Ivo")],
        book_instances=[(1, None, None, "a"), (2, None, None, "b")],
        book_loans=[(key, *random_loan()) for key in range(10)],
        loan_requests=[(key, NOON, *random_loan()) for key in range(600)],
    )
    lifetime_limit_df = admit_loans(spark, source, limit=limit)
    assert_same_rows(lifetime_limit_df, models.reference_admit_loans(source, limit))
    concurrent_limit_df = admit_loans_three_at_a_time(spark, source, limit=limit)
    assert_same_rows(
        concurrent_limit_df, models.reference_admit_by_open_loans(source, limit)
    )
    assert_same_rows(
        admit_loans_free_copy(spark, source), models.reference_admit_free_copy(source)
    )


def test_batching_and_crashes_do_not_change_decisions_or_tables(spark, awkward, output):
    db = Database(spark, awkward)
    partial_db = db.with_tables(
        loan_requests=db["loan_requests"].filter("request_id < 65536")
    )
    run_with_crashes(lambda: admit_loans(spark, partial_db, output))
    decisions = models.reference_admit_loans(awkward, limit=3)
    assert_same_rows(admit_loans(spark, db, output), decisions)

    requests = models.distinct(awkward, "loan_requests", "request_id")
    new_loans = [
        (loan_id, *list(request.values())[2:])
        for request, (_, _, status, loan_id) in zip(requests, decisions)
        if status == "accepted"
    ]
    assert_same_rows(
        Database(spark, output)["book_loans"],
        collect_rows(db["book_loans"]) + new_loans,
    )
    quarantine_df = OutputTable(spark, f"{output}/quarantine/loan_requests").read()
    rejected = [
        (key, status) for key, _, status, _ in decisions if status != "accepted"
    ]
    assert_same_rows(quarantine_df.select("request_id", "status"), rejected)


def test_strict_admission_writes_nothing_if_any_request_is_rejected(
    spark, export, output
):
    requests = [(key, NOON, None, 1, DAY, DAY) for key in range(4)]
    source = export(users=[(1, "Ana")], loan_requests=requests)
    with pytest.raises(RefusedRowsError, match="1 over_limit"):
        admit_loans(spark, source, output, strict=True)
    assert not Path(output).exists()


def test_borrow_books_sets_dates_and_allows_overlapping_loans_of_same_copy(
    spark, export, output
):
    source = export(
        users=[(1, "Ana"), (2, "Ivo")],
        book_instances=[(7, None, None, "a")],
        loan_requests=[(1, NOON, 7, 1, None, None), (2, NOON, 7, 2, DAY, date.min)],
    )
    borrow_books(spark, source, output)
    expected = [(1, 7, 1, DAY, date(2024, 3, 6)), (2, 7, 2, DAY, date(2024, 3, 6))]
    assert_same_rows(Database(spark, output)["book_loans"], expected)
    assert read_rows(source, "book_loans") == []


def test_year_end_billing_does_not_double_bill_after_crash(spark, awkward, output):
    run_with_crashes(
        lambda: admit_loans_then_bill(spark, awkward, output), commits_per_run=6
    )
    debts_df = OutputTable(spark, f"{output}/debts").read()
    assert_same_rows(debts_df, run_reference_sql(admit_loans_then_bill, awkward))


def test_admit_loans_and_borrow_books_share_state_and_loan_limit(spark, export, output):
    def export_requests(*request_ids: int) -> str:
        requests = [(key, NOON, None, 1, DAY, DAY) for key in request_ids]
        return export(users=[(1, "Ana")], loan_requests=requests)

    admit_loans(spark, export_requests(1, 2), output)
    result_df = borrow_books(spark, export_requests(3, 4), output).select(
        "loan_id", "fee_per_day", "status"
    )
    accepted = [(1, None, "accepted"), (2, None, "accepted"), (3, 40, "accepted")]
    assert_same_rows(result_df, [*accepted, (None, 40, "over_limit")])


def test_admit_loans_raises_if_source_loans_changed(spark, export, output):
    tables = {"users": [(1, "Ana")], "loan_requests": [(1, NOON, None, 1, DAY, DAY)]}
    loans = [(key, None, 1, date(2020, 1, key), DAY) for key in (1, 2)]
    admit_loans(spark, export(**tables, book_loans=loans[:1]), output)
    with pytest.raises(SourceChangedError):
        admit_loans(spark, export(**tables, book_loans=loans), output)
