"""Tests for derived circulation tables and transfer plans."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import functions as F

from lendlake import Database
from lendlake.plans.circulation.stock import book_availability, copy_utilisation
from lendlake.plans.circulation.transfers import plan_copy_transfers
from lendlake.plans.circulation.warehouse import (
    loan_fact_table,
    refresh_monthly_circulation,
)
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    query,
    collect_rows,
)
from tests.support.stops import run_with_crashes

STOCK_BALANCES_SQL = """
    WITH copies AS (
        SELECT * FROM book_instances JOIN libraries USING (library_id) WHERE book_id IS NOT NULL
    ), wanted AS (
        SELECT DISTINCT * FROM loan_requests JOIN copies USING (instance_id)
        WHERE due_date >= loan_date
    ), demand AS (
        SELECT book_id, library_id, count(*) AS at_once
        FROM wanted one JOIN wanted other USING (book_id, library_id)
        WHERE one.loan_date BETWEEN other.loan_date AND other.due_date
        GROUP BY book_id, library_id, one.request_id
    ), busy AS (
        SELECT instance_id FROM wanted
        UNION SELECT instance_id FROM book_loans JOIN copies USING (instance_id)
        WHERE due_date >= greatest(loan_date, DATE '2023-12-15' - 90)
    )
    SELECT book_id, library_id,
           count(DISTINCT instance_id) - coalesce(max(at_once), 0),
           coalesce(list(DISTINCT instance_id) FILTER (instance_id NOT IN (FROM busy)), [])
    FROM copies LEFT JOIN demand USING (book_id, library_id)
    GROUP BY book_id, library_id
"""


def test_rebuilding_month_overwrites_only_its_partition(spark, export, output):
    days = [date(2023, month, 9) for month in (1, 2, 3)]
    original = export(book_loans=[(day.month, None, 1, day, day) for day in days])
    loan_fact_table(spark, original, output)
    original_files = set(Path(output, "loan_facts").rglob("*.parquet"))
    partitions = sorted(path.name for path in Path(output, "loan_facts").glob("*=*"))
    assert partitions == [f"loan_month=2023-0{month}-01" for month in (1, 2, 3)]

    corrected = export(book_loans=[(day.month, None, 2, day, day) for day in days])
    facts_df = loan_fact_table(spark, corrected, output, months=[days[1]])
    assert_same_rows(facts_df.select("loan_id", "user_id"), [(1, 1), (2, 2), (3, 1)])
    assert_same_rows(
        spark.read.parquet(f"{output}/loan_facts").select(*facts_df.columns), facts_df
    )
    assert {file.parent.name for file in original_files if not file.exists()} == {
        partitions[1]
    }


def test_monthly_summary_is_unaffected_by_batching_crashes_and_reruns(
    spark, awkward, output
):
    db = Database(spark, awkward)
    partial_db = db.with_tables(
        book_loans=db["book_loans"].filter(F.col("loan_id") < 100)
    )
    run_with_crashes(lambda: refresh_monthly_circulation(spark, partial_db, output))
    expected = run_reference_sql(refresh_monthly_circulation, awkward)
    assert_same_rows(
        refresh_monthly_circulation(spark, db, output, increments=3), expected
    )
    assert_same_rows(refresh_monthly_circulation(spark, db, output), expected)


def test_availability_and_utilisation_handle_consecutive_loans_and_leap_years(
    spark, export
):
    periods = {
        1: [
            (date(2024, 2, 1), date(2024, 2, 28)),
            (date(2024, 2, 29), date(2024, 3, 1)),
        ],
        2: [(date(2020, 1, 1), date.max)],
    }
    loans = [
        (copy_id, None, *period)
        for copy_id, spans in periods.items()
        for period in spans
    ]
    source = export(
        libraries=[(1, "Central", 0, 1)],
        books=[(copy_id, "Atoms", date(2000, 1, 1), None) for copy_id in periods],
        book_instances=[(copy_id, copy_id, 1, "c") for copy_id in periods],
        book_loans=[(key, *loan) for key, loan in enumerate(loans)],
    )
    availability_df = book_availability(spark, source, as_of=date(2024, 2, 10))
    assert_same_rows(
        availability_df.select("book_id", "next_free_date"),
        [(1, date(2024, 3, 2)), (2, None)],
    )
    utilisation_df = copy_utilisation(spark, source, year=2024)
    assert_same_rows(
        utilisation_df.select("days_out", "utilisation"), [(30, 30 / 366), (366, 1.0)]
    )


def test_transfers_minimise_shortages_using_only_idle_surplus_copies(spark, sample):
    transfers = plan_copy_transfers(spark, sample).collect()
    balances = {
        row[:2]: row[2:] for row in collect_rows(query(sample, STOCK_BALANCES_SQL))
    }
    assert len({row.instance_id for row in transfers}) == len(transfers) > 0
    for transfer in transfers:
        assert (
            transfer.instance_id
            in balances[transfer.book_id, transfer.from_library_id][1]
        )
        assert (
            transfer.shortage == -balances[transfer.book_id, transfer.to_library_id][0]
        )
    for library_col, sign in (("from_library_id", 1), ("to_library_id", -1)):
        for key, count in Counter(
            (row.book_id, row[library_col]) for row in transfers
        ).items():
            assert count <= sign * balances[key][0]

    transferable, shortages = Counter(), Counter()
    for (book_id, _), (surplus, idle_ids) in balances.items():
        transferable[book_id] += min(max(surplus, 0), len(idle_ids))
        shortages[book_id] += max(-surplus, 0)
    assert Counter(row.book_id for row in transfers) == transferable & shortages


def test_transfers_prioritise_largest_shortage(spark, export):
    day = date(2024, 1, 8)
    timestamp = datetime(2024, 1, 8, 9)
    copy_ids = [1, 1, 2, 2, 2]
    source = export(
        libraries=[(key, "Branch", 0, 1) for key in (1, 2, 3)],
        book_instances=[(key, 7, key, "c") for key in (1, 2, 3)],
        loan_requests=[
            (key, timestamp, copy_id, 1, day, day)
            for key, copy_id in enumerate(copy_ids)
        ],
    )
    assert_same_rows(plan_copy_transfers(spark, source), [(3, 7, 3, 2, 2)])
