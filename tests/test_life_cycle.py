"""End-to-end tests covering database creation, migration, inserts, loans and reports."""

from datetime import date, datetime
from decimal import Decimal

from lendlake import Database
from lendlake.plans.lending.admissions import borrow_books
from lendlake.plans.loading.blank import create_blank_database
from lendlake.plans.loading.inserts import append_rows
from lendlake.plans.loading.migrations import retype_column
from lendlake.plans.reports.catalogue import author_profiles, book_bylines
from lendlake.plans.reports.loans import member_debts
from lendlake.sources.schemas import TABLES
from lendlake.streaming.intake import admit_loan_stream
from tests.support.compare import assert_same_rows
from tests.support.exports import write_rows

MORNING = datetime(2024, 2, 15, 9)
AUTHOR = {"author_name": "Ana", "surname": "Babić", "date_of_birth": "1970-01-01"}
# Child rows are staged first and reference key 1, which their parents are assigned on insert.
NEW_ROWS = {
    "book_instances": {"book_id": 1, "library_id": 1, "instance_code": "A-1"},
    "authorship": {"author_id": 1, "book_id": 1, "authorship_type": "Main author"},
    "books": {"title": "Atoms", "publication_date": "2020-02-29", "book_type_id": 3},
    "authors": {**AUTHOR, "country_id": 1, "gender_id": 2},
    "countries": {
        "country_name": "Alba",
        "population": 9,
        "average_salary": Decimal("900.50"),
    },
    "libraries": {
        "library_name": "Central",
        "start_time": "08:00:00",
        "end_time": "20:00:00",
    },
    "users": {"user_name": "Ivo"},
}


def test_pipeline_runs_end_to_end(spark, tmp_path, output):
    staged = [
        {"row_id": row_id, "entered_at": MORNING, "table_name": table, **values}
        for row_id, (table, values) in enumerate(NEW_ROWS.items())
    ]
    requests = [(key, MORNING, 1, 1, None, None) for key in range(4)]
    write_rows(tmp_path / "staged_rows.parquet", "staged_rows", staged)
    write_rows(tmp_path / "loan_requests.parquet", "loan_requests", requests)

    retype_column(spark, create_blank_database(spark, output), output)
    append_rows(spark, Database(spark, output, tmp_path), output, strict=True)
    borrow_books(spark, Database(spark, output, tmp_path), output)

    db = create_blank_database(spark, output)
    assert dict(db["countries"].dtypes)["average_salary"] == "double"
    assert_same_rows(
        author_profiles(spark, db), [("Ana", "Babić", "ŽENSKI", "Alba", 900.5)]
    )
    assert_same_rows(
        book_bylines(spark, db), [("Atoms", date(2020, 2, 29), "Babić, Ana.")]
    )
    assert_same_rows(
        member_debts(spark, db, as_of=date(2024, 3, 8)), [("Ivo", str(3 * 2 * 40))]
    )


def test_reads_partitioned_exports(spark, export, tmp_path, output):
    day = MORNING.date()
    for part in (1, 2):
        loans = [(part, None, 1, day, day)]
        requests = [(part, MORNING, None, 1, day, day)]
        for name, rows in (("book_loans", loans), ("loan_requests", requests)):
            write_rows(
                tmp_path / f"{name}.parquet" / f"part={part}" / "rows.parquet",
                name,
                rows,
            )
    source = Database(spark, tmp_path, export(users=[(1, "Ana")]))
    assert source.verify("book_loans").columns == TABLES["book_loans"].schema.names
    assert_same_rows(admit_loan_stream(spark, source, output), [(1, 1, 1, 0)])
    expected = [(key, None, 1, day, day) for key in (1, 2, 3)]
    assert_same_rows(Database(spark, output).verify("book_loans"), expected)
