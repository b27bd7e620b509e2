"""Tests for the standard reports on small datasets whose results can be verified by hand."""

from datetime import date
from decimal import Decimal

import pytest

from lendlake.plans.reports import catalogue, loans
from lendlake.plans.reports.batch import numbered_reports, run_all_reports
from lendlake.plans.variants.loans import accrued_member_debts
from lendlake.policy import REPORT_DATE
from tests.support.compare import assert_same_rows, run_reference_sql

EARLY_DATE = date(1990, 1, 1)
BRANCH = (1, "Central", 28800, 72000)


def author(
    author_id: int, name: str = "Ana", surname: str = "Babić", country: int | None = 1
) -> tuple:
    return author_id, name, surname, EARLY_DATE, country, 2


def make_country(country_id: int, name: str) -> tuple:
    return country_id, name, 1000, Decimal("900.50")


def december(day: int) -> date:
    return date(2023, 12, day)


def test_byline_lists_every_author_credit_with_full_names(spark, export):
    source = export(
        book_types=[(3, "Science Book")],
        books=[(1, "Atoms", EARLY_DATE, 3), (2, "Anonymous", EARLY_DATE, 3)],
        authors=[author(1, "Ivo", "Car"), author(2)],
        authorship=[(1, 1, 1, "Co-Author"), (2, 2, 1, "Main author"), (3, 1, 1, None)],
    )
    expected = [("Atoms", EARLY_DATE, "Babić, Ana.; Car, Ivo.; Car, Ivo.")]
    assert_same_rows(catalogue.book_bylines(spark, source), expected)


def test_copy_without_loans_adds_null_date_row_for_loaned_book(spark, export):
    source = export(
        books=[(1, "Atoms", EARLY_DATE, None)],
        book_instances=[(1, 1, 1, "a"), (2, 1, 1, "b")],
        book_loans=[(key, 1, 1, december(31), december(31)) for key in (1, 2)],
    )
    expected = [("Atoms", december(31)), ("Atoms", None)]
    assert_same_rows(loans.monthly_book_loans(spark, source), expected, ordered=True)
    assert_same_rows(
        loans.monthly_book_loans(spark, source, year=2024, month=1), [("Atoms", None)]
    )


def test_flat_debt_decreases_on_saturday_while_accrued_debt_increases(spark, export):
    source = export(
        libraries=[BRANCH],
        users=[(1, "Ana"), (2, "Ivo")],
        book_instances=[(1, None, 1, "a"), (2, None, None, "b")],
        book_loans=[
            (1, 1, 1, december(1), december(10)),
            (2, 2, 2, december(1), december(10)),
        ],
    )
    for day, flat, accrued in ((10, "ČISTO", 0), (15, "200", 200), (16, "120", 220)):
        flat_df = loans.member_debts(spark, source, as_of=december(day))
        assert_same_rows(flat_df, [("Ana", flat), ("Ivo", "ČISTO")])
        accrued_df = accrued_member_debts(spark, source, as_of=december(day))
        assert_same_rows(accrued_df.select("debt"), [(accrued,), (accrued,)])


def test_loan_is_active_through_due_date(spark, export):
    source = export(
        users=[(1, "Ana")], book_loans=[(1, None, 1, december(1), december(15))]
    )
    assert loans.current_borrowers(spark, source, as_of=december(15)).count() == 1
    assert loans.current_borrowers(spark, source, as_of=december(16)).count() == 0


def test_first_books_keeps_ties_and_nth_book_breaks_ties_by_id(spark, export):
    source = export(
        countries=[make_country(1, "Alba")],
        authors=[author(1)],
        books=[(5, "Lower", EARLY_DATE, None), (6, "Higher", EARLY_DATE, None)],
        authorship=[(1, 1, 6, None), (2, 1, 5, None)],
    )
    titles_df = catalogue.first_books(spark, source).select("title")
    assert_same_rows(titles_df, [("Lower",), ("Higher",)])
    assert_same_rows(catalogue.nth_book(spark, source), [(1, "Alba", "Higher")])
    assert_same_rows(catalogue.nth_book(spark, source, n=3), [])


def test_wealth_is_sorted_lexicographically(spark, export):
    copies = [(key, 1 if key < 100 else 2, None, "c") for key in range(181)]
    source = export(
        authors=[author(1), author(2), author(3)],
        books=[(1, "Hundred", EARLY_DATE, None), (2, "Eighty-one", EARLY_DATE, None)],
        authorship=[(1, 1, 1, None), (2, 2, 2, None), (3, 3, None, None)],
        book_instances=copies,
    )
    ranked_wealth = [
        row.wealth for row in catalogue.richest_authors(spark, source).collect()
    ]
    assert ranked_wealth == ["€9.00", "€10.00", "€0.00"]


def test_countries_are_sorted_by_author_count_and_ambiguous_genre_raises(spark, export):
    tables = {
        "countries": [
            make_country(1, "Alba"),
            make_country(2, "Borea"),
            make_country(3, "Borea"),
        ],
        "authors": [author(1), author(2, country=2), author(3, country=3)],
        "books": [(key, "Art", EARLY_DATE, 2) for key in (1, 2, 3)],
        "authorship": [
            (1, 1, 1, None),
            (2, 1, 2, None),
            (3, 2, 3, None),
            (4, 3, 3, None),
        ],
    }
    report_df = catalogue.genre_books_by_country(
        spark, export(book_types=[(2, "Art Book")], **tables)
    )
    assert_same_rows(report_df, [("Borea", 1), ("Alba", 2)], ordered=True)
    ambiguous_source = export(book_types=[(2, "Art Book"), (3, "Art Book")], **tables)
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        catalogue.genre_books_by_country(spark, ambiguous_source).collect()


def test_rerunning_all_reports_overwrites_previous_output(
    spark, empty, awkward, output
):
    assert {
        row.row_count for row in run_all_reports(spark, empty, output).collect()
    } == {0}
    summary_df = run_all_reports(spark, awkward, output)
    expected_summary = []
    for number, report in numbered_reports(REPORT_DATE).items():
        name = report.func.__name__
        expected = run_reference_sql(report.func, awkward)
        assert_same_rows(spark.read.parquet(f"{output}/{name}"), expected)
        expected_summary.append((number, name, expected.num_rows))
    assert [number for number, _, _ in expected_summary] == [*range(1, 15), 16]
    assert_same_rows(summary_df, expected_summary)
