"""Run all standard reports as a single batch."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.joins import union_all
from lendlake.plans.reports import catalogue, loans
from lendlake.plans.side_by_side import run_concurrently
from lendlake.policy import REPORT_DATE
from lendlake.sources.database import Source, open_database
from lendlake.sources.published import publish
from lendlake.sources.schemas import TABLES
from lendlake.sources.scratch import make_scratch_path


def numbered_reports(as_of: date) -> dict[int, partial]:
    """Return the reports keyed by their user-facing report number. There is no report 15."""
    return {
        1: partial(catalogue.author_profiles),
        2: partial(catalogue.book_bylines),
        3: partial(loans.monthly_book_loans, year=as_of.year, month=as_of.month),
        4: partial(catalogue.top_libraries),
        5: partial(loans.readers_per_title),
        6: partial(loans.current_borrowers, as_of=as_of),
        7: partial(catalogue.authors_published_between),
        8: partial(catalogue.genre_books_by_country),
        9: partial(loans.author_genre_loans),
        10: partial(loans.member_debts, as_of=as_of),
        11: partial(catalogue.first_books),
        12: partial(catalogue.nth_book),
        13: partial(loans.high_demand_titles, as_of=as_of),
        14: partial(loans.average_loans_by_country),
        16: partial(catalogue.richest_authors),
    }


def run_all_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Write every standard report to ``<output>/<report name>`` and return the row counts.

    All reports use the same table snapshot and ``as_of`` date, which also sets the month of the
    monthly report. Each is written as a plain Parquet directory and overwritten on a rerun.
    """
    output = output or make_scratch_path(spark, "reports")
    db = open_database(spark, source)
    run_concurrently(spark, db.__getitem__, TABLES)
    reports = numbered_reports(as_of)

    def write_report(report_number: int) -> DataFrame:
        report = reports[report_number]
        report_name = report.func.__name__
        return publish(report(spark, db), f"{output}/{report_name}").select(
            F.lit(report_number).alias("report_number"),
            F.lit(report_name).alias("report_name"),
            F.count("*").alias("row_count"),
        )

    return union_all(run_concurrently(spark, write_report, reports))
