"""Utilisation, availability and demand metrics for book copies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import is_active, is_due_before_loan_date
from lendlake.operators.intervals import (
    count_days_covered,
    compute_open_loan_counts,
    merge_loan_intervals,
)
from lendlake.operators.joins import skew_join
from lendlake.operators.ranking import top_per_group
from lendlake.plans.relations import copies_per_book, copies_with_book_and_library
from lendlake.policy import REPORT_DATE
from lendlake.sources.database import Source, open_database


def copy_utilisation(
    spark: SparkSession, source: Source, *, year: int = REPORT_DATE.year
) -> DataFrame:
    """Return each copy's days on loan and utilisation in ``year``, with its last loan date."""
    db = open_database(spark, source)
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    usage = (
        db["book_loans"]
        .filter((F.col("loan_date") <= year_end) & ~is_due_before_loan_date())
        .groupBy("instance_id")
        .agg(
            count_days_covered(year_start, year_end).alias("days_out"),
            F.max("loan_date").alias("last_loan_date"),
        )
    )
    days_out = F.zeroifnull("days_out")
    return (
        db["book_instances"]
        .join(usage, "instance_id", "left")
        .select(
            "instance_id",
            "book_id",
            "library_id",
            days_out.alias("days_out"),
            (days_out / ((year_end - year_start).days + 1)).alias("utilisation"),
            "last_loan_date",
        )
    )


def book_availability(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return total copies, copies free on ``as_of`` and the next free date per book and library.

    Overdue loans count as returned. A copy on loan stays unavailable through any overlapping or
    adjacent loans; ``next_free_date`` is null if no copy becomes available by ``date.max``.
    """
    db = open_database(spark, source)
    current_intervals = merge_loan_intervals(
        db["book_loans"].filter(is_active(as_of)), ["instance_id"]
    ).filter(F.col("spell_start") <= as_of)
    available_from = F.coalesce(F.date_add("spell_end", 1), F.lit(as_of))
    return (
        copies_with_book_and_library(db)
        .join(current_intervals, "instance_id", "left")
        .groupBy("book_id", "library_id")
        .agg(
            F.count("*").alias("copy_count"),
            F.count_if(F.col("spell_end").isNull()).alias("free_count"),
            F.min(F.when(available_from <= date.max, available_from)).alias(
                "next_free_date"
            ),
        )
    )


def peak_book_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return each book's peak concurrent loan count, earliest peak date and copy count."""
    db = open_database(spark, source)
    loans = skew_join(db["book_loans"], db["book_instances"], "instance_id")
    open_counts = compute_open_loan_counts(loans, ["book_id"], db["book_loans"].count())
    return (
        top_per_group(open_counts, ["book_id"], [F.desc("open_loans"), "day"], 1)
        .join(db["books"], "book_id", "left_semi")
        .join(copies_per_book(db), "book_id")
        .select(
            "book_id",
            "copy_count",
            F.col("open_loans").alias("peak_loans"),
            F.col("day").alias("peak_date"),
        )
    )
