"""Variants of the standard reports on loans and members."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import in_month, is_active, is_overdue
from lendlake.functions.tariff import daily_fee
from lendlake.operators.joins import skew_join
from lendlake.plans.relations import (
    copies_per_book,
    country_books,
    loans_per_book,
    with_reading_material,
)
from lendlake.policy import REPORT_DATE
from lendlake.sources.database import Source, open_database


def monthly_loan_ledger(
    spark: SparkSession,
    source: Source,
    *,
    year: int = REPORT_DATE.year,
    month: int = REPORT_DATE.month,
) -> DataFrame:
    """Return the month's loans with their books, plus one row per book not loaned that month."""
    db = open_database(spark, source)
    loans = db["book_loans"].filter(in_month(F.col("loan_date"), year, month))
    loaned_copies = skew_join(loans, db["book_instances"], "instance_id")
    ledger = skew_join(loaned_copies, db["books"], "book_id").select(
        "book_id", "title", "loan_id", "loan_date"
    )
    # Use an anti join and a union: Spark cannot split skewed keys on an outer join's nullable side.
    unloaned = db["books"].join(
        loaned_copies.select("book_id").distinct(), "book_id", "left_anti"
    )
    return ledger.unionByName(
        unloaned.select("book_id", "title"), allowMissingColumns=True
    )


def book_circulation_summary(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each book's copy, loan, reader and active loan counts and its latest loan date."""
    db = open_database(spark, source)
    circulation = (
        skew_join(db["book_loans"], db["book_instances"], "instance_id")
        .groupBy("book_id")
        .agg(
            F.count("*").alias("loan_count"),
            F.count_distinct("user_id").alias("reader_count"),
            F.count_if(is_active(as_of)).alias("active_loan_count"),
            F.max("loan_date").alias("last_loan_date"),
        )
    )
    return (
        db["books"]
        .select("book_id", "title")
        .join(copies_per_book(db), "book_id", "left")
        .join(circulation, "book_id", "left")
        .fillna(0)
    )


def accrued_member_debts(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each member's debt, charging every overdue day at the desk tariff for that day."""
    db = open_database(spark, source)
    overdue = db["book_loans"].filter(is_overdue(as_of))
    charges = _charges_by_due_date(overdue, as_of)
    debts = (
        skew_join(
            with_reading_material(overdue, db),
            charges,
            ["reading_material", "due_date"],
        )
        .groupBy("user_id")
        .agg(F.count("*").alias("overdue_loans"), F.sum("charge").alias("debt"))
    )
    return (
        db["users"]
        .select("user_id", "user_name")
        .join(debts, "user_id", "left")
        .fillna(0)
    )


def loans_per_copy_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the copy count, loan count and mean loans per copy by author country."""
    db = open_database(spark, source)
    book_counts = (
        copies_per_book(db)
        .join(db["books"], "book_id", "left_semi")
        .join(loans_per_book(db), "book_id", "left")
    )
    totals = (
        country_books(db)
        .join(book_counts, "book_id")
        .groupBy("country_name")
        .agg(
            F.sum("copy_count").alias("copy_count"),
            F.sum("loan_count").alias("loan_count"),
        )
    )
    country_names = db["countries"].select("country_name").distinct()
    return (
        country_names.join(totals, "country_name", "left")
        .fillna(0)
        .withColumn("loans_per_copy", F.try_divide("loan_count", "copy_count"))
    )


def _charges_by_due_date(overdue: DataFrame, as_of: date) -> DataFrame:
    """Return the cumulative ``charge`` up to ``as_of`` per due date and reading material flag.

    A running sum over the calendar prices each loan with one lookup, which avoids exploding loans
    into one row per overdue day.
    """
    max_days_overdue = overdue.agg(
        F.datediff(F.lit(as_of), F.min("due_date")).alias("days")
    )
    calendar = max_days_overdue.select(
        F.explode(F.sequence(F.lit(1), "days")).alias("days_overdue")
    ).select(
        F.date_sub(F.lit(as_of), "days_overdue").alias("due_date"),
        F.explode(F.lit([False, True])).alias("reading_material"),
    )
    first_day_fee = daily_fee(F.date_add("due_date", 1), F.col("reading_material"))
    cumulative_window = Window.partitionBy("reading_material").orderBy(
        F.desc("due_date")
    )
    return calendar.withColumn("charge", F.sum(first_day_fee).over(cumulative_window))
