"""Standard reports on loans and members."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import in_month, is_active, is_overdue
from lendlake.functions.tariff import flat_late_fee
from lendlake.operators.joins import skew_join
from lendlake.plans.relations import (
    author_names,
    loans_per_book,
    with_book,
    with_library,
)
from lendlake.policy import HIGH_DEMAND_LOANS, REPORT_DATE
from lendlake.sources.database import Source, open_database

# Printed in place of a debt of zero; Croatian for "clean".
NO_DEBT_LABEL = "ČISTO"


def monthly_book_loans(
    spark: SparkSession,
    source: Source,
    *,
    year: int = REPORT_DATE.year,
    month: int = REPORT_DATE.month,
) -> DataFrame:
    """Return every book with its distinct loan dates in the given month.

    A book also gets one row with a null date if it has no copies, or a copy that was not lent.
    """
    db = open_database(spark, source)
    loans = db["book_loans"].filter(in_month(F.col("loan_date"), year, month))
    copy_loan_dates = loans.select("instance_id", "loan_date").distinct()
    book_loan_dates = (
        db["book_instances"]
        .join(copy_loan_dates, "instance_id", "left")
        .select("book_id", "loan_date")
        .distinct()
    )
    # Equal sort keys go to one partition, so also sort by id to avoid skew on common titles.
    return (
        db["books"]
        .join(book_loan_dates, "book_id", "left")
        .orderBy("title", F.asc_nulls_last("loan_date"), "book_id")
        .select("title", "loan_date")
    )


def readers_per_title(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct readers of each borrowed title, sorted by count descending."""
    db = open_database(spark, source)
    return (
        with_book(db["book_loans"], db)
        .groupBy("title")
        .agg(F.count_distinct("user_id").alias("reader_count"))
        .orderBy(F.desc("reader_count"), "title")
    )


def current_borrowers(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the distinct names of members with a loan due on or after ``as_of``."""
    db = open_database(spark, source)
    borrowers = db["book_loans"].filter(is_active(as_of)).select("user_id").distinct()
    return db["users"].join(borrowers, "user_id").select("user_name").distinct()


def author_genre_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans per author and genre, for every genre in which the author has a book.

    Each authorship is attributed all loans of its book. Loans are pre-aggregated by book to avoid
    a many-to-many join between authorships and loans.
    """
    db = open_database(spark, source)
    books = skew_join(db["books"], db["book_types"], "book_type_id").join(
        loans_per_book(db), "book_id", "left"
    )
    return (
        skew_join(db["authorship"], books, "book_id")
        .groupBy("author_id", F.col("type_name").alias("genre"))
        .agg(F.zeroifnull(F.sum("loan_count")).alias("loan_count"))
        .join(author_names(db), "author_id")
        .select("author_id", "author_full_name", "genre", "loan_count")
        .orderBy("author_id", F.desc("loan_count"), "genre")
    )


def member_debts(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return total late fees per member name as a string, or ``ČISTO`` if there are none.

    Each overdue day is charged at the standard rate in effect on ``as_of``. Fees are owed to a
    library, so loans whose copy has no matching library are excluded.
    """
    db = open_database(spark, source)
    debts = (
        with_library(db["book_loans"].filter(is_overdue(as_of)), db)
        .groupBy("user_id")
        .agg(F.sum(flat_late_fee(as_of)).alias("owed"))
    )
    return (
        db["users"]
        .join(debts, "user_id", "left")
        .groupBy("user_name")
        .agg(
            F.coalesce(F.sum("owed").cast("string"), F.lit(NO_DEBT_LABEL)).alias("debt")
        )
        .orderBy("user_name")
    )


def high_demand_titles(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    min_loans: int = HIGH_DEMAND_LOANS,
) -> DataFrame:
    """Return titles with at least ``min_loans`` active loans, sorted by count descending."""
    db = open_database(spark, source)
    return (
        loans_per_book(db, db["book_loans"].filter(is_active(as_of)))
        .join(db["books"], "book_id")
        .groupBy("title")
        .agg(F.sum("loan_count").alias("active_loan_count"))
        .filter(F.col("active_loan_count") >= min_loans)
        .orderBy(F.desc("active_loan_count"), "title")
    )


def average_loans_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the global average of loans per book, repeated for every country name."""
    db = open_database(spark, source)
    books = db["books"].join(loans_per_book(db), "book_id", "left")
    avg_loans = books.select(F.avg(F.zeroifnull("loan_count"))).scalar()
    return (
        db["countries"]
        .select("country_name")
        .distinct()
        .withColumn("avg_loans", avg_loans)
    )
