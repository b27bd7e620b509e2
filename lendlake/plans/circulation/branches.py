"""Circulation metrics per library."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import (
    days_overdue,
    explode_date_range,
    is_overdue,
    is_due_before_loan_date,
    seconds_since_midnight,
)
from lendlake.functions.tariff import flat_late_fee
from lendlake.operators.aggregates import cube_distinct_counts
from lendlake.operators.joins import skew_join
from lendlake.operators.ranking import top_per_group
from lendlake.plans.relations import (
    copy_details,
    distinct_requests,
    copies_with_book_and_library,
    with_library,
)
from lendlake.policy import REPORT_DATE
from lendlake.sources.database import Source, open_database


def circulation_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans, distinct readers and distinct books over a cube of year, library and genre.

    ``rolled_up`` is a bitmask of the aggregated dimensions: 4 for year, 2 for library and 1 for
    genre. It distinguishes subtotal rows from groups with a null library or genre.
    """
    db = open_database(spark, source)
    dimensions = ["loan_year", "library_id", "genre"]
    loans = skew_join(
        db["book_loans"], copy_details(db), "instance_id", "left"
    ).withColumn("loan_year", F.year("loan_date"))
    distinct_columns = {"reader_count": "user_id", "book_count": "book_id"}
    cube = cube_distinct_counts(
        loans, dimensions, distinct_columns, db["book_loans"].count()
    )
    return cube.withColumnRenamed("row_count", "loan_count")


def daily_open_loans(
    spark: SparkSession, source: Source, *, year: int = REPORT_DATE.year
) -> DataFrame:
    """Count started, due and open loans for each library and day of ``year``.

    The open count is a running sum of start and end events, which avoids exploding loans by day.
    """
    db = open_database(spark, source)
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    in_year = (
        (F.col("loan_date") <= year_end)
        & (F.col("due_date") >= year_start)
        & ~is_due_before_loan_date()
    )
    periods = (
        with_library(db["book_loans"].filter(in_year), db)
        .groupBy("library_id", "loan_date", "due_date")
        .count()
    )
    loan_count = F.col("count")
    zero = F.lit(0).cast("long")
    start_event = F.struct(
        F.greatest("loan_date", F.lit(year_start)).alias("calendar_date"),
        loan_count.alias("opened"),
        F.when(F.col("loan_date") >= year_start, loan_count)
        .otherwise(zero)
        .alias("started_count"),
        zero.alias("due_count"),
    )
    end_event = F.struct(
        F.col("due_date").alias("calendar_date"),
        zero.alias("opened"),
        zero.alias("started_count"),
        loan_count.alias("due_count"),
    )
    day_keys = ["library_id", "calendar_date"]
    events = (
        periods.select("library_id", F.inline(F.array(start_event, end_event)))
        .groupBy(*day_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("opened", "started_count", "due_count")
            )
        )
    )
    calendar = db["libraries"].select(
        "library_id", explode_date_range(year_start, year_end).alias("calendar_date")
    )
    running_window = Window.partitionBy("library_id").orderBy("calendar_date")
    open_count = F.sum(F.col("opened") - F.col("due_count")).over(
        running_window
    ) + F.col("due_count")
    return (
        calendar.join(events, day_keys, "left")
        .fillna(0)
        .select(*day_keys, "started_count", "due_count", open_count.alias("open_count"))
    )


def overdue_aging(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate overdue loans, debtors and fees by library and aging bucket."""
    db = open_database(spark, source)
    days = days_overdue(as_of)
    age_band = (
        F.when(days <= 30, "1-30").when(days <= 90, "31-90").when(days <= 365, "91-365")
    )
    return (
        with_library(db["book_loans"].filter(is_overdue(as_of)), db)
        .groupBy("library_id", age_band.otherwise("366+").alias("age_band"))
        .agg(
            F.count("*").alias("loan_count"),
            F.count_distinct("user_id").alias("member_count"),
            F.sum(flat_late_fee(as_of)).alias("fees"),
        )
    )


def top_books_per_library(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Return the ``k`` most borrowed books per library and year, with prior-year loan counts."""
    db = open_database(spark, source)
    year_window = Window.partitionBy("library_id", "book_id").orderBy("loan_year")
    prior_year_window = year_window.rangeBetween(-1, -1)
    counts = (
        skew_join(db["book_loans"], copies_with_book_and_library(db), "instance_id")
        .groupBy("library_id", "book_id", F.year("loan_date").alias("loan_year"))
        .agg(F.count("*").alias("loan_count"))
        .withColumn(
            "previous_count", F.zeroifnull(F.sum("loan_count").over(prior_year_window))
        )
    )
    top_books = top_per_group(
        counts, ["library_id", "loan_year"], [F.desc("loan_count"), "book_id"], k
    )
    return top_books.join(db["books"], "book_id").select(
        "library_id",
        "loan_year",
        "place",
        "book_id",
        "title",
        "loan_count",
        "previous_count",
    )


def requests_outside_opening_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Count each library's total requests and those received outside opening hours.

    Opening hours are the half-open interval ``[start_time, end_time)``. The interval spans
    midnight if ``end_time`` is before ``start_time``, and is empty if they are equal.
    """
    db = open_database(spark, source)
    request_time = seconds_since_midnight(F.col("requested_at"))
    opening_time = F.col("start_time")
    closing_time = F.col("end_time")
    after_opening = request_time >= opening_time
    before_closing = request_time < closing_time
    is_open = F.when(
        closing_time < opening_time, after_opening | before_closing
    ).otherwise(after_opening & before_closing)
    copies = skew_join(db["book_instances"], db["libraries"], "library_id")
    counts = (
        skew_join(
            distinct_requests(db, "instance_id", "requested_at"), copies, "instance_id"
        )
        .groupBy("library_id")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(~is_open).alias("outside_count"),
        )
    )
    return (
        db["libraries"]
        .select("library_id")
        .join(counts, "library_id", "left")
        .fillna(0)
        .withColumn("outside_share", F.try_divide("outside_count", "request_count"))
    )
