"""Streaming jobs that maintain running totals. Late rows update the corresponding aggregate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import hour_start, is_active, is_overdue
from lendlake.functions.tariff import flat_late_fee
from lendlake.operators.activity import ActivitySummary
from lendlake.operators.joins import repartition_by_size
from lendlake.plans.relations import filter_db_to_batch, with_book, with_library
from lendlake.policy import HIGH_DEMAND_LOANS, REPORT_DATE
from lendlake.sources.database import Source, open_database
from lendlake.sources.keyed import KeyedTable
from lendlake.sources.scratch import make_scratch_path
from lendlake.streaming.runner import (
    Pacing,
    read_stream,
    require_same_table,
    run_stream,
)


def stream_hourly_library_requests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Count requests and distinct members per library and hour in ``<output>/hourly_requests``."""
    output = output or make_scratch_path(spark, "hourly")
    db = open_database(spark, source)
    summary = ActivitySummary(spark, f"{output}/hourly_requests", "hour_start")

    def process_batch(requests: DataFrame, batch_name: str) -> None:
        hourly_requests = requests.withColumn(
            "hour_start", hour_start(F.col("requested_at"))
        )
        summary.add(
            with_library(hourly_requests, filter_db_to_batch(db, requests), "left"),
            "request_id",
            batch_name,
        )

    stream = read_stream(db, "loan_requests", pacing).drop("loan_date", "due_date")
    run_stream(
        stream.dropDuplicates(["request_id"]),
        process_batch,
        f"{output}/checkpoints/hourly",
        pacing,
    )
    return (
        summary.read()
        .withColumnRenamed("row_count", "request_count")
        .drop("last_row_id")
    )


def stream_high_demand_titles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    weeks: int = 4,
    min_loans: int = HIGH_DEMAND_LOANS,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Track titles with at least ``min_loans`` new loans in a sliding window.

    Results are upserted into ``<output>/titles_in_demand``. A window starts every Monday and lasts
    ``weeks`` weeks. Loans are pre-aggregated by week, and each batch recomputes only the recent
    windows of the titles it contains.
    """
    output = output or make_scratch_path(spark, "demand")
    db = open_database(spark, source)
    weekly_counts = KeyedTable(spark, f"{output}/weekly_title_loans", ["week", "title"])
    in_demand = KeyedTable(
        spark, f"{output}/titles_in_demand", ["window_start", "title"]
    )
    week = F.trunc("loan_date", "week")
    window_starts = F.explode(
        F.array(*(F.date_sub("week", 7 * offset) for offset in range(weeks)))
    )

    def process_batch(loans: DataFrame, batch_name: str) -> None:
        first_window = loans.select(F.date_sub(F.min(week), 7 * (weeks - 1))).scalar()
        is_recent = F.col("week") >= first_window
        loan_titles = with_book(loans, filter_db_to_batch(db, loans)).select(
            week.alias("week"), "title"
        )
        batch_counts = (
            repartition_by_size(loan_titles, loans.count(), "week", "title")
            .groupBy("week", "title")
            .agg(F.count("*").alias("loan_count"))
        )
        weekly_counts.accumulate(batch_counts, batch_name, is_recent)
        totals = weekly_counts.read_matching(
            weekly_counts.read_batch(batch_name), ["title"], is_recent
        )
        windows = (
            # Shuffle before exploding into windows, while each title has only one row per week.
            repartition_by_size(
                totals, weeks * weekly_counts.logged_rows(is_recent), "title"
            )
            .withColumn("window_start", window_starts)
            .filter(F.col("window_start") >= first_window)
            .groupBy("window_start", "title")
            .agg(F.sum("loan_count").alias("loan_count"))
        )
        in_demand.upsert(windows.filter(F.col("loan_count") >= min_loans), batch_name)

    stream = read_stream(db, "book_loans", pacing).select("instance_id", "loan_date")
    checkpoint = f"{output}/checkpoints/demand"
    require_same_table(db, "book_loans", checkpoint)
    run_stream(stream, process_batch, checkpoint, pacing)
    return in_demand.read()


def stream_member_debts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Track each borrower's active loans, overdue loans and debt in ``<output>/accounts/<as_of>``.

    Balances are not additive across dates, so each ``as_of`` has its own table.
    """
    output = output or make_scratch_path(spark, "accounts")
    db = open_database(spark, source)
    accounts = KeyedTable(spark, f"{output}/accounts/{as_of}", ["user_id"])
    fee = F.when(F.col("library_id").isNotNull(), flat_late_fee(as_of)).otherwise(0)

    def process_batch(loans: DataFrame, batch_name: str) -> None:
        batch_db = filter_db_to_batch(db, loans)
        deltas = (
            with_library(loans, batch_db, "left")
            .groupBy("user_id")
            .agg(
                F.count_if(is_active(as_of)).alias("active_loans"),
                F.count_if(is_overdue(as_of)).alias("overdue_loans"),
                F.sum(fee).alias("debt"),
            )
        )
        accounts.accumulate(
            deltas.join(batch_db["users"].select("user_id"), "user_id"), batch_name
        )

    stream = read_stream(db, "book_loans", pacing).select(
        "instance_id", "user_id", "due_date"
    )
    checkpoint = f"{output}/checkpoints/accounts-{as_of}"
    require_same_table(db, "book_loans", checkpoint)
    run_stream(stream, process_batch, checkpoint, pacing)
    return accounts.read()
