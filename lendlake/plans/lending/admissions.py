"""Batch admission of loan requests under the current policy: three lifetime loans per member."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.tariff import daily_fee, flat_late_fee
from lendlake.operators.admission import is_within_limit, with_loans_before
from lendlake.plans.lending.desk import LoanRequestProcessor
from lendlake.plans.relations import (
    distinct_requests,
    with_library,
    with_reading_material,
)
from lendlake.policy import BILLING_DATE, LOAN_DAYS, LOAN_LIMIT
from lendlake.sources.database import Source, open_database
from lendlake.sources.output import OutputTable
from lendlake.sources.scratch import make_scratch_path


def enforce_loan_limit(
    spark: SparkSession, source: Source, *, limit: int = LOAN_LIMIT
) -> DataFrame:
    """Apply only the loan limit and return each request with its member's prior loan count."""
    db = open_database(spark, source)
    loan_counts = (
        db["book_loans"].groupBy("user_id").agg(F.count("*").alias("loans_held"))
    )
    requests_with_counts = with_loans_before(
        distinct_requests(db, "user_id"), loan_counts, limit
    )
    return requests_with_counts.withColumn("accepted", is_within_limit(limit))


def admit_loans(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    limit: int = LOAN_LIMIT,
    strict: bool = False,
) -> DataFrame:
    """Create loans with the requested dates for requests that pass every rule; return all decisions.

    See ``LoanRequestProcessor`` for the tables written to ``output``. A rerun with the same or
    newer requests resumes from that state.
    """
    db = open_database(spark, source)
    processor = LoanRequestProcessor(
        db, output or make_scratch_path(spark, "admitted"), limit
    )
    processor.submit(db["loan_requests"], strict)
    return processor.decisions.read().select(
        "request_id", "user_id", "status", "loan_id"
    )


def borrow_books(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    loan_days: int = LOAN_DAYS,
    limit: int = LOAN_LIMIT,
    strict: bool = False,
) -> DataFrame:
    """Process requests as loans that start on the request date and are due ``loan_days`` later.

    The requested loan period is ignored and copy availability is not checked. Each request is
    quoted the daily late fee for its date; the fee is stored with the decision, not the loan.
    """
    db = open_database(spark, source)
    loan_date = F.to_date("requested_at")
    requests = with_reading_material(db["loan_requests"], db).select(
        "request_id",
        "instance_id",
        "user_id",
        loan_date.alias("loan_date"),
        F.date_add(loan_date, loan_days).alias("due_date"),
        daily_fee(loan_date, F.col("reading_material")).alias("fee_per_day"),
    )
    processor = LoanRequestProcessor(
        db, output or make_scratch_path(spark, "borrowed"), limit
    )
    processor.submit(requests, strict)
    return processor.decisions.read().select(
        "request_id", "loan_id", *requests.columns[1:], "status"
    )


def admit_loans_then_bill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = BILLING_DATE,
    limit: int = LOAN_LIMIT,
) -> DataFrame:
    """Run the year-end close: admit pending requests, then bill each member for all their loans.

    Bills are computed from the updated loans table and overwrite ``<output>/debts``.
    """
    output = output or make_scratch_path(spark, "billed")
    db = open_database(spark, source)
    processor = LoanRequestProcessor(db, output, limit)
    processor.submit(db["loan_requests"])

    # New loan IDs are higher than all existing ones, so the lowest new ID marks the boundary.
    first_new_id = processor.decisions.read().select(F.min("loan_id")).scalar()
    loans = processor.loans.read().withColumn(
        "is_new", F.col("loan_id") >= first_new_id
    )
    accounts = (
        with_library(loans, db, "left")
        .groupBy("user_id")
        .agg(
            (F.count("*") - F.count_if("is_new")).alias("stored_loans"),
            F.count_if("is_new").alias("new_loans"),
            F.sum(F.when(F.col("library_id").isNotNull(), flat_late_fee(as_of))).alias(
                "debt"
            ),
        )
    )
    debts = OutputTable(spark, f"{output}/debts")
    debts.replace(
        db["users"].select("user_id").join(accounts, "user_id", "left").fillna(0)
    )
    return debts.read()
