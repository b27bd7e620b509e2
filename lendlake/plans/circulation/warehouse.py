"""Denormalised fact and summary tables for analytics."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import in_month, month_start
from lendlake.functions.names import is_main_author
from lendlake.operators.activity import ActivitySummary
from lendlake.operators.joins import semi_join, skew_join
from lendlake.plans.relations import copy_details, with_library
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.published import publish
from lendlake.sources.scratch import make_scratch_path

# Each increment's batch ID ends with its high-water mark (the highest loan ID it covers) and is
# committed together with its rows.
_INCREMENT_PREFIX = "loans-through-"


def loan_fact_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write and return ``<output>/loan_facts``, with one row per loan, partitioned by month.

    If ``months`` is given, only the partitions containing those dates are overwritten.
    """
    db = open_database(spark, source)
    path = f"{output or make_scratch_path(spark, 'facts')}/loan_facts"
    loans, partitions = db["book_loans"], None
    if months is not None:
        month_filters = (
            in_month(F.col("loan_date"), day.year, day.month) for day in months
        )
        loans = loans.filter(reduce(or_, month_filters, F.lit(False)))
        partitions = [day.replace(day=1) for day in months]
    return publish(
        _build_loan_facts(loans, db), path, partition_by="loan_month", only=partitions
    )


def refresh_monthly_circulation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    increments: int = 2,
) -> DataFrame:
    """Incrementally update ``<output>/monthly_circulation`` with loans added since the last run.

    New loans are detected by ID rather than date, so late-arriving rows update the correct month.
    They are applied in ``increments`` batches; an interrupted run resumes after the last commit.
    """
    db = open_database(spark, source)
    path = f"{output or make_scratch_path(spark, 'circulation')}/monthly_circulation"
    summary = ActivitySummary(spark, path, "loan_month")
    summary.catch_up()

    def apply_increment(loans: DataFrame, batch_id: str) -> None:
        loans_with_month = loans.withColumn("loan_month", month_start("loan_date"))
        summary.add(with_library(loans_with_month, db, "left"), "loan_id", batch_id)

    min_id, max_id = (
        _get_unprocessed_loans(db, summary)
        .agg(F.min("loan_id"), F.max("loan_id"))
        .first()
    )
    if min_id is None:
        apply_increment(db["book_loans"].limit(0), "no-loans")
    else:
        steps = range(1, increments + 1)
        for upper_bound in sorted(
            {min_id + (max_id - min_id) * step // increments for step in steps}
        ):
            increment = _get_unprocessed_loans(db, summary).filter(
                F.col("loan_id") <= upper_bound
            )
            apply_increment(increment, f"{_INCREMENT_PREFIX}{upper_bound}")
    return summary.read().withColumnsRenamed(
        {
            "row_count": "loan_count",
            "member_count": "reader_count",
            "last_row_id": "last_loan_id",
        }
    )


def _get_unprocessed_loans(db: Database, summary: ActivitySummary) -> DataFrame:
    watermarks = [
        int(batch_id.removeprefix(_INCREMENT_PREFIX))
        for batch_id in summary.batches
        if batch_id.startswith(_INCREMENT_PREFIX)
    ]
    return (
        db["book_loans"].filter(F.col("loan_id") > max(watermarks))
        if watermarks
        else db["book_loans"]
    )


def _build_loan_facts(loans: DataFrame, db: Database) -> DataFrame:
    """Build fact rows, joining dimensions to the copies first so loans are joined only once."""
    main_authorships = db["authorship"].filter(is_main_author(F.col("authorship_type")))
    lead_authors = (
        semi_join(main_authorships, db["authors"], "author_id")
        .groupBy("book_id")
        .agg(F.min("author_id").alias("lead_author_id"))
    )
    copies = skew_join(copy_details(db), lead_authors, "book_id", "left")
    facts = skew_join(loans, copies, "instance_id", "left").select(
        "loan_id",
        month_start("loan_date").alias("loan_month"),
        "loan_date",
        "due_date",
        "user_id",
        "book_id",
        "title",
        "genre",
        "library_id",
        "lead_author_id",
    )
    # Rebalance to avoid small files and to split months that are too large for one task.
    return facts.hint("rebalance", "loan_month")
