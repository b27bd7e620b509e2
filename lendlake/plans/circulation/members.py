"""Member borrowing activity over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import month_start
from lendlake.operators.intervals import merge_loan_intervals
from lendlake.operators.ranking import top_per_group
from lendlake.plans.relations import with_library
from lendlake.policy import LOAN_LIMIT
from lendlake.sources.database import Source, open_database


def member_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for member cohorts defined by the month of their first loan.

    Loans are first deduplicated by member and month, which bounds the window partition sizes.
    """
    db = open_database(spark, source)
    active_months = (
        db["book_loans"]
        .select("user_id", month_start("loan_date").alias("month"))
        .distinct()
        .join(db["users"], "user_id")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    # Every member is active in month 0, so a cohort's maximum active count equals its size.
    cohort_size = F.max("active_members").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_members"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_members") / F.col("cohort_size"))
    )


def member_borrowing_spells(
    spark: SparkSession, source: Source, *, limit: int = LOAN_LIMIT
) -> DataFrame:
    """Merge each member's loan intervals and flag those exceeding ``limit`` concurrent loans."""
    loans = open_database(spark, source)["book_loans"].filter(
        F.col("user_id").isNotNull()
    )
    return merge_loan_intervals(loans, ["user_id"]).withColumn(
        "over_limit", F.col("peak_loans") > limit
    )


def member_home_libraries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's most used library and its share of their loans.

    Members are not registered at a branch, so this library is responsible for their notices and
    debts. Ties are broken by most recent loan, then by lowest library ID.
    """
    db = open_database(spark, source)
    member_window = Window.partitionBy("user_id")
    usage = (
        with_library(db["book_loans"], db)
        .groupBy("user_id", "library_id")
        .agg(
            F.count("*").alias("loan_count"), F.max("loan_date").alias("last_loan_date")
        )
        .withColumn(
            "share", F.col("loan_count") / F.sum("loan_count").over(member_window)
        )
        .withColumn("libraries_used", F.count("*").over(member_window))
    )
    sort_order = [F.desc("loan_count"), F.desc("last_loan_date"), "library_id"]
    home_libraries = top_per_group(usage, ["user_id"], sort_order, 1).join(
        db["users"], "user_id"
    )
    return home_libraries.select(
        "user_id", "library_id", "loan_count", "share", "libraries_used"
    )
