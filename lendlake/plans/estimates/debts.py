"""Approximate debt quantiles, computed without a full sort."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import is_overdue
from lendlake.functions.tariff import flat_late_fee
from lendlake.plans.relations import with_library
from lendlake.policy import REPORT_DATE
from lendlake.sources.database import Source, open_database


def approx_debt_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return approximate member debt percentiles and the exact debtor count per library.

    Each percentile is an observed debt value with a relative rank error of at most ``rank_error``.
    """
    db = open_database(spark, source)
    debts = (
        with_library(db["book_loans"].filter(is_overdue(as_of)), db)
        .groupBy("library_id", "user_id")
        .agg(F.sum(flat_late_fee(as_of)).alias("debt"))
        .join(db["users"], "user_id")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        debts.groupBy("library_id")
        .agg(
            F.lit(list(percentiles)).alias("pct"),
            F.count("*").alias("debtor_count"),
            F.percentile_approx("debt", probabilities, round(1 / rank_error)).alias(
                "debt"
            ),
        )
        .select("library_id", "debtor_count", F.inline(F.arrays_zip("pct", "debt")))
        .select("library_id", "pct", "debtor_count", "debt")
    )
