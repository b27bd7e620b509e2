"""Plan transfers of idle copies to libraries with a shortage of the same book."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import is_due_before_loan_date
from lendlake.operators.intervals import compute_open_loan_counts
from lendlake.operators.joins import skew_join
from lendlake.operators.ranking import expand_range, number_rows
from lendlake.plans.relations import distinct_requests, copies_with_library
from lendlake.policy import REPORT_DATE
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.scratch import materialize

_BOOK_LIBRARY_KEYS = ["book_id", "library_id"]


def plan_copy_transfers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    idle_days: int = 90
) -> DataFrame:
    """Return one row per proposed transfer, with the copy and its source and target libraries.

    A library's demand for a book is its peak number of concurrent requests, and ``shortage`` is
    that demand minus its copy count. A copy is idle if it has no requests and has not been on
    loan for ``idle_days``. Only idle copies in excess of a library's own demand are transferred,
    and each book's largest shortage is filled first.
    """
    db = open_database(spark, source)
    copies = copies_with_library(db).filter(F.col("book_id").isNotNull())
    requests = distinct_requests(db, "instance_id", "loan_date", "due_date").filter(
        ~is_due_before_loan_date()
    )
    balances = materialize(
        _compute_stock_balances(copies, requests, db["loan_requests"].count())
    )
    understocked = balances.filter(F.col("surplus") < 0)
    idle_copies = _find_idle_copies(
        copies, requests, db, as_of - timedelta(days=idle_days)
    )
    overstocked = balances.filter(F.col("surplus") > 0).join(
        understocked, "book_id", "left_semi"
    )
    transfers = _rank_surplus_copies(idle_copies, overstocked).join(
        _expand_shortages(understocked), ["book_id", "turn"]
    )
    return transfers.select(
        "instance_id", "book_id", "from_library_id", "to_library_id", "shortage"
    )


def _rank_surplus_copies(idle_copies: DataFrame, overstocked: DataFrame) -> DataFrame:
    """Select idle copies up to each library's surplus and rank them per book as ``turn``."""
    candidates = materialize(skew_join(idle_copies, overstocked, _BOOK_LIBRARY_KEYS))
    numbered = number_rows(candidates, ["instance_id"], _BOOK_LIBRARY_KEYS)
    surplus_copies = numbered.filter(F.col("number") <= F.col("surplus")).select(
        "instance_id", "book_id", F.col("library_id").alias("from_library_id")
    )
    return number_rows(
        materialize(surplus_copies), ["instance_id"], ["book_id"], "turn"
    )


def _expand_shortages(understocked: DataFrame) -> DataFrame:
    """Expand shortages into one row per missing copy, ranked per book as ``turn``."""
    shortages = understocked.select(
        "book_id",
        F.col("library_id").alias("to_library_id"),
        (-F.col("surplus")).alias("shortage"),
    )
    priority_window = Window.partitionBy("book_id").orderBy(
        F.desc("shortage"), "to_library_id"
    )
    ranked = shortages.withColumn("last_turn", F.sum("shortage").over(priority_window))
    last_rank = F.col("last_turn")
    return expand_range(ranked, last_rank - F.col("shortage") + 1, last_rank, "turn")


def _compute_stock_balances(
    copies: DataFrame, requests: DataFrame, request_count: int
) -> DataFrame:
    """Compute ``surplus`` (copies minus peak demand) per book and library; negative if short."""
    open_counts = compute_open_loan_counts(
        skew_join(requests, copies, "instance_id"), _BOOK_LIBRARY_KEYS, request_count
    )
    peaks = open_counts.groupBy(*_BOOK_LIBRARY_KEYS).agg(
        F.max("open_loans").alias("peak")
    )
    inventory = (
        copies.groupBy(*_BOOK_LIBRARY_KEYS)
        .count()
        .join(peaks, _BOOK_LIBRARY_KEYS, "left")
    )
    return inventory.select(
        *_BOOK_LIBRARY_KEYS, (F.col("count") - F.zeroifnull("peak")).alias("surplus")
    )


def _find_idle_copies(
    copies: DataFrame, requests: DataFrame, db: Database, since: date
) -> DataFrame:
    recent_loans = db["book_loans"].filter(
        (F.col("due_date") >= since) & ~is_due_before_loan_date()
    )
    in_use = (
        recent_loans.select("instance_id")
        .union(requests.select("instance_id"))
        .distinct()
    )
    return copies.join(in_use, "instance_id", "left_anti").select(
        "instance_id", *_BOOK_LIBRARY_KEYS
    )
