"""Sweep-line operators for overlapping loan intervals.

Intervals run from ``loan_date`` through ``due_date`` inclusive; reversed intervals are empty.
Loans are pre-aggregated to one row per key and day, in partitions of bounded size. A window
therefore sees at most one row per calendar day, however many loans a key has, and loans are
never self-joined or exploded into days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendlake.functions.dates import is_due_before_loan_date
from lendlake.operators.joins import with_match_flag, repartition_by_size
from lendlake.operators.ranking import id_block, preceding_rows_window
from lendlake.sources.scratch import materialize

_WORD_BITS = 64


def compute_open_loan_counts(
    loans: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Count open loans per key on each ``day`` that a loan starts or that follows a due date.

    ``started`` counts the loans that begin that day. ``open_loans`` applies from that day until
    the next row's, and ``open_before`` is the previous day's count. ``row_count``, the number of
    loans or an upper bound, determines the partition count. If omitted, the loans are counted.
    """
    event_count = 2 * (loans.count() if row_count is None else row_count)
    events = loans.filter(~is_due_before_loan_date()).select(
        *keys,
        F.inline(
            F.array(
                _event_struct(F.col("loan_date"), started=1, change=1),
                _event_struct(F.date_add("due_date", 1), started=0, change=-1),
            )
        ),
    )
    daily_totals = (
        repartition_by_size(events, event_count, *keys, "day")
        .groupBy(*keys, "day")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
    )
    return (
        repartition_by_size(daily_totals, event_count, *keys)
        .withColumn("open_loans", F.sum("change").over(_cumulative_day_window(keys)))
        .withColumn("open_before", F.col("open_loans") - F.col("change"))
        .drop("change")
    )


def merge_loan_intervals(loans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent loans into contiguous intervals.

    Returns the keys with ``spell_start``, ``spell_end``, ``loan_count`` and ``peak_loans``.
    """
    interval_start = F.max(F.when(F.col("open_before") == 0, F.col("day"))).over(
        _cumulative_day_window(keys)
    )
    return (
        compute_open_loan_counts(loans, keys)
        .withColumn("spell_start", interval_start)
        .groupBy(*keys, "spell_start")
        .agg(
            F.date_sub(F.max("day"), 1).alias("spell_end"),
            F.sum("started").alias("loan_count"),
            F.max("open_loans").alias("peak_loans"),
        )
    )


def find_earlier_overlaps(
    loans: DataFrame, key: str, crowded_above: int = 50_000
) -> DataFrame:
    """Find loans that started while earlier loans with the same key were still open.

    Loans are ordered by ``loan_date``, then ``loan_id``. Returns ``loan_id``, the key, the number
    of earlier overlapping loans (``clash_count``) and their latest due date (``out_until``).

    The result is per loan, so this makes one pass over each key's start and end events. A hot key,
    with more than ``crowded_above`` loans, is split into buckets by day and id block, and each
    bucket is seeded with the running state of the preceding ones.
    """
    valid_loans = loans.filter(F.col(key).isNotNull() & ~is_due_before_loan_date())
    hot_keys = materialize(
        valid_loans.groupBy(key).count().filter(F.col("count") > crowded_above)
    )

    # Sorting by change puts a day's end events before its start events.
    start_event = _event_struct(F.col("loan_date"), change=1, until=F.col("due_date"))
    end_event = _event_struct(F.date_add("due_date", 1), change=-1, until=None)
    bucket = F.array(F.unix_date("day"), "change", id_block("loan_id"))
    events = (
        with_match_flag(valid_loans, hot_keys, key, "is_crowded")
        .select(key, "is_crowded", "loan_id", F.inline(F.array(start_event, end_event)))
        .withColumn("part", F.when(F.col("is_crowded"), bucket))
    )

    preceding_buckets = preceding_rows_window([key], ["part"])
    seed_rows = (
        events.filter("is_crowded")
        .groupBy(key, "part")
        .agg(F.sum("change").alias("change"), F.max("until").alias("until"))
        .withColumn("change", F.sum("change").over(preceding_buckets))
        .withColumn("until", F.max("until").over(preceding_buckets))
    )

    # Seed rows have a null day, so they sort first. A running max is enough for out_until: if any
    # earlier loan is still open, so is the one with the latest due date.
    preceding_events = preceding_rows_window(
        [key, "part"], ["day", "change", "loan_id"]
    )
    return (
        events.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("clash_count", F.sum("change").over(preceding_events))
        .withColumn("out_until", F.max("until").over(preceding_events))
        .filter(
            F.col("loan_id").isNotNull()
            & (F.col("change") > 0)
            & (F.col("clash_count") > 0)
        )
        .select("loan_id", key, "clash_count", "out_until")
    )


def count_days_covered(start_date: date, end_date: date) -> Column:
    """Build an aggregate counting the days in an inclusive date range covered by any loan.

    Each loan is encoded as a bitmask, 64 days per word. Bitwise OR is order-independent, so
    overlapping days are counted once without sorting. Intended for ranges of up to a few years.
    """
    period_days = (end_date - start_date).days + 1
    start = F.datediff("loan_date", F.lit(start_date))
    end = F.datediff("due_date", F.lit(start_date))
    all_bits = F.lit(-1).cast("long")
    covered_days = F.lit(0)
    for offset in range(0, period_days, _WORD_BITS):
        low = F.greatest(start - offset, F.lit(0))
        high = F.least(end - offset, F.lit(min(_WORD_BITS, period_days - offset) - 1))
        start_mask = F.call_function("shiftleft", all_bits, low)
        end_mask = F.call_function(
            "shiftrightunsigned", all_bits, _WORD_BITS - 1 - high
        )
        mask = F.when(low <= high, start_mask.bitwiseAND(end_mask)).otherwise(0)
        covered_days += F.bit_count(F.bit_or(mask))
    return covered_days


def _event_struct(day: Column, **fields) -> Column:
    return F.struct(
        day.alias("day"), *(F.lit(value).alias(name) for name, value in fields.items())
    )


def _cumulative_day_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
