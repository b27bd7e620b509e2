"""Date and time helpers, and loan status expressions based on ``loan_date`` and ``due_date``.

Returns are never recorded, so a loan is active through its due date and overdue afterwards.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def in_month(day: Column, year: int, month: int) -> Column:
    """Match the month by date range, which allows Parquet pushdown unlike a year/month filter."""
    return day.between(
        date(year, month, 1), date(year, month, monthrange(year, month)[1])
    )


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def seconds_since_midnight(moment: Column) -> Column:
    return F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)


def hour_start(moment: Column) -> Column:
    """Truncate a wall-clock time to the hour. ``date_trunc`` would apply the session time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(moment), F.month(moment), F.day(moment), F.hour(moment), zero, zero
    )


def wall_clock_micros(moment: Column) -> Column:
    """Return wall-clock microseconds since the epoch. ``timestamp_diff`` would adjust for DST."""
    elapsed = moment - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def time_bucket_start(micros: Column, width: int) -> Column:
    """Round a timestamp down to the start of its bucket of ``width`` microseconds."""
    return micros - F.pmod(micros, F.lit(width))


def is_due_before_loan_date() -> Column:
    """Check whether the due date precedes the loan date. Null if either date is null."""
    return F.col("due_date") < F.col("loan_date")


def is_active(as_of: date) -> Column:
    return F.col("due_date") >= F.lit(as_of)


def is_overdue(as_of: date) -> Column:
    return F.col("due_date") < F.lit(as_of)


def days_overdue(as_of: date) -> Column:
    """Return the number of days from the due date to ``as_of``, or 0 for an active loan."""
    return F.greatest(F.datediff(F.lit(as_of), "due_date"), F.lit(0)).cast("long")
