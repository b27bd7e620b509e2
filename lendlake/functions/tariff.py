"""Daily late-fee rates and calculations."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.dates import days_overdue, is_weekend

# Fees per overdue day, and the months and genre that have special rates.
WEEKEND_FEE = 20
SUMMER_WEEKDAY_FEE = 30
TERM_WEEKDAY_FEE = 40
TERM_READING_MATERIAL_FEE = 50
SUMMER_MONTHS = (6, 7, 8, 9)
READING_MATERIAL_TYPE_ID = 1


def _is_summer(day: Column) -> Column:
    return F.month(day).isin(*SUMMER_MONTHS)


def standard_fee(day: Column) -> Column:
    """Return the fee for a day regardless of book type. Used by the debt reports."""
    weekday_fee = F.when(_is_summer(day), SUMMER_WEEKDAY_FEE).otherwise(
        TERM_WEEKDAY_FEE
    )
    return F.when(is_weekend(day), WEEKEND_FEE).otherwise(weekday_fee)


def daily_fee(day: Column, is_reading_material: Column) -> Column:
    """Return the fee quoted at the desk. Reading material costs more throughout the school term."""
    has_surcharge = is_reading_material & ~_is_summer(day)
    return F.when(has_surcharge, TERM_READING_MATERIAL_FEE).otherwise(standard_fee(day))


def flat_late_fee(as_of: date) -> Column:
    """Return a loan's late fee, charging every overdue day at the standard fee for ``as_of``."""
    return standard_fee(F.lit(as_of)) * days_overdue(as_of)
