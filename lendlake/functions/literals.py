"""Strict parsing of date and time strings. Invalid values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept partial dates, signs and trailing text, so validate the format first.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a Gregorian date (year 1 or later), ignoring surrounding spaces."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DATE_PATTERN), trimmed.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse ``HH:MM:SS`` into seconds since midnight, ignoring surrounding spaces."""
    trimmed = F.trim(text)
    hours, minutes, seconds = (
        F.substring(trimmed, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(trimmed.rlike(_TIME_PATTERN), hours * 3600 + minutes * 60 + seconds)


def parse_literal(text: Column, literal_type: str) -> Column:
    """Parse a string according to the column's declared literal type: "date" or "time"."""
    return {"date": parse_date, "time": parse_time}[literal_type](text)
