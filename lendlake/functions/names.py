"""Column expressions for formatting personal names and labels in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Croatian report labels for ISO/IEC 5218 gender codes: male, female, unknown and other.
GENDER_LABELS = {1: "MUŠKI", 2: "ŽENSKI", 0: "NEPOZNATO"}
OTHER_GENDER_LABEL = "OSTALO"
UNKNOWN_GENDER_ID = 0


def gender_label(gender_id: Column) -> Column:
    label = F.lit(OTHER_GENDER_LABEL)
    for code, text in GENDER_LABELS.items():
        label = F.when(gender_id == code, text).otherwise(label)
    return label


def author_full_name() -> Column:
    """Build ``First Surname`` from the columns of the authors table."""
    return F.concat("author_name", F.lit(" "), "surname").alias("author_full_name")


def format_author_name(surname: Column, given_name: Column) -> Column:
    """Format an author's name as ``Surname, Given.``"""
    return F.concat(surname, F.lit(", "), given_name, F.lit("."))


def initial(name: Column) -> Column:
    """Return the first non-space character, or an empty string for a blank name."""
    return F.substring(F.ltrim(name), 1, 1)


def first_word(name: Column) -> Column:
    return F.substring_index(F.trim(name), " ", 1)


def after_first_word(name: Column) -> Column:
    """Drop the first word, preserving inner spaces. A one-word name yields an empty string."""
    return F.ltrim(F.substr(F.trim(name), F.length(first_word(name)) + 1))


def is_main_author(role: Column) -> Column:
    return F.upper(role) == "MAIN AUTHOR"
