"""DataFrame checks for declared schema constraints, which Parquet does not enforce.

Row-level checks evaluate to null (not true) for null values; only "required" rejects nulls.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.errors import RefusedRowsError
from lendlake.functions.literals import parse_literal
from lendlake.functions.text import text_length
from lendlake.operators.joins import with_match_flag
from lendlake.sources.schemas import ColumnSpec
from lendlake.sources.scratch import Scratch

ACCEPTED = "accepted"


def is_missing(column: ColumnSpec) -> Column:
    return F.col(column.name).isNull() if column.required else F.lit(False)


def is_too_long(column: ColumnSpec) -> Column:
    if column.max_length is None:
        return F.lit(False)
    return text_length(F.col(column.name)) > column.max_length


def is_off_list(column: ColumnSpec) -> Column:
    return (
        ~F.upper(column.name).isin(*column.allowed) if column.allowed else F.lit(False)
    )


def is_bad_literal(column: ColumnSpec) -> Column:
    """Check whether a staged column holds a date or time string that cannot be parsed."""
    if column.literal is None:
        return F.lit(False)
    text = F.col(column.name)
    return text.isNotNull() & parse_literal(text, column.literal).isNull()


def any_column_matches(
    predicate: Callable[[ColumnSpec], Column], columns: Iterable[ColumnSpec]
) -> Column:
    """Check whether the predicate is true for at least one of the columns."""
    return reduce(or_, map(predicate, columns), F.lit(False))


def value_violations(columns: Sequence[ColumnSpec]) -> dict[str, Column]:
    """Return the row-level violation conditions by name, in reporting order."""
    return {
        "too_long": any_column_matches(is_too_long, columns),
        "missing_value": any_column_matches(is_missing, columns),
        "bad_value": any_column_matches(is_off_list, columns),
    }


def first_violation(**violations: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in violations.items())
    )


def flag_unknown_references(
    df: DataFrame, parents: Mapping[str, DataFrame], scratch: Scratch | None = None
) -> DataFrame:
    """Add ``unknown_reference``: true if any non-null foreign key is missing from its parent table.

    ``parents`` maps each foreign key to its parent table, whose key column has the same name.
    With ``scratch``, the unmatched values are first computed from the keys alone and saved there.
    They are usually few enough for Spark to broadcast, which avoids shuffling full rows.
    """
    flagged = df.withColumn("unknown_reference", F.lit(False))
    for key, parent in parents.items():
        lookup = parent
        is_unknown = F.col(key).isNotNull() & ~F.col("_found")
        if scratch is not None:
            distinct_keys = df.select(key).dropna().distinct()
            lookup = scratch.save(distinct_keys.join(parent, key, "left_anti"))
            is_unknown = F.col("_found")
        flagged = with_match_flag(flagged, lookup, key, "_found").select(
            *df.columns,
            (F.col("unknown_reference") | is_unknown).alias("unknown_reference"),
        )
    return flagged


def has_duplicate_ids(df: DataFrame, key: str) -> bool:
    """Return whether a bigint key has non-null duplicates. Ids are shuffled as 64-bit bitmaps."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key, 64).cast("int")
    )
    has_duplicates = (F.count(key) > F.bit_count(F.bit_or(bit_mask))).alias("repeats")
    return (
        not df.groupBy(F.shiftright(key, 6))
        .agg(has_duplicates)
        .filter("repeats")
        .isEmpty()
    )


def find_duplicate_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the non-null keys that appear in more than one row."""
    counts = df.dropna(subset=list(key_columns)).groupBy(*key_columns).count()
    return counts.filter(F.col("count") > 1).drop("count")


def as_stored(column: ColumnSpec, value: Column | None = None) -> Column:
    """Prepare a validated value for writing, truncating trailing spaces beyond ``max_length``."""
    value = F.col(column.name) if value is None else value
    if column.max_length is not None:
        value = F.substring(value, 1, column.max_length)
    return value.alias(column.name, metadata=column.rules)


def converted(column: ColumnSpec) -> Column:
    """Prepare a staged value for writing, also parsing date and time strings."""
    text = F.col(column.name)
    return as_stored(
        column, parse_literal(text, column.literal) if column.literal else text
    )


def filter_accepted(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("status") == ACCEPTED)


def refused_rows(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("status") != ACCEPTED)


def require_all_accepted(judged: DataFrame) -> None:
    """Raise ``RefusedRowsError`` with a count per reason if any row was rejected."""
    reason_counts = sorted(refused_rows(judged).groupBy("status").count().collect())
    if reason_counts:
        summary = ", ".join(f"{count} {status}" for status, count in reason_counts)
        raise RefusedRowsError(
            f"Nothing was written because rows were refused: {summary}"
        )
