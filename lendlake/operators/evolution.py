"""Schema evolution operations that guard against data loss. Each returns the DataFrame to write."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from lendlake.errors import RefusedRowsError, SchemaError
from lendlake.operators.constraints import (
    as_stored,
    any_column_matches,
    is_missing,
    is_off_list,
    is_too_long,
)
from lendlake.sources.schemas import MAX_LENGTH, ColumnSpec


def with_column_type(df: DataFrame, column: str, new_type: DataType | str) -> DataFrame:
    """Cast a column to ``new_type``, raising if any value cannot be cast."""
    require_column(df, column)
    cast_value = F.col(column).try_cast(new_type)
    cast_failed = F.col(column).isNotNull() & cast_value.isNull()
    _reject_if_any(df, cast_failed, f"{column} has values that are no {new_type}")
    return df.withColumn(column, cast_value).withMetadata(
        column, df.schema[column].metadata
    )


def with_text_limit(df: DataFrame, column: str, max_length: int) -> DataFrame:
    """Set the maximum length in a string column's metadata, raising if any value exceeds it."""
    require_text_column(df, column)
    resized_spec = ColumnSpec(column, StringType(), max_length=max_length)
    _reject_if_any(
        df, is_too_long(resized_spec), f"{column} has text longer than {max_length}"
    )
    metadata = {**df.schema[column].metadata, MAX_LENGTH: max_length}
    return df.withColumn(column, as_stored(resized_spec)).withMetadata(column, metadata)


def without_column(df: DataFrame, column: str) -> DataFrame:
    """Drop a column. Unlike ``DataFrame.drop``, this raises if the column does not exist."""
    require_column(df, column)
    return df.drop(column)


def with_new_columns(
    df: DataFrame,
    backfills: Mapping[ColumnSpec, Column | str],
    validate_existing: bool = True,
) -> DataFrame:
    """Add and backfill columns with their constraints, raising if any value violates them.

    If ``validate_existing`` is false, only the not-null constraint of required columns is checked.
    """
    names = [
        name.lower() for name in (*df.columns, *(column.name for column in backfills))
    ]
    if duplicate_names := sorted({name for name in names if names.count(name) > 1}):
        raise SchemaError(f"Columns exist already: {', '.join(duplicate_names)}")
    values = {
        column.name: (F.expr(backfill) if isinstance(backfill, str) else backfill).cast(
            column.data_type
        )
        for column, backfill in backfills.items()
    }
    backfilled = df.withColumns(values)
    if not validate_existing:
        _reject_if_any(
            backfilled,
            any_column_matches(is_missing, backfills),
            "A new column would have null values",
        )
        with_metadata = (
            F.col(column.name).alias(column.name, metadata=column.rules)
            for column in backfills
        )
        return backfilled.select(*df.columns, *with_metadata)
    is_invalid = (
        any_column_matches(is_missing, backfills)
        | any_column_matches(is_too_long, backfills)
        | any_column_matches(is_off_list, backfills)
    )
    _reject_if_any(
        backfilled,
        is_invalid,
        "A new column would have null, overlong or unlisted values",
    )
    return backfilled.select(*df.columns, *map(as_stored, backfills))


def require_text_column(df: DataFrame, column: str) -> None:
    require_column(df, column)
    if not isinstance(df.schema[column].dataType, StringType):
        raise SchemaError(f"{column} is not a text column")


def require_column(df: DataFrame, column: str) -> None:
    if column not in df.columns:
        raise SchemaError(f"No column {column}; there are {', '.join(df.columns)}")


def _reject_if_any(df: DataFrame, is_invalid: Column, message: str) -> None:
    if not df.filter(is_invalid).isEmpty():
        raise RefusedRowsError(message)
