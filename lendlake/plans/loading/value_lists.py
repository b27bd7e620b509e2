"""Add or replace allowed-values constraints on columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendlake.errors import SchemaError
from lendlake.operators.constraints import is_off_list
from lendlake.operators.evolution import require_text_column
from lendlake.operators.joins import union_all
from lendlake.plans.staging import filter_by_table, with_missing_columns
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.published import publish
from lendlake.sources.schemas import (
    ALLOWED,
    AUTHOR_ROLES,
    GENDER_NAMES,
    GENRE_NAMES,
    ColumnSpec,
)
from lendlake.sources.scratch import make_scratch_path


class ValueList(NamedTuple):
    table_name: str
    column_name: str
    allowed: Sequence[str]


PLANNED_VALUE_CONSTRAINTS = (
    ValueList("genders", "gender_name", GENDER_NAMES),
    ValueList("book_types", "type_name", GENRE_NAMES),
    ValueList("authorship", "authorship_type", AUTHOR_ROLES),
    ValueList("book_types", "type_name", (*GENRE_NAMES, "COMIC")),
)


def add_constraint(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    changes: Sequence[ValueList] = PLANNED_VALUE_CONSTRAINTS,
) -> DataFrame:
    """Attempt each allowed-values constraint in order and report violation counts.

    A constraint is applied only if every row of the working table satisfies it, ignoring case. It
    replaces the allowed values in the column metadata, used by later inserts and audits; no rows
    are rewritten. Otherwise, the violating rows are written to ``<output>/blocking_rows``.
    ``staged_refused`` counts staged rows that violate the constraint in effect afterwards, if any.
    """
    output = output or make_scratch_path(spark, "constrained")
    db = open_database(spark, source)
    return union_all(
        [
            _try_apply_constraint(db, number, change, output)
            for number, change in enumerate(changes, start=1)
        ]
    )


def _try_apply_constraint(
    db: Database, change_number: int, change: ValueList, output: str
) -> DataFrame:
    table_name, column, allowed = change
    if not allowed:
        raise SchemaError(f"The list for {column} has no values")
    working_db = db.with_working_copies(output, table_name)
    stored_df = working_db[table_name]
    require_text_column(stored_df, column)

    def find_violations(df: DataFrame, values: Sequence[str]) -> DataFrame:
        return df.filter(
            is_off_list(ColumnSpec(column, StringType(), allowed=tuple(values)))
        )

    metadata = stored_df.schema[column].metadata
    allowed_upper = [value.upper() for value in allowed]
    violation_count = find_violations(stored_df, allowed_upper).count()
    if violation_count:
        publish(
            find_violations(stored_df, allowed_upper),
            f"{output}/blocking_rows/{table_name}.{column}-{change_number}",
        )
    else:
        metadata = {**metadata, ALLOWED: allowed_upper}
        db.working_copy(table_name, output).redeclare(
            stored_df.withMetadata(column, metadata).schema
        )

    staged_df = with_missing_columns(
        filter_by_table(db["staged_rows"], table_name), working_db.spec(table_name)
    )
    rejected_count_df = find_violations(staged_df, metadata.get(ALLOWED, ())).select(
        F.count_distinct("row_id")
    )
    return stored_df.select(F.count("*").alias("stored_rows")).select(
        F.lit(change_number).alias("change_number"),
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "stored_rows",
        F.lit(violation_count).cast("long").alias("failing_rows"),
        F.lit(violation_count == 0).alias("applied"),
        rejected_count_df.scalar().alias("staged_refused"),
    )
