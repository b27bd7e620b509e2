"""Schema migrations. Each one rewrites the working table ``<output>/<table>`` or is rejected.

Migrations operate on the current working table in ``output``, preserving previously inserted rows.
Column constraints are stored with the table for later inserts and audits. Reapplying a table's
latest migration is a no-op.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendlake.functions.names import after_first_word, first_word
from lendlake.functions.text import text_length
from lendlake.operators import evolution
from lendlake.operators.joins import union_all
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.output import OutputTable
from lendlake.sources.schemas import ColumnSpec
from lendlake.sources.scratch import materialize, make_scratch_path

# Maps each new column to the Column or SQL expression used to backfill it.
BackfillValues = Mapping[ColumnSpec, Column | str]


class Add(NamedTuple):
    """Add and backfill columns.

    If ``check_stored`` is false, limits and allowed values are enforced only on later inserts.
    """

    table_name: str
    fills: BackfillValues
    check_stored: bool = True

    def applied_to(self, table: DataFrame) -> DataFrame:
        return evolution.with_new_columns(table, self.fills, self.check_stored)


class Drop(NamedTuple):
    table_name: str
    column_name: str

    def applied_to(self, table: DataFrame) -> DataFrame:
        return evolution.without_column(table, self.column_name)


class Retype(NamedTuple):
    table_name: str
    column_name: str
    new_type: str

    def applied_to(self, table: DataFrame) -> DataFrame:
        return evolution.with_column_type(table, self.column_name, self.new_type)


class Resize(NamedTuple):
    table_name: str
    column_name: str
    old_limit: int
    new_limit: int

    def applied_to(self, table: DataFrame) -> DataFrame:
        return evolution.with_text_limit(table, self.column_name, self.new_limit)


SchemaChange = Add | Drop | Retype | Resize

PLANNED_RESIZES = (
    Resize("genders", "gender_name", 10, 30),
    Resize("books", "title", 255, 100),
)


def retype_column(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str = "countries",
    column: str = "average_salary",
    new_type: str = "double",
) -> DataFrame:
    """Change a column's type and return the rewritten table."""
    change = Retype(table, column, new_type)
    batch = f"change: {column} to {new_type}"
    return apply_change(open_database(spark, source), change, output, batch)


def drop_column(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str = "authors",
    column: str = "author_name",
) -> DataFrame:
    """Drop a column from a table's data files and return the rewritten table."""
    db = open_database(spark, source)
    return apply_change(db, Drop(table, column), output, f"change: drop {column}")


def add_columns(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str = "users",
    fills: BackfillValues | None = None,
) -> DataFrame:
    """Atomically add and backfill columns, and return the rewritten table.

    ``fills`` defaults to a required first name and surname, splitting ``user_name`` at the first
    space.
    """
    fills = fills or split_user_name()
    batch = f"change: add {', '.join(column.name for column in fills)}"
    return apply_change(open_database(spark, source), Add(table, fills), output, batch)


def resize_text_column(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    changes: Sequence[Resize] = PLANNED_RESIZES,
) -> DataFrame:
    """Attempt each length limit change and report how many rows exceed the old and new limits.

    A change is applied only if every existing value fits the new limit.
    """
    output = output or make_scratch_path(spark, "migrated")
    db = open_database(spark, source)
    result_dfs = []
    for change in changes:
        stored_df = db.with_working_copies(output, change.table_name)[change.table_name]
        evolution.require_column(stored_df, change.column_name)
        result_dfs.append(materialize(_check_resize(stored_df, change)))
        if result_dfs[-1].first().applied:
            apply_change(
                db,
                change,
                output,
                f"change: {change.column_name} to {change.new_limit}",
            )
    return union_all(result_dfs)


def split_user_name(max_length: int | None = None) -> BackfillValues:
    """Return required first name and surname backfills, split at the first space of ``user_name``."""
    return {
        ColumnSpec(name, StringType(), max_length=max_length): extract(
            F.col("user_name")
        )
        for name, extract in (("first_name", first_word), ("surname", after_first_word))
    }


def apply_change(
    db: Database, change: SchemaChange, output: str | None, batch: str
) -> DataFrame:
    """Migrate the working table and return it, using ``batch`` as the idempotency key."""
    output = output or make_scratch_path(db.spark, "migrated")
    name = change.table_name
    table = OutputTable(db.spark, f"{output}/{name}")
    if not table.has(batch):
        table.replace(
            change.applied_to(table.read() if table.exists else db[name]), batch
        )
    return table.read()


def _check_resize(table: DataFrame, change: Resize) -> DataFrame:
    length = text_length(F.col(change.column_name))
    return table.select(
        *(F.lit(value).alias(name) for name, value in change._asdict().items()),
        F.max(length).alias("longest"),
        F.count_if(length > change.old_limit).alias("rows_over_old"),
        F.count_if(length > change.new_limit).alias("rows_over_new"),
    ).withColumn("applied", F.col("rows_over_new") == 0)
