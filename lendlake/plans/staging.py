"""Views of the staged-rows feed, a wide table in which each row targets one of nine tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.joins import union_all
from lendlake.sources.database import Database
from lendlake.sources.schemas import STAGING_TARGETS, TABLES, TableSpec


def filter_by_table(staged_df: DataFrame, table_name: str) -> DataFrame:
    return staged_df.filter(F.col("table_name") == table_name)


def with_missing_columns(df: DataFrame, *tables: TableSpec) -> DataFrame:
    """Add any columns of ``tables`` missing from ``df`` as nulls, e.g. after schema evolution."""
    existing_cols = set(df.columns)
    missing_cols = [
        column
        for table in tables
        for column in table.columns
        if column.name not in existing_cols
    ]
    return df.withColumns(
        {column.name: F.lit(None).cast(column.data_type) for column in missing_cols}
    )


def get_staged_keys(db: Database) -> DataFrame:
    """Return distinct staged rows with a known target table, with their key as ``row_key``."""
    table_name = F.col("table_name")
    key_exprs = (
        F.when(table_name == name, F.col(TABLES[name].key)) for name in STAGING_TARGETS
    )
    return (
        db["staged_rows"]
        .filter(table_name.isin(*STAGING_TARGETS))
        .select("row_id", "table_name", F.coalesce(*key_exprs).alias("row_key"))
        .distinct()
    )


def get_stored_keys(db: Database, tables: Sequence[str] = STAGING_TARGETS) -> DataFrame:
    """Return ``table_name`` and ``row_key`` for every existing row in the given tables."""
    return union_all(
        db[name].select(
            F.lit(name).alias("table_name"), F.col(TABLES[name].key).alias("row_key")
        )
        for name in tables
    )
