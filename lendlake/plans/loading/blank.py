"""Initialise an empty database when there is no export to load."""

from pyspark.sql import SparkSession

from lendlake.plans.side_by_side import run_concurrently
from lendlake.sources.database import Database
from lendlake.sources.output import OutputTable
from lendlake.sources.schemas import TABLES

# Seed data required by reports and fee rules: the ISO/IEC 5218 gender codes and the five genres.
LOOKUP_ROWS = {
    "genders": [(0, "Not Known"), (1, "Male"), (2, "Female"), (9, "Not Applicable")],
    "book_types": [
        (1, "Reading Material"),
        (2, "Art Book"),
        (3, "Science Book"),
        (4, "Biography"),
        (5, "Professional Book"),
    ],
}


def create_blank_database(spark: SparkSession, folder: str) -> Database:
    """Create any tables missing from ``folder``, seeding lookup tables and leaving others empty."""
    db = Database(spark, folder)

    def create_table(name: str) -> None:
        df = spark.createDataFrame(LOOKUP_ROWS.get(name, []), TABLES[name].schema)
        OutputTable(spark, f"{folder}/{name}").replace(df.coalesce(1))

    run_concurrently(spark, create_table, [name for name in TABLES if name not in db])
    return db
