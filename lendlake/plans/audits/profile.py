"""Column-level data profiling for a database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.joins import union_all
from lendlake.sources.database import Source, open_database
from lendlake.sources.schemas import TABLES


def scan_table(spark: SparkSession, source: Source) -> DataFrame:
    """Profile all ten tables, returning row, null and distinct counts for every column.

    The job fails if any file does not match the declared schema. Each table is also registered
    as a view, so it can be queried by name with ``spark.sql``.
    """
    db = open_database(spark, source)
    profiles = [_profile_table(name, db.verify(name)) for name in TABLES]
    db.create_views()
    return union_all(profiles)


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )
        for position, column in enumerate(table.columns, start=1)
    ]
    counts = table.agg(F.array(*column_stats).alias("columns"))
    return counts.select(F.lit(name).alias("table_name"), F.inline("columns"))
