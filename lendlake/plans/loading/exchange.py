"""Export and import the database as CSV for exchange with other systems.

Files are UTF-8 with a header row and LF line endings. Fields may be enclosed in double quotes,
with embedded quotes doubled. Null is an empty field, an empty string is ``""``, and dates are
``YYYY-MM-DD``. Table constraints are not enforced on export or import.
"""

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField

from lendlake.errors import SchemaError
from lendlake.operators.joins import union_all
from lendlake.plans.side_by_side import run_concurrently
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.published import publish, replace_folder
from lendlake.sources.schemas import TABLES, TableSpec
from lendlake.sources.scratch import Scratch, make_scratch_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, Spark auto-detects the separator and rewrites line breaks inside fields to match.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task reads each file), so cap the file size.
_RECORDS_PER_FILE = 2_000_000


def export_database(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all ten tables as CSV to ``<output>/<table>`` and return their row counts."""
    output = output or make_scratch_path(spark, "csv")
    db = open_database(spark, source)

    def export_table(name: str) -> None:
        string_df = db[name].select(
            *(F.col(column).cast("string") for column in db[name].columns)
        )
        writer = string_df.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
        )
        replace_folder(spark, f"{output}/{name}", writer.csv)

    run_concurrently(spark, export_table, TABLES)
    return _count_table_rows(db)


def reload_database(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reload all ten tables from the CSV folders in ``source`` and return the loaded row counts.

    Tables are written to ``<output>/<table>.parquet``. A header that does not match the schema
    fails the job. Records with the wrong field count, or with a value that cannot be cast
    losslessly, are written to ``<output>/quarantine/<table>`` with a ``reason``.
    """
    output = output or make_scratch_path(spark, "reloaded")
    folder = open_database(spark, source).folders[0]

    def load_table(spec: TableSpec) -> None:
        with Scratch(spark) as scratch:
            raw_df = _read_csv_records(spark, f"{folder}/{spec.name}", spec, scratch)
            malformed_df = raw_df.dropna(subset="reason")
            publish(malformed_df, f"{output}/quarantine/{spec.name}")
            typed_df = raw_df.filter(F.col("reason").isNull()).select(
                *map(_cast_lossless, spec.schema)
            )
            publish(typed_df, f"{output}/{spec.name}.parquet")

    run_concurrently(spark, load_table, TABLES.values())
    return _count_table_rows(Database(spark, output))


def export_and_reload_database(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export to ``<output>/csv``, reload to ``<output>/database``, and reconcile every value.

    Returns the row, null, empty string and character counts of each reloaded column, plus
    ``changed_count``: the number of keys whose value changed or that exist on only one side.
    """
    output = output or make_scratch_path(spark, "exchanged")
    db = open_database(spark, source)
    export_database(spark, db, f"{output}/csv")
    reload_database(spark, f"{output}/csv", f"{output}/database")
    reloaded_db = Database(spark, f"{output}/database")
    return union_all(
        _compare_tables(reloaded_db[name], db[name], spec)
        for name, spec in TABLES.items()
    )


def _count_table_rows(db: Database) -> DataFrame:
    return union_all(
        db[name].select(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in TABLES
    )


def _read_csv_records(
    spark: SparkSession, path: str, spec: TableSpec, scratch: Scratch
) -> DataFrame:
    """Read CSV records as string columns and add a rejection ``reason`` (null if valid)."""
    schema = ", ".join(f"{name} string" for name in (*spec.schema.names, "record"))
    # Spark distinguishes an empty field from "" only if nullValue is a sentinel not in the data.
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        nullValue=uuid4().hex,
        columnNameOfCorruptRecord="record",
    )
    cast_errors = (
        F.when(
            F.col(field.name).isNotNull() & _cast_lossless(field).isNull(),
            f"bad_{field.name}",
        )
        for field in spec.schema
    )
    reason = F.coalesce(
        F.when(F.col("record").isNotNull(), "wrong_field_count"), *cast_errors
    )
    try:
        return scratch.save(raw_df.withColumn("reason", reason))
    except (PySparkException, Py4JJavaError) as error:
        if "CSV header" not in str(error):
            raise
        raise SchemaError(
            f"A header in {path} is not {','.join(spec.schema.names)}"
        ) from error


def _cast_lossless(field: StructField) -> Column:
    """Cast a string to the field's type, or to null if the cast would fail, round or truncate."""
    text = F.col(field.name)
    if isinstance(field.dataType, DateType):
        text = F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text)
    elif isinstance(field.dataType, DecimalType):
        text = F.when(
            text.rlike(rf"\A-?\d+(\.\d{{1,{field.dataType.scale}}})?\z"), text
        )
    return text.try_cast(field.dataType).alias(field.name)


def _compare_tables(
    reloaded_df: DataFrame, source_df: DataFrame, spec: TableSpec
) -> DataFrame:
    new_df, old_df = (
        df.select(spec.key, F.struct(*spec.schema.names).alias(side))
        for side, df in (("new", reloaded_df), ("old", source_df))
    )
    is_loaded = F.col("new").isNotNull()
    is_unmatched = F.col("new").isNull() | F.col("old").isNull()

    def build_column_stats(field: StructField) -> Column:
        value = F.col("new")[field.name]
        length = F.length(
            value if isinstance(field.dataType, StringType) else F.lit(None)
        )
        is_changed = is_unmatched | ~value.eqNullSafe(F.col("old")[field.name])
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(is_loaded).alias("row_count"),
            F.count_if(is_loaded & value.isNull()).alias("null_count"),
            F.count_if(length == 0).alias("empty_count"),
            F.zeroifnull(F.sum(length)).alias("text_length"),
            F.count_if(is_changed).alias("changed_count"),
        )

    stats_df = new_df.join(old_df, spec.key, "full").agg(
        F.array(*map(build_column_stats, spec.schema)).alias("all")
    )
    return stats_df.select(F.lit(spec.name).alias("table_name"), F.inline("all"))
