"""Validate Parquet files against their declared schemas.

Spark reads a declared column that is missing from a file as null, so a bad export would otherwise
silently produce an incorrect report.
"""

from functools import lru_cache
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lendlake.errors import SchemaError
from lendlake.sources import files

# A literal that can be cast to every declared type: string, numeric, date or timestamp.
_PLACEHOLDER_DEFAULT = "1970"


def validate_first_file_schema(
    spark: SparkSession, path: str, expected: StructType
) -> None:
    """Validate the footer of one file under the path, if any, against the expected schema."""
    actual = _read_footer_schema(spark, path, files.modified_at(spark, path))
    if actual is not None:
        _validate_schema(actual, expected, path)


def validate_all_file_schemas(
    spark: SparkSession, path: str, expected: StructType
) -> None:
    """Validate every file of a table, assuming its first file has already been validated.

    Schema merging detects type conflicts but hides columns that are missing from only some files.
    A missing column reads as all null, but unlike stored nulls it picks up a column default.
    Scanning with and without defaults distinguishes the two cases, regardless of the file count.
    """
    df = spark.read.schema(expected).parquet(path)
    if len(df.inputFiles()) < 2:
        return
    try:
        merged_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(f"The files in {path} disagree on a column's type") from error
    _validate_schema(merged_schema, expected, path)

    null_columns = _find_all_null_columns(spark, path, expected)
    if null_columns.isEmpty():
        return
    stored_as_null = _find_all_null_columns(
        spark, path, StructType([*map(_with_default, expected)])
    )
    if missing_column := null_columns.subtract(stored_as_null).first():
        validate_first_file_schema(spark, unquote(missing_column.uri), expected)


def _find_all_null_columns(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Return a (``uri``, ``column``) row for each column that is entirely null within a file."""
    df = spark.read.schema(schema).parquet(path)
    all_null = F.array_compact(
        F.array(*(F.when(F.count(name) == 0, name) for name in schema.names))
    )
    per_file = df.groupBy(F.col("_metadata.file_path").alias("uri")).agg(
        all_null.alias("columns")
    )
    return per_file.select("uri", F.explode("columns").alias("column"))


def _with_default(field: StructField) -> StructField:
    """Return the field with the metadata ``ADD COLUMN ... DEFAULT`` sets for existing files."""
    default = f"CAST('{_PLACEHOLDER_DEFAULT}' AS {field.dataType.simpleString()})"
    return StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": default})


@lru_cache(maxsize=256)
def _read_footer_schema(
    spark: SparkSession, path: str, modified_at: int
) -> StructType | None:
    """Read a footer's schema, if any. Runs a Spark job, so it is cached per ``modified_at``."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def _validate_schema(actual: StructType, expected: StructType, path: str) -> None:
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'absent')}"
        for field in expected
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
