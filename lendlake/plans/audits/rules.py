"""One audit per type of declared constraint.

Feed audits filter before deduplicating redelivered rows, so only violations are shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import is_due_before_loan_date
from lendlake.functions.text import text_length
from lendlake.operators.constraints import (
    is_missing,
    is_off_list,
    is_too_long,
    find_duplicate_keys,
)
from lendlake.operators.joins import anti_join, skew_join, union_all
from lendlake.plans.staging import (
    get_staged_keys,
    get_stored_keys,
    with_missing_columns,
)
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.schemas import STAGING_TARGETS, TABLES, ColumnSpec, TableSpec

# A constraint check: (table name, violation predicate, detail columns to report).
Test = tuple[str, Column, list[Column]]


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing required values in staged rows. Null keys are allowed, as they are generated."""
    db = open_database(spark, source)
    checks = [
        (name, is_missing(column), [F.lit(column.name).alias("column_name")])
        for name in STAGING_TARGETS
        for column in db.spec(name).values
        if column.required
    ]
    violations = _find_violations(_read_staged_rows(db), "row_id", checks).distinct()
    return violations.withColumnRenamed("row_key", "row_id")


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find staged rows whose primary key is null, already stored or duplicated in the batch."""
    db = open_database(spark, source)
    staged_keys = get_staged_keys(db)
    join_keys = ["table_name", "row_key"]
    stored_keys = get_stored_keys(db).withColumn("rule", F.lit("key_stored"))
    duplicate_keys = find_duplicate_keys(staged_keys, *join_keys).withColumn(
        "rule", F.lit("key_repeated")
    )
    conflicts = skew_join(
        staged_keys, stored_keys.unionByName(duplicate_keys), join_keys
    )
    null_keys = staged_keys.filter(F.col("row_key").isNull()).withColumn(
        "rule", F.lit("null_key")
    )
    return conflicts.unionByName(null_keys).select(
        "table_name", "row_id", "rule", "row_key"
    )


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored non-null foreign keys with no matching row in the parent table."""
    db = open_database(spark, source)

    def find_orphans(table: TableSpec, column: ColumnSpec) -> DataFrame:
        child_rows = db[table.name].dropna(subset=column.name)
        return anti_join(child_rows, db[column.parent], column.name).select(
            F.lit(table.name).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            F.col(table.key).alias("row_key"),
            F.col(column.name).alias("missing_id"),
        )

    return union_all(
        find_orphans(table, column)
        for table in TABLES.values()
        for column in table.references
    )


def check_domain(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored and staged values, such as genres and author roles, outside the allowed set."""
    db = open_database(spark, source)
    checks = [
        (name, is_off_list(column), [F.col(column.name).alias("bad_value")])
        for name in STAGING_TARGETS
        for column in db.spec(name).values
        if column.allowed
    ]
    violations = _find_stored_and_staged_violations(db, checks)
    return violations.select("source", "table_name", "row_key", "bad_value")


def check_max_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored and staged text that exceeds its column's current maximum length."""
    db = open_database(spark, source)
    checks = [
        (
            name,
            is_too_long(column),
            [
                F.lit(column.name).alias("column_name"),
                text_length(F.col(column.name)).alias("text_length"),
                F.lit(column.max_length).alias("max_length"),
            ],
        )
        for name in STAGING_TARGETS
        for column in db.spec(name).values
        if column.max_length is not None
    ]
    return _find_stored_and_staged_violations(db, checks).select(
        "source", "table_name", "column_name", "row_key", "text_length", "max_length"
    )


def check_loan_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored loans and requests that are due before their loan date. Equal dates are valid."""
    db = open_database(spark, source)

    def find_reversed_dates(name: str, key: str) -> DataFrame:
        rows = db[name].filter(is_due_before_loan_date())
        table_name = F.lit(name).alias("table_name")
        return rows.select(
            table_name, F.col(key).alias("row_key"), "loan_date", "due_date"
        )

    invalid_requests = find_reversed_dates("loan_requests", "request_id").distinct()
    return find_reversed_dates("book_loans", "loan_id").unionByName(invalid_requests)


def _read_staged_rows(db: Database) -> DataFrame:
    return with_missing_columns(db["staged_rows"], *map(db.spec, STAGING_TARGETS))


def _find_stored_and_staged_violations(db: Database, checks: list[Test]) -> DataFrame:
    stored = union_all(
        _find_violations(
            db[name].withColumn("table_name", F.lit(name)),
            TABLES[name].key,
            [check for check in checks if check[0] == name],
        )
        for name in dict.fromkeys(name for name, _, _ in checks)
    )
    staged = _find_violations(_read_staged_rows(db), "row_id", checks).distinct()
    return stored.withColumn("source", F.lit("stored")).unionByName(
        staged.withColumn("source", F.lit("staged"))
    )


def _find_violations(rows: DataFrame, key: str, checks: Iterable[Test]) -> DataFrame:
    """Run the checks for each row's ``table_name`` in one scan, returning one row per violation."""
    check_results = [
        F.when((F.col("table_name") == name) & is_violation, F.struct(*details))
        for name, is_violation, details in checks
    ]
    invalid_rows = rows.filter(F.coalesce(*check_results).isNotNull())
    violation_details = F.inline(F.array_compact(F.array(*check_results)))
    return invalid_rows.select(
        "table_name", F.col(key).alias("row_key"), violation_details
    )
