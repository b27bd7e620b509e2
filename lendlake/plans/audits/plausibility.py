"""Plausibility audits for rows that satisfy the declared constraints but are logically invalid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.intervals import find_earlier_overlaps
from lendlake.operators.joins import skew_join, union_all
from lendlake.operators.ranking import top_per_group
from lendlake.plans.relations import authorships_with_books, with_book
from lendlake.policy import LOAN_LIMIT
from lendlake.sources.database import Source, open_database
from lendlake.sources.schemas import TABLES, TableSpec


def audit_chronology(spark: SparkSession, source: Source) -> DataFrame:
    """Find loans made before publication and books published before an author's birth."""
    db = open_database(spark, source)
    loans = with_book(db["book_loans"], db)
    authorships = skew_join(authorships_with_books(db), db["authors"], "author_id")
    return _find_chronology_violations(
        loans, "lent_before_publication", "loan_id", "loan_date", "publication_date"
    ).unionByName(
        _find_chronology_violations(
            authorships,
            "published_before_birth",
            "authorship_id",
            "publication_date",
            "date_of_birth",
        )
    )


def double_lent_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Find loans that began while the copy was still on loan, which loan validation ignores."""
    return find_earlier_overlaps(
        open_database(spark, source)["book_loans"], "instance_id"
    )


def repeated_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Find loans and authorships that duplicate a lower-keyed row on all non-key columns.

    No constraint prevents duplicate entries, so the standard reports count, bill and rank them
    twice. ``first_key`` is the key of the original row.
    """
    db = open_database(spark, source)
    return union_all(
        _find_duplicate_rows(db[name], TABLES[name])
        for name in ("book_loans", "authorship")
    )


def members_over_limit(
    spark: SparkSession, source: Source, *, limit: int = LOAN_LIMIT
) -> DataFrame:
    """Find members whose stored loans exceed the limit, along with their first excess loan.

    The limit is only enforced on new loans, so only this audit reports rows that predate the rule.
    """
    loans = open_database(spark, source)["book_loans"].filter(
        F.col("user_id").isNotNull()
    )
    earliest_loans = top_per_group(loans, ["user_id"], ["loan_id"], limit + 1)
    first_excess_loans = earliest_loans.filter(F.col("place") > limit).select(
        "user_id",
        F.col("loan_id").alias("first_excess_loan_id"),
        F.col("loan_date").alias("since"),
    )
    return (
        loans.groupBy("user_id")
        .agg(F.count("*").alias("loan_count"))
        .join(first_excess_loans, "user_id")
    )


def _find_duplicate_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    # Struct comparison is null-safe, so duplicate loans with a null member are detected too.
    content = F.struct(*(column.name for column in spec.values))
    entries = rows.select(F.col(spec.key).alias("row_key"), content.alias("content"))
    duplicates = (
        entries.groupBy("content")
        .agg(F.min("row_key").alias("first_key"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    return (
        skew_join(entries, duplicates, "content")
        .filter(F.col("row_key") != F.col("first_key"))
        .select(F.lit(spec.name).alias("table_name"), "row_key", "first_key")
    )


def _find_chronology_violations(
    rows: DataFrame, rule: str, key: str, date_col: str, min_date_col: str
) -> DataFrame:
    return rows.filter(F.col(date_col) < F.col(min_date_col)).select(
        F.lit(rule).alias("rule"),
        F.col(key).alias("row_key"),
        "book_id",
        F.datediff(min_date_col, date_col).alias("days_early"),
    )
