"""Run routine catalogue maintenance as a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.joins import with_match_flag
from lendlake.plans.loading.corrections import upsert_books
from lendlake.plans.loading.duplicates import merge_duplicate_books
from lendlake.plans.loading.inserts import append_rows
from lendlake.sources import files
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.output import OutputTable
from lendlake.sources.published import publish
from lendlake.sources.scratch import make_scratch_path


def maintain_catalogue(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append staged rows, upsert corrections, deduplicate books, and return the resulting books.

    Each stage reads the previous stage's tables from ``output`` and runs once per feed, so an
    interrupted run resumes and reruns are idempotent. Rejected rows from all stages are listed in
    ``<output>/quarantine/by_stage``. Each book has an ``is_new`` flag (true if absent from the
    source) and counts of its merged duplicates, copies and author credits.
    """
    output = output or make_scratch_path(spark, "catalogue")
    db = open_database(spark, source)
    row_ids_df = db["staged_rows"].select("row_id").distinct()
    feed_hash = row_ids_df.agg(
        F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("row_id"))))
    ).first()[0]
    for stage in (append_rows, upsert_books, merge_duplicate_books):
        marker_path = f"{output}/_stages/{feed_hash}/{stage.__name__}"
        if not files.exists(spark, marker_path):
            stage(spark, db, output)
            files.create_text_file_atomically(spark, marker_path, "")
    publish(_get_rejected_rows(spark, output), f"{output}/quarantine/by_stage")

    target_db = Database(spark, output)
    books_df = with_match_flag(target_db["books"], db["books"], "book_id", "is_new")
    books_df = books_df.withColumn("is_new", ~F.col("is_new"))
    merge_log_df = OutputTable(spark, f"{output}/merged_books").read()
    duplicates_df = (
        merge_log_df.select("kept_book_id", "book_id")
        .distinct()
        .toDF("book_id", "removed")
    )
    for column, df in (
        ("merged_count", duplicates_df),
        ("copy_count", target_db["book_instances"]),
        ("credit_count", target_db["authorship"]),
    ):
        counts_df = df.groupBy("book_id").agg(F.count("*").alias(column))
        books_df = books_df.join(counts_df, "book_id", "left").fillna({column: 0})
    return books_df


def _get_rejected_rows(spark: SparkSession, output: str) -> DataFrame:
    inserts_df = OutputTable(spark, f"{output}/quarantine/staged_rows").read()
    corrections_df = OutputTable(spark, f"{output}/quarantine/staged_books").read()
    return (
        inserts_df.select(F.lit(append_rows.__name__), "row_id", "table_name", "status")
        .union(
            corrections_df.select(
                F.lit(upsert_books.__name__), "row_id", F.lit("books"), "reason"
            )
        )
        .toDF("stage", "row_id", "table_name", "reason")
    )
