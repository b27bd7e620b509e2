"""Deduplicate records by merging each group of duplicates into the record with the lowest id.

Merges operate on the working tables in ``output``. Each merge is first journaled to
``<output>/merged_<table>``, so an interrupted run can resume and later runs find no duplicates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import fold_title
from lendlake.operators.joins import skew_join
from lendlake.plans.network.authors import duplicate_author_clusters
from lendlake.plans.side_by_side import run_concurrently
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.journal import Journal
from lendlake.sources.output import OutputTable
from lendlake.sources.scratch import Scratch, materialize, make_scratch_path


def merge_duplicate_books(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge books with the same publication date and title, and return the removed duplicates.

    Title matching ignores case, whitespace and Unicode normalization form. Writes deduplicated
    ``books`` and remaps foreign keys in ``book_instances`` and ``authorship`` to the kept records.
    """
    db = open_database(spark, source)
    child_count_columns = {
        "book_instances": "copies_moved",
        "authorship": "credits_moved",
    }
    return _merge_duplicates(
        db, "books", _find_duplicate_books, child_count_columns, output
    )


def merge_duplicate_authors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge each cluster from ``duplicate_author_clusters`` and return the removed duplicates.

    An author split across several records ranks too low in every report. Writes deduplicated
    ``authors`` and remaps foreign keys in ``authorship`` to the kept records.
    """
    db = open_database(spark, source)
    return _merge_duplicates(
        db, "authors", _find_duplicate_authors, {"authorship": "credits_moved"}, output
    )


def _merge_duplicates(
    db: Database,
    parent: str,
    find_duplicates: Callable[[Database], DataFrame],
    child_count_columns: dict[str, str],
    output: str | None,
) -> DataFrame:
    """Apply the (removed key, kept key) mapping and return it with remapped child row counts."""
    output = output or make_scratch_path(db.spark, "deduplicated")
    db = db.with_working_copies(output, parent, *child_count_columns)
    journal = Journal(db.spark, f"{output}/merged_{parent}")
    table = OutputTable(db.spark, f"{output}/{parent}")
    if not any(journal.pending(table)):
        journal.record(_with_child_counts(find_duplicates(db), db, child_count_columns))
    [(batch, duplicates_df)] = journal.pending(table)
    key, kept_key = duplicates_df.columns[:2]

    def remap_foreign_keys(child: str) -> None:
        joined_df = skew_join(
            db[child], duplicates_df.select(key, kept_key), key, "left"
        )
        remapped_df = joined_df.withColumn(key, F.coalesce(kept_key, key)).select(
            *db[child].columns
        )
        OutputTable(db.spark, f"{output}/{child}").replace(remapped_df, batch)

    # Write the parent table last so an interrupted run never leaves orphaned child rows.
    run_concurrently(db.spark, remap_foreign_keys, child_count_columns)
    table.replace(db[parent].join(duplicates_df, key, "left_anti"), batch)
    return duplicates_df


def _with_child_counts(
    df: DataFrame, db: Database, child_count_columns: dict[str, str]
) -> DataFrame:
    key = df.columns[0]
    for child, column in child_count_columns.items():
        counts_df = db[child].groupBy(key).agg(F.count("*").alias(column))
        df = df.join(counts_df, key, "left").fillna({column: 0})
    return df


def _find_duplicate_authors(db: Database) -> DataFrame:
    return (
        duplicate_author_clusters(db.spark, db)
        .filter(F.col("author_id") != F.col("cluster_id"))
        .select("author_id", F.col("cluster_id").alias("kept_author_id"))
    )


def _find_duplicate_books(db: Database) -> DataFrame:
    books_df = db["books"]
    dedup_keys = ["publication_date", "title"]
    with Scratch(books_df.sparkSession) as scratch:
        normalized_df = books_df.withColumn("title", fold_title(F.col("title"))).select(
            "book_id", *dedup_keys
        )
        candidates_df = scratch.save(normalized_df).filter(F.col("title") != "")
        groups_df = (
            candidates_df.groupBy(*dedup_keys)
            .agg(F.min("book_id").alias("kept_book_id"), F.count("*").alias("records"))
            .filter(F.col("records") > 1)
        )
        mapping_df = skew_join(candidates_df, groups_df, dedup_keys).select(
            "book_id", "kept_book_id"
        )
        return materialize(mapping_df.filter(F.col("book_id") != F.col("kept_book_id")))
