"""Common joins and lookups shared across jobs.

Tables are exported independently, so a foreign key may be null or orphaned. Each function documents
how it handles such rows. Unused columns add no overhead: Spark prunes them before the scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.names import author_full_name
from lendlake.functions.tariff import READING_MATERIAL_TYPE_ID
from lendlake.operators.joins import with_match_flag, semi_join, skew_join
from lendlake.sources.database import Database


def author_names(db: Database) -> DataFrame:
    return db["authors"].select("author_id", author_full_name())


def author_countries(db: Database) -> DataFrame:
    """Return ``author_id`` and ``country_name`` for authors with a matching country."""
    authors = skew_join(db["authors"], db["countries"], "country_id")
    return authors.select("author_id", "country_name")


def country_books(db: Database) -> DataFrame:
    """Return distinct (``country_name``, ``book_id``) pairs, based on each author's country."""
    authorships = skew_join(db["authorship"], author_countries(db), "author_id")
    return authorships.select("country_name", "book_id").distinct()


def books_of_genre(db: Database, genre: str) -> DataFrame:
    """Return books whose genre name exactly matches ``genre``."""
    genres = db["book_types"].filter(F.col("type_name") == genre)
    return semi_join(db["books"], genres, "book_type_id")


def authorships_with_books(db: Database) -> DataFrame:
    """Inner join authorships to their books, keeping duplicate authorships."""
    return skew_join(db["authorship"], db["books"], "book_id")


def author_book_pairs(db: Database) -> DataFrame:
    """Return distinct (``author_id``, ``book_id``) pairs where both the author and book exist."""
    authorships = semi_join(authorships_with_books(db), db["authors"], "author_id")
    return authorships.select("author_id", "book_id").distinct()


def copies_with_book(db: Database) -> DataFrame:
    """Inner join copies to their books."""
    return skew_join(db["book_instances"], db["books"], "book_id")


def copies_with_library(db: Database) -> DataFrame:
    """Return copies with a matching library."""
    return semi_join(db["book_instances"], db["libraries"], "library_id")


def copies_with_book_and_library(db: Database) -> DataFrame:
    """Return copies with both a matching book and a matching library."""
    return semi_join(copies_with_library(db), db["books"], "book_id")


def copies_per_book(db: Database) -> DataFrame:
    return db["book_instances"].groupBy("book_id").agg(F.count("*").alias("copy_count"))


def with_book(df: DataFrame, db: Database) -> DataFrame:
    """Add book columns to loans or requests, dropping rows without a matching copy and book."""
    books = copies_with_book(db).select("instance_id", *db["books"].columns)
    return skew_join(df, books, "instance_id")


def with_library(df: DataFrame, db: Database, how: str = "inner") -> DataFrame:
    """Add the ``library_id`` of each row's copy. A left join keeps unmatched rows, with null."""
    libraries = copies_with_library(db).select("instance_id", "library_id")
    return skew_join(df, libraries, "instance_id", how)


def with_reading_material(df: DataFrame, db: Database) -> DataFrame:
    """Add a non-null ``reading_material`` flag: whether the row's copy belongs to that genre."""
    copies = copies_with_book(db).filter(
        F.col("book_type_id") == READING_MATERIAL_TYPE_ID
    )
    return with_match_flag(df, copies, "instance_id", "reading_material")


def copy_details(db: Database) -> DataFrame:
    """Return each copy's ``book_id``, ``title``, ``genre`` and ``library_id``; null if unknown."""
    genres = db["book_types"].select("book_type_id", F.col("type_name").alias("genre"))
    books = skew_join(db["books"], genres, "book_type_id", "left")
    copies = skew_join(
        db["book_instances"],
        books.withColumn("has_book", F.lit(True)),
        "book_id",
        "left",
    )
    return with_match_flag(copies, db["libraries"], "library_id", "has_library").select(
        "instance_id",
        F.when(F.col("has_book"), F.col("book_id")).alias("book_id"),
        "title",
        "genre",
        F.when(F.col("has_library"), F.col("library_id")).alias("library_id"),
    )


def loans_per_book(db: Database, loans: DataFrame | None = None) -> DataFrame:
    """Return ``loan_count`` per borrowed ``book_id``, pre-aggregating by copy before the join."""
    loans = db["book_loans"] if loans is None else loans
    loans_per_copy = (
        loans.groupBy("instance_id").count().join(db["book_instances"], "instance_id")
    )
    return loans_per_copy.groupBy("book_id").agg(F.sum("count").alias("loan_count"))


def book_readers(db: Database, loans: DataFrame | None = None) -> DataFrame:
    """Return distinct pairs of ``book_id`` and non-null ``user_id`` for loans of existing books."""
    loans = db["book_loans"] if loans is None else loans
    loans_with_user = loans.filter(F.col("user_id").isNotNull())
    return with_book(loans_with_user, db).select("book_id", "user_id").distinct()


def distinct_requests(db: Database, *columns: str) -> DataFrame:
    """Return ``request_id`` and the given columns, deduplicating redelivered requests."""
    return db["loan_requests"].select("request_id", *columns).distinct()


def filter_db_to_batch(db: Database, batch_df: DataFrame) -> Database:
    """Filter the copies and members to those referenced by a batch of loans or requests.

    A left join cannot broadcast its small left side, so looking up a small batch would shuffle
    both tables in full. A semi join can broadcast the batch keys and filter during the scan.
    """
    filtered_tables = {
        name: db[name].join(batch_df.select(join_key).distinct(), join_key, "left_semi")
        for name, join_key in (("book_instances", "instance_id"), ("users", "user_id"))
        if join_key in batch_df.columns
    }
    return db.with_tables(**filtered_tables)
