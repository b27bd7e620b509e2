"""Standard reports on authors, books and copies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.names import format_author_name, gender_label
from lendlake.operators.aggregates import concat_sorted
from lendlake.operators.joins import semi_join, skew_join
from lendlake.operators.ranking import top_per_group
from lendlake.plans.relations import (
    author_countries,
    author_names,
    books_of_genre,
    copies_per_book,
    authorships_with_books,
)
from lendlake.sources.database import Source, open_database


def author_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return authors with a matching country and gender, plus their country's average salary."""
    db = open_database(spark, source)
    authors = semi_join(db["authors"], db["genders"], "gender_id")
    return skew_join(authors, db["countries"], "country_id").select(
        F.col("author_name").alias("first_name"),
        "surname",
        gender_label(F.col("gender_id")).alias("gender"),
        "country_name",
        F.col("average_salary").cast("double").alias("average_salary"),
    )


def book_bylines(
    spark: SparkSession, source: Source, *, genre: str = "Science Book"
) -> DataFrame:
    """Return the books in a genre that have authors, with the author names concatenated.

    Books with the same title and date are merged into one row. Authorships are not deduplicated.
    """
    db = open_database(spark, source)
    authorships = skew_join(db["authorship"], books_of_genre(db, genre), "book_id")
    book_authors = skew_join(authorships, db["authors"], "author_id")
    display_name = format_author_name(F.col("surname"), F.col("author_name"))
    return concat_sorted(
        book_authors, ["title", "publication_date"], display_name, "; ", "authors"
    )


def top_libraries(spark: SparkSession, source: Source, *, k: int = 3) -> DataFrame:
    """Return the top ``k`` library names by copy count."""
    db = open_database(spark, source)
    copy_counts = db["book_instances"].groupBy("library_id").count()
    return (
        db["libraries"]
        .join(copy_counts, "library_id", "left")
        .groupBy("library_name")
        .agg(F.zeroifnull(F.sum("count")).alias("copy_count"))
        .orderBy(F.desc("copy_count"), "library_name")
        .limit(k)
    )


def authors_published_between(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2019, 1, 1),
    end: date = date(2022, 12, 31),
) -> DataFrame:
    """Return the distinct names of authors with a book published from ``start`` through ``end``."""
    db = open_database(spark, source)
    authorships = authorships_with_books(db).filter(
        F.col("publication_date").between(start, end)
    )
    author_ids = authorships.select("author_id").distinct()
    return (
        author_names(db)
        .join(author_ids, "author_id")
        .select("author_full_name")
        .distinct()
    )


def genre_books_by_country(
    spark: SparkSession, source: Source, *, genre: str = "Art Book"
) -> DataFrame:
    """Count the distinct books in a genre by author country.

    Countries are sorted by their number of authors in the genre, descending. The job fails if
    the name matches multiple genres, since the lookup would be ambiguous.
    """
    db = open_database(spark, source)
    genre_id = (
        db["book_types"]
        .filter(F.col("type_name") == genre)
        .select("book_type_id")
        .scalar()
    )
    authorships = authorships_with_books(db).filter(F.col("book_type_id") == genre_id)
    return (
        skew_join(authorships, author_countries(db), "author_id")
        .groupBy("country_name")
        .agg(
            F.count_distinct("book_id").alias("book_count"),
            F.count_distinct("author_id").alias("author_count"),
        )
        .orderBy(F.desc("author_count"), "country_name")
        .drop("author_count")
    )


def first_books(spark: SparkSession, source: Source) -> DataFrame:
    """Return each author's earliest book, including ties.

    Joining on each author's earliest date keeps any number of tied rows distributed across tasks,
    whereas a ranking window would move them into a single partition.
    """
    db = open_database(spark, source)
    authorships = authorships_with_books(db)
    earliest_dates = (
        authorships.groupBy("author_id")
        .agg(F.min("publication_date").alias("publication_date"))
        .join(author_names(db), "author_id")
    )
    return (
        skew_join(authorships, earliest_dates, ["author_id", "publication_date"])
        .orderBy("author_id", "title", "authorship_id")
        .select("author_id", "author_full_name", "title")
    )


def nth_book(spark: SparkSession, source: Source, *, n: int = 2) -> DataFrame:
    """Return each author's ``n``-th book by publication date, with the author's country.

    Ties are broken by lowest book id. Duplicate authorships are ranked separately.
    """
    db = open_database(spark, source)
    earliest_books = top_per_group(
        authorships_with_books(db), ["author_id"], ["publication_date", "book_id"], n
    )
    return (
        earliest_books.filter(F.col("place") == n)
        .join(author_countries(db), "author_id")
        .select("author_id", "country_name", "title")
        .orderBy("author_id")
    )


def richest_authors(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` credited authors by wealth: the square root of their total copy count.

    Wealth is a string such as ``€12.50`` and is sorted lexicographically, so ``€9.00`` ranks
    above ``€10.00``.
    """
    db = open_database(spark, source)
    copy_counts = copies_per_book(db).join(db["books"], "book_id", "left_semi")
    authorships = db["authorship"].select("author_id", "book_id").distinct()
    amount = F.sqrt(F.zeroifnull(F.sum("copy_count"))).cast("decimal(20,2)")
    return (
        skew_join(authorships, copy_counts, "book_id", "left")
        .groupBy("author_id")
        .agg(F.concat(F.lit("€"), amount.cast("string")).alias("wealth"))
        .join(author_names(db), "author_id")
        .orderBy(F.desc("wealth"), "author_id")
        .limit(k)
        .select("author_full_name", "wealth")
    )
