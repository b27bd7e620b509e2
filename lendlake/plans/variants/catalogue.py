"""Variants of the standard reports on authors and books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.names import (
    UNKNOWN_GENDER_ID,
    format_author_name,
    gender_label,
    initial,
    is_main_author,
)
from lendlake.operators.aggregates import concat_sorted
from lendlake.operators.joins import with_match_flag, semi_join, skew_join
from lendlake.operators.ranking import top_per_group
from lendlake.plans.relations import (
    author_book_pairs,
    author_names,
    books_of_genre,
    copies_per_book,
    country_books,
)
from lendlake.sources.database import Source, open_database


def main_author_bylines(
    spark: SparkSession, source: Source, *, genre: str = "Science Book"
) -> DataFrame:
    """Return a genre's books with their distinct main authors as ``Surname, I.``; null if none."""
    db = open_database(spark, source)
    books = books_of_genre(db, genre).select("book_id", "title", "publication_date")
    main_authorships = db["authorship"].filter(is_main_author(F.col("authorship_type")))
    pairs = (
        semi_join(main_authorships, books, "book_id")
        .select("book_id", "author_id")
        .distinct()
    )
    display_name = format_author_name(F.col("surname"), initial(F.col("author_name")))
    book_authors = skew_join(pairs, db["authors"], "author_id")
    bylines = concat_sorted(
        book_authors, ["book_id"], display_name, "; ", "main_authors"
    )
    return books.join(bylines, "book_id", "left")


def country_second_book(
    spark: SparkSession, source: Source, *, n: int = 2
) -> DataFrame:
    """Return the ``n``-th distinct book published per author country; break ties by lowest id."""
    db = open_database(spark, source)
    books = country_books(db).join(db["books"], "book_id")
    return (
        top_per_group(books, ["country_name"], ["publication_date", "book_id"], n)
        .filter(F.col("place") == n)
        .select("country_name", "book_id", "title", "publication_date")
    )


def prolific_author_groups(
    spark: SparkSession,
    source: Source,
    *,
    more_than_books: int = 5,
    min_authors: int = 10
) -> DataFrame:
    """Count prolific authors by birth decade and gender, dropping groups below ``min_authors``."""
    db = open_database(spark, source)
    book_counts = author_book_pairs(db).groupBy("author_id").count()
    prolific_authors = db["authors"].join(
        book_counts.filter(F.col("count") > more_than_books), "author_id"
    )
    birth_year = F.year("date_of_birth")
    gender_id = F.when(F.col("has_gender"), F.col("gender_id")).otherwise(
        UNKNOWN_GENDER_ID
    )
    return (
        with_match_flag(prolific_authors, db["genders"], "gender_id", "has_gender")
        .groupBy(
            (birth_year - F.pmod(birth_year, F.lit(10))).alias("birth_decade"),
            gender_label(gender_id).alias("gender"),
        )
        .agg(F.count("*").alias("author_count"))
        .filter(F.col("author_count") >= min_authors)
        .orderBy("birth_decade", "gender")
    )


def author_wealth_by_book(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` authors by wealth: the sum of sqrt(copies / authors) over their books.

    Ranking rounds to six decimals so that floating-point summation order cannot break a tie.
    """
    db = open_database(spark, source)
    pairs = author_book_pairs(db)
    book_earnings = (
        pairs.groupBy("book_id")
        .count()
        .join(copies_per_book(db), "book_id", "left")
        .select(
            "book_id",
            F.sqrt(F.zeroifnull("copy_count") / F.col("count")).alias("worth"),
        )
    )
    top_authors = (
        skew_join(pairs, book_earnings, "book_id")
        .groupBy("author_id")
        .agg(F.sum("worth").alias("wealth"))
        .join(author_names(db), "author_id")
        .select(
            (-F.round("wealth", 6)).alias("order"),
            "author_id",
            "author_full_name",
            "wealth",
        )
        .orderBy("order", "author_id")
        .limit(k)
    )
    ranking = top_authors.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("authors")
    )
    ranked_authors = ranking.select(F.posexplode("authors").alias("index", "author"))
    return ranked_authors.select((F.col("index") + 1).alias("place"), "author.*").drop(
        "order"
    )
