"""Find frequent and similar books without a full ranking or an all-pairs comparison."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.operators.similarity import find_similar_sets
from lendlake.plans.relations import book_readers, with_book
from lendlake.sources.database import Source, open_database

# A frequent-items sketch tracking n books overcounts by less than (this factor / n) of its loans.
_SKETCH_ERROR_FACTOR = 3.5


def approx_frequent_books(
    spark: SparkSession, source: Source, *, min_share: float = 0.0005, shards: int = 16
) -> DataFrame:
    """Return books with at least ``min_share`` of a year's loans, with estimated counts.

    Uses frequent-items sketches whose size depends only on ``min_share``. Estimates never
    undercount, and overcount by less than ``min_share / 2`` of the year's loans. There are
    therefore no false negatives, and no book with a share below ``min_share / 2`` is returned.

    Each year's books are hashed into ``shards`` buckets with one sketch each, so no single task
    merges a whole year. Increase ``shards`` on a large cluster; the bounds hold for any value.
    """
    db = open_database(spark, source)
    sketch_size = F.lit(math.ceil(_SKETCH_ERROR_FACTOR / (min_share / 2)))
    sketches = (
        with_book(db["book_loans"], db)
        .groupBy(
            F.year("loan_date").alias("loan_year"),
            F.pmod(F.xxhash64("book_id"), F.lit(shards)),
        )
        .agg(
            F.count("*").alias("loans"),
            F.call_function(
                "approx_top_k", F.col("book_id"), sketch_size, sketch_size
            ).alias("books"),
        )
        .withColumn("year_loans", F.sum("loans").over(Window.partitionBy("loan_year")))
    )
    return (
        sketches.select("*", F.inline("books").alias("book_id", "loan_estimate"))
        .filter(F.col("loan_estimate") / F.col("year_loans") >= min_share)
        .select("loan_year", "book_id", "year_loans", "loan_estimate")
    )


def approx_similar_books(
    spark: SparkSession,
    source: Source,
    *,
    min_similarity: float = 0.5,
    min_readers: int = 5
) -> DataFrame:
    """Return pairs of books with similar reader sets, such as the volumes of a series.

    ``similarity`` is the Jaccard similarity of the two reader sets. Only a small fraction of all
    pairs is compared, with no false negatives.
    """
    memberships = book_readers(open_database(spark, source)).toDF("item", "group")
    pairs = find_similar_sets(memberships, min_similarity, min_readers)
    return pairs.toDF("book_id", "other_book_id", "similarity")
