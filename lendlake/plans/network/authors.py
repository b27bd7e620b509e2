"""Co-authorship graph analysis and duplicate author detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import normalize_name
from lendlake.operators.cooccurrence import partner_counts
from lendlake.operators.graph import (
    connected_components,
    build_star_edges,
    hop_distances,
    page_rank,
)
from lendlake.operators.joins import semi_join
from lendlake.operators.similarity import one_edit_patterns
from lendlake.plans.relations import author_book_pairs
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.scratch import Scratch, materialize


def coauthor_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each author's connected component in the co-authorship graph."""
    db = open_database(spark, source)
    components = connected_components(build_star_edges(_get_authorship_links(db)))
    return _join_to_all_authors(db, components).select(
        "author_id",
        F.coalesce("component", "author_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def author_influence(
    spark: SparkSession,
    source: Source,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-7
) -> DataFrame:
    """Compute each author's co-authorship PageRank, weighted by shared books. Scores sum to 1.

    Authors without co-authors are dangling nodes, whose score is redistributed uniformly. This
    scales all scores by the same factor, so the final normalization accounts for it.
    """
    db = open_database(spark, source)
    links = materialize(_get_authorship_links(db))
    ranks = page_rank(links, damping, tolerance)
    total_rank = (
        _join_to_all_authors(db, ranks)
        .select(F.sum(F.coalesce("rank", F.lit(1.0))))
        .scalar()
    )
    return _join_to_all_authors(db, ranks.join(partner_counts(links), "item")).select(
        "author_id",
        F.zeroifnull("partners").alias("coauthor_count"),
        (F.coalesce("rank", F.lit(1.0)) / total_rank).alias("score"),
    )


def collaboration_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each author's hop distance from the most published author, or null if unreachable."""
    db = open_database(spark, source)
    with Scratch(spark) as scratch:
        links = scratch.save(_get_authorship_links(db))
        most_published = (
            links.groupBy("item").count().orderBy(F.desc("count"), "item").limit(1)
        )
        return _join_to_all_authors(db, hop_distances(links, most_published))


def duplicate_author_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster author records that are likely duplicates.

    Two records match if they have the same birth date and first name, and surnames at most one
    edit apart, ignoring case, spaces and Unicode form. Matches are clustered transitively.
    """
    authors = open_database(spark, source)["authors"]
    with Scratch(spark) as scratch:
        normalized_authors = scratch.save(
            authors.select(
                F.col("author_id").alias("item"),
                "date_of_birth",
                *(
                    normalize_name(F.col(name)).alias(name)
                    for name in ("author_name", "surname")
                ),
            )
        ).filter((F.col("author_name") != "") & (F.col("surname") != ""))

        # Block on birth date and first name: most records have a unique key and need no patterns.
        blocking_cols = ["date_of_birth", "author_name"]
        duplicate_keys = (
            normalized_authors.groupBy(*blocking_cols)
            .count()
            .filter(F.col("count") > 1)
        )
        patterns = semi_join(
            normalized_authors, duplicate_keys, blocking_cols
        ).withColumn("pattern", F.explode(one_edit_patterns(F.col("surname"))))
        links = patterns.select(
            "item", F.struct(*blocking_cols, "pattern").alias("group")
        )
        clusters = connected_components(build_star_edges(links))
    return clusters.toDF("author_id", "cluster_id", "cluster_size")


def _get_authorship_links(db: Database) -> DataFrame:
    return author_book_pairs(db).toDF("item", "group")


def _join_to_all_authors(db: Database, item_metrics: DataFrame) -> DataFrame:
    author_metrics = item_metrics.withColumnRenamed("item", "author_id")
    return db["authors"].select("author_id").join(author_metrics, "author_id", "left")
