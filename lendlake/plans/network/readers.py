"""Analysis of the bipartite graph of members and the books they borrowed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.communities import find_communities
from lendlake.operators.cooccurrence import top_partners
from lendlake.operators.joins import semi_join, skew_join, union_all
from lendlake.plans.relations import book_readers
from lendlake.sources.database import Source, open_database
from lendlake.sources.scratch import Scratch, materialize


def co_borrowed_books(
    spark: SparkSession, source: Source, *, k: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return each book's top ``k`` co-borrowed books by shared readers (at least ``min_shared``).

    ``confidence`` is the fraction of the book's readers who also read the other book. The result
    is exact, even if one account has borrowed half the catalogue.
    """
    links = materialize(
        book_readers(open_database(spark, source)).toDF("item", "group")
    )
    reader_counts = links.groupBy("item").count()
    top_pairs = top_partners(links, min_shared, k)
    return top_pairs.join(reader_counts, "item").select(
        F.col("item").alias("book_id"),
        "place",
        F.col("other").alias("other_book_id"),
        F.col("shared").alias("shared_readers"),
        (F.col("shared") / F.col("count")).alias("confidence"),
    )


def reading_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Assign every member and book with a loan to a reading community.

    Returns one row per ``kind`` ("member" or "book") and ``node_id``. ``affinity`` is the fraction
    of a member's books, or of a book's readers, that belong to the same community.
    """
    db = open_database(spark, source)
    with Scratch(spark) as scratch:
        interactions = scratch.save(semi_join(book_readers(db), db["users"], "user_id"))
        communities = find_communities(interactions, scratch)
        nodes = union_all(
            assignments.select(
                F.lit(kind).alias("kind"),
                F.col(id_col).alias("node_id"),
                F.col("community").alias("community_id"),
                (F.col("inside") / F.col("links")).alias("affinity"),
            )
            for kind, id_col, assignments in (
                ("member", "user_id", communities.members),
                ("book", "book_id", communities.books),
            )
        )
        community_sizes = nodes.groupBy("community_id").agg(
            F.count_if(F.col("kind") == "member").alias("community_members"),
            F.count_if(F.col("kind") == "book").alias("community_books"),
        )
        nodes_with_sizes = skew_join(nodes, community_sizes, "community_id")
        return materialize(
            nodes_with_sizes.select(
                *nodes.columns, "community_members", "community_books"
            )
        )
