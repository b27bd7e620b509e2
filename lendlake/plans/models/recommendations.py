"""Recommend books based on the loan history of similar members."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.communities import find_communities
from lendlake.operators.joins import semi_join, anti_join, skew_join
from lendlake.operators.ranking import expand_range, number_rows, top_per_group
from lendlake.plans.relations import book_readers
from lendlake.sources.database import Source, open_database
from lendlake.sources.output import OutputTable
from lendlake.sources.scratch import Scratch, make_scratch_path

# Maximum number of books per array. Spark applies this ranking limit before the shuffle.
_LIST_LENGTH = 999


def recommend_books(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    trained_before: date = date(2023, 7, 1),
    k: int = 10,
    prior_members: float = 25.0,
) -> DataFrame:
    """Write each member's ``k`` best unread books to ``<output>/recommendations`` and return them.

    Members are grouped into reading communities by their loans before ``trained_before``. A
    book's ``score`` is the share of the member's community who read it, blended with its share of
    all members as if by ``prior_members`` more, so that a small community leans on the chain.

    A member who has read n books finds their best ``k`` among the first n + ``k`` of their
    community's ranking. The lists are therefore exact, though no member is scored against the
    whole catalogue.
    """
    db = open_database(spark, source)
    table = OutputTable(
        spark, f"{output or make_scratch_path(spark, 'recommended')}/recommendations"
    )
    loans = db["book_loans"].filter(F.col("loan_date") < trained_before)
    with Scratch(spark) as scratch:
        interactions = scratch.save(
            semi_join(book_readers(db, loans), db["users"], "user_id")
        )
        members = find_communities(interactions, scratch).members
        communities = scratch.save(
            members.groupBy("community").agg(
                F.count("*").alias("members"), F.max("links").alias("links")
            )
        )
        members = skew_join(
            members.drop("inside"), communities.drop("links"), "community"
        )
        heavy_readers = scratch.save(members.filter(F.col("links") + k > _LIST_LENGTH))
        by_member = anti_join(interactions, heavy_readers, "user_id").groupBy("user_id")
        histories = by_member.agg(F.collect_list("book_id").alias("read"))
        histories = scratch.save(histories.join(members, "user_id"))
        heavy_interactions = skew_join(interactions, heavy_readers, "user_id")

        community_reads = histories.select(
            "community", "members", F.explode("read").alias("book_id")
        )
        community_reads = community_reads.unionByName(
            heavy_interactions.select(*community_reads.columns)
        )
        prior_readers = (
            F.count("*")
            * prior_members
            / max(histories.count() + heavy_readers.count(), 1)
        )
        priors = scratch.save(
            interactions.groupBy("book_id").agg(prior_readers.alias("score"))
        )
        scores = scratch.save(
            _compute_community_scores(
                community_reads, communities, priors, k, prior_members
            )
        )
        top_books = _recommend_from_arrays(histories, scores, k)
        if not heavy_readers.isEmpty():
            top_books = top_books.unionByName(
                _recommend_from_rows(heavy_readers, heavy_interactions, scores, k)
            )
        table.replace(top_books)
    return table.read()


def _compute_community_scores(
    community_reads: DataFrame,
    communities: DataFrame,
    priors: DataFrame,
    k: int,
    prior_members: float,
) -> DataFrame:
    """Compute the smoothed ``score`` of each community's candidate books.

    Candidates are the books read within the community plus the globally most popular books. No
    other book can rank in a member's top ``k``.
    """
    popular_books = _get_top_candidate_books(communities, priors, [], k).select(
        *community_reads.columns
    )
    reader_counts = (
        community_reads.withColumn("readers", F.lit(1))
        .unionByName(popular_books.withColumn("readers", F.lit(0)))
        .groupBy(*community_reads.columns)
        .agg(F.sum("readers").alias("readers"))
    )
    score = (F.col("readers") + F.col("score")) / (F.col("members") + prior_members)
    counts_with_priors = skew_join(reader_counts, priors, "book_id", "left")
    return counts_with_priors.select("community", "book_id", score.alias("score"))


def _recommend_from_arrays(
    histories: DataFrame, scores: DataFrame, k: int
) -> DataFrame:
    """Select each member's top ``k`` unread books, using arrays to avoid shuffling candidates."""
    top_books = top_per_group(
        scores, ["community"], [F.desc("score"), "book_id"], _LIST_LENGTH
    )
    sorted_books = F.sort_array(F.collect_list(F.struct("place", "book_id", "score")))
    rankings = top_books.groupBy("community").agg(
        sorted_books["book_id"].alias("books"), sorted_books["score"].alias("scores")
    )
    unread = F.array_except(F.slice("books", 1, F.size("read") + k), "read")
    recommendations = skew_join(histories, rankings.hint("merge"), "community").select(
        "user_id",
        "books",
        "scores",
        F.posexplode(F.slice(unread, 1, k)).alias("ahead", "book_id"),
    )
    score = F.element_at(
        "scores", F.array_position("books", F.col("book_id")).cast("int")
    )
    rank = F.col("ahead") + 1
    return recommendations.select(
        "user_id", rank.alias("place"), "book_id", score.alias("score")
    )


def _recommend_from_rows(
    members: DataFrame, interactions: DataFrame, scores: DataFrame, k: int
) -> DataFrame:
    """Recommend books to members who exceed the array size limit, using one row per candidate."""
    candidates = _get_top_candidate_books(
        members, semi_join(scores, members, "community"), ["community"], k
    )
    unread = candidates.join(interactions, ["user_id", "book_id"], "left_anti")
    top_books = top_per_group(unread, ["user_id"], ["position"], k)
    return top_books.select("user_id", "place", "book_id", "score")


def _get_top_candidate_books(
    targets: DataFrame, scores: DataFrame, group_cols: list[str], k: int
) -> DataFrame:
    """Return the top ``links`` + ``k`` books by ``score`` in each target row's group."""
    sortable_scores = scores.withColumn("order", -F.col("score"))
    ranking = number_rows(sortable_scores, ["order", "book_id"], group_cols, "position")
    positions = expand_range(targets, F.lit(1), F.col("links") + k, "position")
    # Hint a merge join: Spark estimates size from the few rows before expansion and would broadcast.
    return skew_join(positions.hint("merge"), ranking, [*group_cols, "position"])
