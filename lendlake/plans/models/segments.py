"""Segment members by the genre distribution of their loans."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.joins import skew_join
from lendlake.plans.relations import with_book
from lendlake.plans.side_by_side import run_concurrently
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.scratch import materialize


def segment_members(
    spark: SparkSession, source: Source, *, segments: int = 6, restarts: int = 4
) -> DataFrame:
    """Assign each member a ``segment`` and compute the ``distance`` to its centroid.

    Only loans with a known genre count, and members without any are excluded. A member's profile
    is the fraction of their loans in each genre. K-means runs on the distinct profiles, weighted
    by member count, as there are far fewer profiles than members. The best of ``restarts`` runs
    is kept, since a single run can converge to a poor local optimum.
    """
    db = open_database(spark, source)
    genre_ids = sorted(
        row[0] for row in db["book_types"].select("book_type_id").collect()
    )
    members = materialize(_build_member_profiles(db, genre_ids))
    profiles = materialize(
        members.groupBy("profile").agg(F.count("*").alias("members"))
    )
    assignments = _with_centroid_distance(
        materialize(_assign_segments(profiles, segments, restarts)), len(genre_ids)
    )
    member_segments = skew_join(members, assignments, "profile")
    return member_segments.select("user_id", "loan_count", "segment", "distance")


def _with_centroid_distance(assignments: DataFrame, num_genres: int) -> DataFrame:
    """Add each profile's Euclidean ``distance`` to its segment's member-weighted centroid."""
    weight = F.col("members")
    shares = [F.col("profile")[index] for index in range(num_genres)]
    centroid = F.array(*(F.sum(share * weight) / F.sum(weight) for share in shares))
    centroids = assignments.groupBy("segment").agg(
        centroid.cast("array<double>").alias("mean")
    )
    squared_diffs = (
        F.pow(share - F.col("mean")[index], 2) for index, share in enumerate(shares)
    )
    distance = F.sqrt(sum(squared_diffs, F.lit(0)))
    return skew_join(assignments, centroids, "segment").withColumn("distance", distance)


def _build_member_profiles(db: Database, genre_ids: list[int]) -> DataFrame:
    genre = F.col("book_type_id")
    profile = F.array(
        *(F.count_if(genre == genre_id) / F.count("*") for genre_id in genre_ids)
    )
    return (
        with_book(db["book_loans"], db)
        .filter(genre.isin(genre_ids))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("loan_count"),
            profile.cast("array<double>").alias("profile"),
        )
        .join(db["users"].select("user_id"), "user_id")
    )


def _assign_segments(profiles: DataFrame, segments: int, restarts: int) -> DataFrame:
    """Add a ``segment`` column. If there are too few profiles to cluster, each gets its own."""
    sample = sorted(row.profile for row in profiles.take(segments + 1))
    if len(sample) <= segments:
        position = F.array_position(
            F.lit(sample).cast("array<array<double>>"), F.col("profile")
        )
        return profiles.withColumn("segment", (position - 1).cast("int"))

    features_df = profiles.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, weightCol="members", predictionCol="segment", seed=seed
        )
        return kmeans.setMaxIter(100).setTol(1e-6).fit(features_df)

    def get_selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    best_model = min(
        run_concurrently(profiles.sparkSession, fit_kmeans, range(restarts)),
        key=get_selection_key,
    )
    return best_model.transform(features_df).drop("features")
