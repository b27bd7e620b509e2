"""Link dense clusters of near-duplicate vectors without pairwise comparison.

A dense cluster fills at least one leaf in every tree. These leaves vote for a *primary leaf* (the
``home`` column), whose centroid is the mean direction of its items. By the triangle inequality, all
vectors within half the threshold angle of a centroid match each other. They form a *clique*, whose
edge counts follow from its size.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import Batches, map_batches, find_run_starts
from lendlake.llm.vectors import l2_normalize_lists
from lendlake.operators.joins import skew_join
from lendlake.sources.scratch import Scratch

# Prevents rounding error from adding or dropping an edge when a cosine is close to the threshold.
_EPSILON = 1e-9


class ResolvedLeaves(NamedTuple):
    """The cliques found in oversized leaves, and the items that still need comparison.

    Primary leaf buckets have lower ids than regular leaf buckets. If two items are not compared in
    their lowest shared bucket because neither is an outlier (``stray``), they are in one clique.
    """

    # Each ``item`` with its ``clique`` (the lowest member id) and its degree in it (``links``).
    cliques: DataFrame
    # One ``bucket`` per primary leaf: its clique plus, as outliers, items close enough to match it.
    homes: DataFrame
    # Each leaf's rows, excluding its primary leaf's clique. Outliers are too distant to match it.
    leaves: DataFrame


def resolve_oversized_leaves(
    leaf_members: DataFrame, items: DataFrame, angle: float, scratch: Scratch
) -> ResolvedLeaves:
    """Split oversized leaves into cliques and the items that still need comparison.

    ``leaf_members`` has one row per ``item`` and leaf ``bucket``, with the leaf's ``count``.
    ``items`` has each item's ``vector`` and ``copies``. The results read from ``scratch``.
    """
    assigned = skew_join(
        leaf_members, scratch.save(_assign_primary_leaves(leaf_members)), "bucket"
    )
    leaf_counts = assigned.groupBy("item", "home").count()
    primary_by_item = (
        leaf_counts.groupBy("item").agg(_most_frequent("home")).toDF("item", "own")
    )
    item_vectors = (
        leaf_counts.join(primary_by_item, "item")
        .join(items, "item")
        .sortWithinPartitions("home")
    )
    cosines = scratch.save(_with_centroid_cosines(scratch.save(item_vectors), scratch))

    cosine = F.col("cosine")
    in_clique = (F.col("home") == F.col("own")) & (
        cosine > math.cos(angle / 2) + _EPSILON
    )
    near_clique = cosine > math.cos(angle * 3 / 2) - _EPSILON
    primary_bucket = F.col("home").bitwiseOR(-(1 << 63))
    leaf_bucket = F.shiftrightunsigned("bucket", 1)
    primary_leaves = (
        cosines.filter(near_clique)
        .select("item", primary_bucket, ~in_clique)
        .toDF("item", "bucket", "stray")
    )
    unresolved = cosines.filter(~in_clique).select(
        "item", "home", (~near_clique).alias("stray")
    )
    leaves = assigned.join(unresolved, ["item", "home"]).withColumn(
        "bucket", leaf_bucket
    )
    cliques = scratch.save(_build_cliques(cosines.filter(in_clique)))
    return ResolvedLeaves(
        cliques, primary_leaves, scratch.save(leaves.drop("home", "count"))
    )


def _most_frequent(col_name: str) -> Column:
    return F.max(F.struct("count", col_name))[col_name].alias(col_name)


def _assign_primary_leaves(leaf_members: DataFrame) -> DataFrame:
    """Pick the primary leaf of each ``bucket``, with each item voting for its own largest leaf."""
    largest_leaves = (
        leaf_members.groupBy("item").agg(_most_frequent("bucket")).toDF("item", "home")
    )
    votes = leaf_members.join(largest_leaves, "item").groupBy("bucket", "home").count()
    return votes.groupBy("bucket").agg(_most_frequent("home"))


def _with_centroid_cosines(item_vectors: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace ``vector`` with its ``cosine`` to the primary leaf's centroid (0 if that is zero).

    The centroid weights each item by its ``count`` of leaves assigned to that primary leaf, so
    items that rarely appear there have little influence.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        for rows in _split_by_primary_leaf(batches):
            total = rows["count"].to_numpy() @ l2_normalize_lists(rows["vector"])
            leaf_ids = pa.repeat(rows["home"][0], len(total))
            yield pa.record_batch(
                {"home": leaf_ids, "place": np.arange(len(total)), "total": total}
            )

    def compute_cosines(batches: Batches) -> Batches:
        for rows in _split_by_primary_leaf(batches):
            centroid = rows["centre"][0].values.to_numpy()
            cosines = (
                l2_normalize_lists(rows["vector"])
                @ centroid
                / (np.linalg.norm(centroid) or 1)
            )
            yield rows.select(["item", "copies", "home", "own"]).append_column(
                "cosine", cosines
            )

    centroids = (
        map_batches(
            item_vectors, compute_partial_sums, "home long, place long, total double"
        )
        .groupBy("home", "place")
        .agg(F.sum("total").alias("total"))
        .groupBy("home")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias(
                "centre"
            )
        )
    )
    schema = "item long, copies long, home long, own long, cosine double"
    return map_batches(
        skew_join(item_vectors, scratch.save(centroids), "home"),
        compute_cosines,
        schema,
    )


def _build_cliques(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("home").agg(
        F.min("item").alias("clique"), F.sum("copies").alias("all")
    )
    degree = (F.col("all") - F.col("copies")).alias("links")
    return skew_join(members, sizes, "home").select("item", "clique", degree)


def _split_by_primary_leaf(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = [*find_run_starts(batch["home"].to_numpy()).tolist(), len(batch)]
        yield from (batch[start:stop] for start, stop in pairwise(bounds))
