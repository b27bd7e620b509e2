"""Near-duplicate detection for embeddings using a random projection forest.

Each node splits on a random hyperplane through the origin, and vectors near the hyperplane spill
into both children. The hyperplane is derived from the node ID, so no tree is stored or broadcast.
The probability of separating two vectors depends only on their angle, which determines the number
of trees needed.

Each vector is assigned to dozens of leaves, but only its sketch is shuffled to them. The full
vector is shuffled only if one of those leaves contains a similar sketch, and a dense cluster of
near-duplicates is counted as a clique.
"""

import math
from dataclasses import dataclass
from functools import lru_cache, partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import Batches, map_batches, iter_slices
from lendlake.llm.components import propagate_component_min, to_star_edges
from lendlake.llm.frames import Workspace, keep
from lendlake.llm.text_arrays import mix64
from lendlake.llm.tiles import Tile, deal_tiles, iter_tiles, to_single_tiles
from lendlake.llm.vector_crowds import resolve_oversized_leaves
from lendlake.llm.vectors import (
    SKETCH_COLUMNS,
    SKETCH_SCHEMA,
    max_sketch_distance,
    sketches,
    l2_normalize,
    l2_normalize_lists,
)
from lendlake.operators.joins import (
    semi_join,
    anti_join,
    skew_join,
    repartition_for_fanout,
    union_all,
)

# Number of levels added to oversized nodes in each extra round. Nodes that are still oversized
# afterwards are dense clusters that hyperplanes cannot split effectively.
_EXTRA_SPLIT_LEVELS = (4, 4)
_NUM_PROJECTIONS = 2048
_COMPONENTS_PER_BATCH = 1 << 15
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class ForestConfig:
    """Search parameters for the random projection forest.

    Nodes larger than ``leaf_size`` are split. ``spill`` is the half-width of the overlap, as a
    fraction of the distance between two vectors at the similarity threshold. ``recall`` is the
    minimum probability of finding such a pair, regardless of table size; more similar pairs are
    missed far less often.
    """

    threshold: float = 0.95
    leaf_size: int = 512
    spill: float = 0.25
    recall: float = 0.999
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")

    @property
    def angle(self) -> float:
        return math.acos(self.threshold)

    @property
    def margin(self) -> float:
        return self.spill * math.sqrt(2 - 2 * self.threshold)

    def levels(self, num_vectors: int) -> int:
        """Return the depth at which uniformly distributed vectors fill half of each leaf."""
        child_fraction = NormalDist().cdf(self.margin)
        return max(
            1,
            math.ceil(
                math.log(self.leaf_size / 2 / max(num_vectors, 1), child_fraction)
            ),
        )

    def trees(self, depth: int) -> int:
        """Return the number of trees of this depth needed to reach ``recall`` at the threshold."""
        normal, overlap = NormalDist(), 2 * self.spill
        diff_scale = 2 * math.sqrt((1 - self.threshold) / (1 + self.threshold))
        split_prob = (
            2
            * normal.pdf(0)
            * diff_scale
            * (normal.pdf(overlap) - overlap * normal.cdf(-overlap))
        )
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-((1 - split_prob) ** depth))
        )


def cluster_embeddings(
    embeddings: DataFrame,
    config: ForestConfig = ForestConfig(),
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return each row's key, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if the forest selects them as candidates and their cosine similarity, in
    double precision, meets the threshold. ``n_links`` is the number of directly linked rows,
    ``component_id`` is the minimum key in the connected component, and ``kept`` flags the rows
    with that key.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked;
    neither are vectors of different dimensions. Identical vectors, including duplicate rows, are
    searched once and always linked. Rows with a null key are counted but never kept. Other columns
    are ignored.
    """
    vectors = embeddings.select(
        F.col(key).alias("name"), F.col(vector_col).alias("vector")
    )
    is_valid = _is_finite_nonzero(F.col("vector"))
    with Workspace(embeddings.sparkSession) as scratch:
        unique_vectors = vectors.filter(is_valid).groupBy("vector")
        unique_vectors = unique_vectors.agg(
            F.count("*").alias("copies"), F.min("name").alias("lowest")
        )
        items = scratch.save(
            unique_vectors.withColumn("item", F.monotonically_increasing_id())
        )
        matches = _find_edges(items.drop("lowest"), config, scratch)
        edges = matches.select("item", "root").toDF("a", "b")
        link_counts = matches.groupBy("item").agg(F.sum("links").alias("links"))
        components = propagate_component_min(items, edges, scratch).join(
            link_counts, "item", "left"
        )
        clustered = skew_join(vectors.filter(is_valid), components, "vector")
        clustered = clustered.unionByName(
            vectors.filter(~is_valid), allowMissingColumns=True
        )
        component_id = F.coalesce("lowest", "name")
        return keep(
            clustered.select(
                F.col("name").alias(key),
                F.zeroifnull(F.col("copies") - 1 + F.zeroifnull("links")).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                F.coalesce(F.col("name") == component_id, F.lit(False)).alias("kept"),
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _find_edges(
    items: DataFrame, config: ForestConfig, scratch: Workspace
) -> DataFrame:
    """Return edges from each linked ``item`` to a ``root``, with a partial count of its ``links``."""
    small_leaves, oversized_leaves = _assign_leaves(items, config, scratch)
    max_distance = max_sketch_distance(config.angle)
    if oversized_leaves.isEmpty():
        singletons = items.withColumn("clique", F.col("item"))
        return _verify_candidates(
            _filter_by_sketch(small_leaves, max_distance), singletons, config, scratch
        )

    cliques, home_buckets, leaves = resolve_oversized_leaves(
        oversized_leaves, items, config.angle, scratch
    )
    small, large = _split_by_bucket_size(
        leaves, _find_oversized_buckets(leaves, config, scratch)
    )
    sketch_matches = _filter_by_sketch(
        small_leaves.unionByName(small.drop("stray")), max_distance
    )
    candidates = scratch.save(
        union_all([sketch_matches, home_buckets, large.select(*home_buckets.columns)])
    )
    by_bucket = _with_clique(candidates, cliques).groupBy("bucket")
    mixed_buckets = by_bucket.agg(
        (F.min("clique") != F.max("clique")).alias("mixed")
    ).filter("mixed")
    unverified = semi_join(candidates, mixed_buckets, "bucket")
    clique_edges = cliques.withColumnRenamed("clique", "root")
    return _verify_candidates(
        unverified, _with_clique(items, cliques), config, scratch
    ).unionByName(clique_edges)


def _with_clique(rows: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add the ``clique`` column, defaulting to the item's own ID if it belongs to no clique."""
    joined = rows.join(cliques.select("item", "clique"), "item", "left")
    return joined.withColumn("clique", F.coalesce("clique", "item"))


def _find_oversized_buckets(
    members: DataFrame, config: ForestConfig, scratch: Workspace
) -> DataFrame:
    return scratch.save(
        members.groupBy("bucket").count().filter(F.col("count") > config.leaf_size)
    )


def _split_by_bucket_size(
    members: DataFrame, oversized_buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return anti_join(members, oversized_buckets, "bucket"), skew_join(
        members, oversized_buckets, "bucket"
    )


def _assign_leaves(
    items: DataFrame, config: ForestConfig, scratch: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the ``item`` to leaf ``bucket`` assignments, split into small and oversized leaves."""
    levels = config.levels(items.count())
    tree_ids = F.sequence(
        F.lit(1), F.lit(config.trees(levels + sum(_EXTRA_SPLIT_LEVELS)))
    )
    root_ids = F.transform(
        tree_ids,
        lambda tree_id: F.xxhash64(tree_id, F.size("vector"), F.lit(config.seed)),
    )
    item_roots = repartition_for_fanout(items.withColumn("nodes", root_ids), "item")
    assignments = scratch.save(_descend_trees(item_roots, levels, config))
    small_leaves = []
    for levels in (*_EXTRA_SPLIT_LEVELS, 0):
        oversized_buckets = _find_oversized_buckets(assignments, config, scratch)
        small, oversized_leaves = _split_by_bucket_size(assignments, oversized_buckets)
        small_leaves.append(small)
        if not levels or oversized_buckets.isEmpty():
            break
        item_nodes = oversized_leaves.groupBy("item").agg(
            F.collect_list("bucket").alias("nodes")
        )
        assignments = scratch.save(
            _descend_trees(item_nodes.join(items, "item"), levels, config)
        )
    return union_all(small_leaves), oversized_leaves


def _descend_trees(items: DataFrame, levels: int, config: ForestConfig) -> DataFrame:
    """Route each item ``levels`` down from its ``nodes`` and emit its sketch per ``bucket`` reached."""

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = l2_normalize_lists(batch["vector"])
        directions = _random_projections(vectors.shape[1], config.seed)
        rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["nodes"]))
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        for _ in range(levels):
            projections = np.einsum(
                "ij,ij->i", vectors[rows], directions[nodes % _NUM_PROJECTIONS]
            )
            left_mask = projections <= config.margin
            right_mask = projections > -config.margin
            rows = np.concatenate([rows[left_mask], rows[right_mask]])
            nodes = mix64(np.concatenate([nodes[left_mask] + 1, nodes[right_mask] + 2]))
        # Keep each item's rows adjacent so the repeated ID and sketch compress well on disk.
        order = np.argsort(rows)
        sketch_batch = pa.record_batch(
            {"item": batch["item"], **sketches(vectors)}
        ).take(rows[order])
        return sketch_batch.append_column(
            "bucket", pa.array(nodes[order].view(np.int64))
        )

    def route_partition(batches: Batches) -> Batches:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                for chunk in iter_slices(
                    np.full(len(dim_batch), dim), _COMPONENTS_PER_BATCH
                ):
                    yield route_batch(dim_batch[chunk])

    schema = f"item long, {SKETCH_SCHEMA}, bucket long"
    return map_batches(items.select("item", "vector", "nodes"), route_partition, schema)


@lru_cache(maxsize=2)
def _random_projections(length: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((_NUM_PROJECTIONS, length))


def _filter_by_sketch(members: DataFrame, max_distance: int) -> DataFrame:
    """Reduce each leaf to candidate sets connected by sketches within ``max_distance`` bits.

    Each set's ``bucket`` is a hash of its items, so a set found by several trees is verified once.
    """

    def find_candidate_sets(batches: Batches) -> Batches:
        for tile in iter_tiles(batches):
            words = (tile.left[name].view(np.uint64) for name in SKETCH_COLUMNS)
            distances = sum(np.bitwise_count(word[:, None] ^ word) for word in words)
            left, right = np.nonzero(tile.once(distances <= max_distance))
            if len(left):
                items, roots = to_star_edges(
                    tile.left["item"][left], tile.left["item"][right]
                )
                root_indices = np.searchsorted(items, roots)
                hashes = np.zeros(len(items), np.uint64)
                np.add.at(hashes, root_indices, mix64(items.view(np.uint64) + 1))
                yield pa.record_batch(
                    {"item": items, "bucket": hashes[root_indices].view(np.int64)}
                )

    candidates = map_batches(
        to_single_tiles(members), find_candidate_sets, "item long, bucket long"
    )
    return candidates.distinct().withColumn("stray", F.lit(True))


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, config: ForestConfig, scratch: Workspace
) -> DataFrame:
    """Compare the vectors within each bucket, skipping pairs in the same ``clique``."""
    candidates = scratch.save(candidates)
    leaves = candidates.groupBy("item").agg(F.collect_list("bucket").alias("leaves"))
    tiles = deal_tiles(
        candidates, _BLOCK_SIZE, items.join(leaves, "item"), F.col("stray")
    )
    compare = partial(_compare_tiles, threshold=config.threshold)
    return scratch.save(map_batches(tiles, compare, "item long, root long, links long"))


def _compare_tiles(batches: Batches, threshold: float) -> Batches:
    """For each tile, yield every linked ``item`` with its component ``root`` and link count."""
    for tile in iter_tiles(batches):
        left, right = _find_new_pairs(tile, threshold)
        if len(left):
            src = tile.left["item"][left]
            dst = tile.right["item"][right]
            items, roots = to_star_edges(src, dst)
            link_counts = np.zeros(len(items), np.int64)
            np.add.at(
                link_counts, np.searchsorted(items, src), tile.right["copies"][right]
            )
            np.add.at(
                link_counts, np.searchsorted(items, dst), tile.left["copies"][left]
            )
            yield pa.record_batch(
                [items, roots, link_counts], names=["item", "root", "links"]
            )


def _find_new_pairs(tile: Tile, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return similar pairs that share no clique or lower-ID leaf, to avoid double counting."""
    left, right = (
        l2_normalize(np.stack(block["vector"])) for block in (tile.left, tile.right)
    )
    is_cross_clique = tile.left["clique"][:, None] != tile.right["clique"]
    is_match = tile.once((left @ right.T >= threshold) & is_cross_clique)
    rows_by_leaf = _group_by_lower_leaf(
        tile.left["leaves"], is_match.any(axis=1), tile.bucket
    )
    cols_by_leaf = _group_by_lower_leaf(
        tile.right["leaves"], is_match.any(axis=0), tile.bucket
    )
    for leaf in rows_by_leaf.keys() & cols_by_leaf.keys():
        is_match[np.ix_(rows_by_leaf[leaf], cols_by_leaf[leaf])] = False
    return np.nonzero(is_match)


def _group_by_lower_leaf(
    leaves: np.ndarray, mask: np.ndarray, bucket: int
) -> dict[int, list[int]]:
    indices_by_leaf = {}
    for idx in np.flatnonzero(mask).tolist():
        for leaf in leaves[idx][leaves[idx] < bucket].tolist():
            indices_by_leaf.setdefault(leaf, []).append(idx)
    return indices_by_leaf
