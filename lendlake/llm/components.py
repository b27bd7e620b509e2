"""Find connected components of a duplicate graph using partition-local edge contraction.

Duplicate graphs are mostly stars and small cliques, which per-task union-find resolves in one or
two iterations. Other graphs shrink by a constant factor per iteration.

All joins are sort-merge joins. Both sides grow with the graph, and Spark would otherwise broadcast
them based on compressed file size, which is a fraction of their in-memory size.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import Batches, map_batches
from lendlake.operators.joins import skew_join
from lendlake.sources.scratch import Scratch

_MAX_EDGES_IN_MEMORY = 1 << 19

Edges = tuple[np.ndarray, np.ndarray]


def propagate_component_min(
    vertices_df: DataFrame, edges_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Set ``lowest`` for each ``item`` to the minimum value in its connected component.

    ``edges_df`` connects items ``a`` and ``b``. The returned DataFrame reads from ``scratch``.
    """
    labels_df = _connected_components(scratch.save(edges_df), scratch)
    labeled_df = labels_df.hint("merge").join(vertices_df, "item")
    component_min_df = labeled_df.groupBy("component").agg(
        F.min("lowest").alias("least")
    )
    vertex_min_df = skew_join(labels_df.hint("merge"), component_min_df, "component")
    joined_df = vertices_df.join(vertex_min_df.hint("merge"), "item", "left")
    return joined_df.withColumn("lowest", F.coalesce("least", "lowest")).drop(
        "component", "least"
    )


def to_star_edges(a: np.ndarray, b: np.ndarray) -> Edges:
    """Pair each vertex of the given edges with the smallest vertex in its component."""
    vertices, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoint_indices[: len(a)], endpoint_indices[len(a) :]
    parents = np.arange(len(vertices))
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    return vertices, vertices[parents]


def contract_edges(edges: Iterable[Edges]) -> Batches:
    """Contract edges to star edges ``a``, ``b`` in memory-bounded groups, keeping connectivity."""
    for buffer in _buffer_edges(edges):
        yield pa.record_batch(
            list(to_star_edges(*map(np.concatenate, zip(*buffer)))), names=["a", "b"]
        )


def _buffer_edges(edges: Iterable[Edges]) -> Iterator[list[Edges]]:
    buffer, size = [], 0
    for a, b in edges:
        if len(a):
            buffer.append((a, b))
            size += len(a) + 16
        if size >= _MAX_EDGES_IN_MEMORY:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _contract_batches(batches: Batches) -> Batches:
    return contract_edges(
        (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
    )


def _connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``item`` that has an edge with the smallest vertex in its ``component``.

    Each task labels its local components with their smallest vertex. When a vertex gets several
    labels, edges between those labels form the smaller graph for the next iteration.
    """
    label_stack = []
    for seed in count():
        # Range partitioning co-locates a vertex's edges but splits high-degree vertices across tasks.
        endpoint_hash = F.least(
            F.xxhash64("a", F.lit(seed)), F.xxhash64("b", F.lit(seed))
        )
        partitioned_df = edges_df.repartitionByRange(
            endpoint_hash, "a", "b"
        ).sortWithinPartitions(endpoint_hash)
        local_labels_df = scratch.save(
            map_batches(partitioned_df, _contract_batches, "a long, b long")
        )
        label_bounds_df = local_labels_df.groupBy("a").agg(
            F.min("b").alias("component"), F.max("b").alias("highest")
        )
        label_stack.append(
            label_bounds_df.select(F.col("a").alias("item"), "component")
        )
        conflicts_df = label_bounds_df.filter(F.col("component") != F.col("highest"))
        if conflicts_df.isEmpty():
            break
        conflicting_labels_df = skew_join(
            local_labels_df.hint("merge"), conflicts_df, "a"
        )
        label_edges_df = conflicting_labels_df.select(
            F.col("component").alias("a"), "b"
        )
        edges_df = scratch.save(
            label_edges_df.filter(F.col("a") != F.col("b")).distinct()
        )

    labels_df = label_stack.pop()
    while label_stack:
        label_mapping_df = labels_df.select(
            F.col("item").alias("component"), F.col("component").alias("merged")
        )
        joined_df = skew_join(
            label_stack.pop(), label_mapping_df.hint("merge"), "component", "left"
        )
        labels_df = joined_df.select(
            "item", F.coalesce("merged", "component").alias("component")
        )
        labels_df = scratch.save(labels_df)
    return labels_df
