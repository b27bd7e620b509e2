"""Graph algorithms on DataFrames.

Graphs are defined by shared group membership, such as the authors of a book. The ``links`` input is
a bipartite edge list of distinct ``item`` and ``group`` rows; only small groups are expanded into
pairs. Progress is checkpointed to shared scratch space, so losing an executor costs at most one
checkpointed step.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.joins import (
    semi_join,
    anti_join,
    skew_join,
    repartition_for_fanout,
    union_all,
)
from lendlake.sources.scratch import Scratch, materialize

# BFS finishes in fewer levels on most graphs. Whatever remains is mostly long chains.
_MAX_BFS_LEVELS = 8
_RANK_CHECKPOINT_INTERVAL = 4
# Target number of links per salt bucket (the "lane" column). Each bucket goes to one task.
_LINKS_PER_LANE = 1 << 16
# Up to this many neighbours, sending rank directly is cheaper than aggregating it by group.
_MAX_DIRECT_NEIGHBOURS = 3


def build_star_edges(links: DataFrame) -> DataFrame:
    """Build edges ``a``, ``b`` from each item to its group's minimum, preserving connectivity."""
    group_bounds = links.groupBy("group").agg(
        F.min("item").alias("b"), F.max("item").alias("highest")
    )
    edges = skew_join(
        links, group_bounds.filter(F.col("b") < F.col("highest")), "group"
    )
    return edges.select(F.col("item").alias("a"), "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``item`` with its ``component`` and the component's ``size``.

    The component id is its minimum item. The graph is contracted until no edges remain by merging
    each item into its neighbour with the lowest hash. Hash order is random, so every component,
    even a long chain of increasing ids, shrinks by a constant factor per iteration.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, mappings = scratch.save(_normalize_edges(edges)), []
        while not mappings or not edges.isEmpty():
            parents = scratch.save(_find_min_hash_neighbours(edges))
            # Pointer jumping: following parents for four hops collapses most chains at once.
            grandparents = _relabel(parents, "target", parents)
            mappings.append(
                scratch.save(_relabel(grandparents, "target", grandparents))
            )
            contracted = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            edges = scratch.save(_normalize_edges(contracted))

        labels = mappings.pop()
        while mappings:
            labels = _relabel(mappings.pop(), "target", labels)
        labels = scratch.save(labels)
        components = labels.groupBy("target").agg(
            F.min("item").alias("component"), F.count("*").alias("size")
        )
        return materialize(skew_join(labels, components, "target").drop("target"))


def hop_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``item`` with its ``distance`` in hops from the nearest source item.

    One hop is one shared group. The breadth-first search drops the links of visited items, so each
    level reads less data than the last. Past the level limit, the remaining graph is searched with
    its chains contracted.
    """
    with Scratch(links.sparkSession) as scratch:
        shared_groups = links.groupBy("group").count().filter(F.col("count") > 1)
        links = semi_join(links, shared_groups, "group")
        frontier, levels = scratch.save(sources.select("item").distinct()), []
        for distance in range(_MAX_BFS_LEVELS):
            levels.append(frontier.withColumn("distance", F.lit(distance)))
            groups = semi_join(links, frontier, "item").select("group").distinct()
            links = scratch.save(anti_join(links, frontier, "item"))
            frontier = scratch.save(
                semi_join(links, groups, "group").select("item").distinct()
            )
            if frontier.isEmpty():
                break
        else:
            remaining = _compute_contracted_distances(links, frontier, scratch)
            levels.append(
                remaining.withColumn("distance", F.col("distance") + _MAX_BFS_LEVELS)
            )
        return materialize(union_all(levels))


def page_rank(
    links: DataFrame, damping: float, tolerance: float, max_steps: int = 400
) -> DataFrame:
    """Compute the PageRank ``rank`` of each non-isolated item, weighting edges by shared groups.

    Ranks solve ``rank = 1 + damping * inflow``, so an isolated item would have rank 1; divide by
    their total for normalized scores. Iteration stops once every item's absolute residual is at
    most ``tolerance`` times its rank.
    """
    with Scratch(links.sparkSession) as scratch, ExitStack() as stack:
        transitions = scratch.save(_build_rank_transitions(links, scratch))
        step = _make_rank_step(
            *stack.enter_context(_cache_partitioned_transitions(transitions)), damping
        )
        mean_rank = F.lit(1 / (1 - damping))
        ranks = (
            transitions.filter("own")
            .select("item", "groups")
            .withColumns({"rank": mean_rank, "earlier": mean_rank})
        )
        for _ in range(0, max_steps, _RANK_CHECKPOINT_INTERVAL):
            for _ in range(_RANK_CHECKPOINT_INTERVAL):
                ranks = step(ranks)
            ranks = scratch.save(ranks)
            if ranks.filter(F.abs("residual") > tolerance * F.col("rank")).isEmpty():
                return materialize(ranks.select("item", "rank"))
    raise RuntimeError(
        f"Ranks did not reach a tolerance of {tolerance} in {max_steps} steps"
    )


def _compute_contracted_distances(
    links: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute shortest distances to junction nodes, then extend them to the nodes along chains."""
    source_nodes = sources.select(
        _node_struct("item").alias("end"), F.lit(0).cast("long").alias("length")
    )
    paths = _find_paths_to_junctions(links, source_nodes, scratch)
    junction_edges = scratch.save(
        semi_join(paths, paths.select(F.col("end").alias("tail")), "tail")
    )

    def propagate_distances(distances: DataFrame, edges: DataFrame) -> DataFrame:
        joined = skew_join(
            edges, distances.select("end", F.col("length").alias("known")), "end"
        )
        return joined.select("tail", F.col("known") + F.col("length")).toDF(
            "end", "length"
        )

    shortest = frontier = source_nodes
    while not frontier.isEmpty():
        previous = shortest.select("end", "length", F.col("length").alias("old"))
        by_node = previous.unionByName(
            propagate_distances(frontier, junction_edges), allowMissingColumns=True
        ).groupBy("end")
        shortest = scratch.save(
            by_node.agg(F.min("length").alias("length"), F.min("old").alias("old"))
        )
        frontier = shortest.filter(~F.col("length").eqNullSafe(F.col("old")))
    reached = source_nodes.union(shortest.drop("old")).union(
        propagate_distances(shortest, paths)
    )
    by_item = reached.filter(F.col("end.kind") == "item").groupBy(
        F.col("end.id").alias("item")
    )
    return by_item.agg((F.min("length") / 2).cast("int").alias("distance"))


def _find_paths_to_junctions(
    links: DataFrame, source_nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find the first junction ``end`` and the path ``length`` along each edge of each ``tail``.

    Items and groups are both nodes. A junction is a source node or a node whose degree is not two.
    Each iteration joins every unfinished path to its continuation, doubling its length.
    """
    endpoints = [_node_struct("item"), _node_struct("group")]
    edges = (
        links.select(*endpoints)
        .union(links.select(*reversed(endpoints)))
        .toDF("tail", "end")
    )
    chain_nodes = edges.groupBy("end").agg(
        F.count("*").alias("links"),
        F.min("tail").alias("one"),
        F.max("tail").alias("other"),
    )
    chain_nodes = chain_nodes.filter(F.col("links") == 2).join(
        source_nodes, "end", "left_anti"
    )
    next_node = F.when(F.col("tail") == F.col("one"), F.col("other")).otherwise(
        F.col("one")
    )
    columns = ("tail", "first", "end", "onward", "length")
    paths = skew_join(edges, chain_nodes, "end", "left")
    paths = paths.select("tail", "end", "end", next_node, F.lit(1).cast("long")).toDF(
        *columns
    )
    paths, previous_count = scratch.save(paths), None
    # Paths on a cycle with no junction never finish, but such a cycle is unreachable anyway.
    while (unfinished_count := paths.dropna(subset="onward").count()) not in (
        0,
        previous_count,
    ):
        continuations = paths.toDF("end", "onward", "far_end", "far_onward", "far")
        joined = paths.join(continuations, ["end", "onward"])
        extended = joined.select(
            "tail", "first", "far_end", "far_onward", F.expr("length + far")
        )
        paths = scratch.save(paths.filter(F.col("onward").isNull()).union(extended))
        previous_count = unfinished_count
    return paths.filter(F.col("onward").isNull()).select("tail", "end", "length")


def _node_struct(kind: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_min_hash_neighbours(edges: DataFrame) -> DataFrame:
    """Map each item to the ``target`` with the lowest hash among itself and its neighbours."""
    endpoints = F.explode(F.array("a", "b"))
    candidates = edges.select(endpoints.alias("item"), "a", "b").select(
        "item", endpoints.alias("target")
    )
    return candidates.groupBy("item").agg(
        F.min_by("target", F.xxhash64("target")).alias("target")
    )


def _relabel(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        F.col("item").alias(column), F.col("target").alias("_merged")
    )
    joined = skew_join(rows, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def _build_rank_transitions(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the ``share`` of its rank that each item sends to each shared or private group.

    An item's private group carries its ``own`` state through an iteration. Each iteration therefore
    reads the previous result only once, so several can be chained in one job without doubling the
    query plan each time. The private group also receives direct contributions from neighbours in
    small groups and subtracts the item's own contribution to the sums of its large groups.
    """
    neighbour_counts = links.groupBy("group").agg((F.count("*") - 1).alias("partners"))
    shared_links = scratch.save(
        skew_join(links, neighbour_counts.filter(F.col("partners") > 0), "group")
    )
    is_small_group = F.col("partners") <= _MAX_DIRECT_NEIGHBOURS
    item_stats = shared_links.groupBy("item").agg(
        F.sum("partners").alias("strength"),
        F.count("*").alias("groups"),
        F.count_if(~is_small_group).alias("large_groups"),
    )
    small_group_links = shared_links.filter(is_small_group).select("item", "group")
    pairs = small_group_links.join(
        small_group_links.toDF("other", "group"), "group"
    ).filter("item != other")
    pair_weights = pairs.groupBy("item", "other").count()
    private_links = pair_weights.union(
        item_stats.select("item", "item", -F.col("large_groups"))
    )
    private_links = private_links.toDF("item", "group", "weight").withColumn(
        "partners", F.lit(0)
    )
    large_group_links = shared_links.filter(~is_small_group).withColumn(
        "weight", F.lit(1)
    )
    is_private = F.col("partners") == 0
    return skew_join(
        large_group_links.unionByName(private_links), item_stats, "item"
    ).select(
        "item",
        "group",
        "partners",
        "groups",
        is_private.alias("private"),
        (is_private & (F.col("item") == F.col("group"))).alias("own"),
        (F.col("weight") / F.col("strength")).alias("share"),
    )


def _max_salt(degree_col: str) -> Column:
    return F.floor(F.col(degree_col) / _LINKS_PER_LANE)


@contextmanager
def _cache_partitioned_transitions(channels: DataFrame) -> Iterator[list[DataFrame]]:
    """Cache the transitions partitioned by item and by group, so iterations never reshuffle them.

    Cached partitions lost with an executor are recomputed from the checkpointed table.
    """
    max_degrees = (
        channels.select(F.max("groups"), F.max("partners"))
        .toDF("groups", "partners")
        .first()
    )

    def partition_and_cache(
        rows: DataFrame, keys: list[str], degree_col: str, hash_col: str
    ) -> DataFrame:
        # Salt only if there are hot keys. Unsalted, the sums are already co-partitioned with the links.
        if (max_degrees[degree_col] or 0) >= _LINKS_PER_LANE:
            rows = rows.withColumn(
                "lane", F.pmod(F.xxhash64(hash_col), _max_salt(degree_col) + 1)
            )
            keys = [*keys, "lane"]
        return (
            repartition_for_fanout(rows.drop(degree_col), *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )

    group_to_item = channels.filter("own OR NOT private").drop("own", "share")
    cached_dfs = [
        partition_and_cache(channels, ["item"], "groups", "group"),
        partition_and_cache(group_to_item, ["group", "private"], "partners", "item"),
    ]
    try:
        for df in cached_dfs:
            # Spark only uses a cache's partitioning once the cache is materialized.
            df.count()
        yield cached_dfs
    finally:
        for df in cached_dfs:
            df.unpersist()


def _make_rank_step(
    by_item: DataFrame, by_group: DataFrame, damping: float
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that runs one PageRank iteration.

    Items send rank to their groups and receive each group's sum minus their own contribution.
    The graph is undirected, which permits second-order Richardson iteration: adding momentum
    from the ``earlier`` rank converges in about a third of the steps of plain power iteration.
    """
    momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1
    group_aggs = [
        F.sum(F.col("rank") * F.col("share")).alias("flow"),
        *(
            F.sum(F.when(F.col("own"), F.col(name))).alias(name)
            for name in ("rank", "earlier")
        ),
        F.max("partners").alias("partners"),
    ]
    inflow = F.sum("flow")
    rank = F.sum("rank")
    previous_rank = F.sum("earlier")
    residual = 1 + damping * inflow - rank
    item_aggs = [
        (rank + (1 + momentum) * residual + momentum * (rank - previous_rank)).alias(
            "rank"
        ),
        rank.alias("earlier"),
        residual.alias("residual"),
        F.max("groups").alias("groups"),
    ]

    def join_transitions(
        transitions: DataFrame, values: DataFrame, keys: list[str], degree_col: str
    ) -> DataFrame:
        if "lane" in transitions.columns:
            values = values.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), _max_salt(degree_col)))
            )
            keys = [*keys, "lane"]
        # A sort-merge join reuses the cached sort order; a broadcast would be rebuilt every step.
        return transitions.join(values.hint("merge"), keys)

    def step(ranks: DataFrame) -> DataFrame:
        outgoing = join_transitions(by_item, ranks, ["item"], "groups")
        group_totals = outgoing.groupBy("group", "private").agg(*group_aggs)
        incoming = join_transitions(
            by_group, group_totals, ["group", "private"], "partners"
        )
        return incoming.groupBy("item").agg(*item_aggs)

    return step
