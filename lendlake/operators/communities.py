"""Community detection on the bipartite graph of members and the books they have read.

Edges are partitioned once. Every node keeps a tally of its neighbours' communities, and only nodes
that change community send deltas, so each iteration shuffles little more than the changes.

Table layouts:

- edges: node, neighbour
- labels: node, community, degree, internal degree, previous community
- messages: node, degree, community, votes that each neighbour adds for that community
- tallies: node, community, votes
"""

import math
import sys
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.blocks import Blocks, Table, hash_ids
from lendlake.operators.joins import skew_join
from lendlake.sources.scratch import Scratch

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBER, _BOOK = "user_id", "book_id"
_SMALLEST_BLOCK, _LARGEST_BLOCK = 1 << 16, 1 << 21
# A node's edges are salted into buckets of about this size, each in a different block.
_LINKS_PER_LANE = 1 << 16
_SWEEPS_PER_SAVE = 20


class Communities(NamedTuple):
    """Per side: node id, ``community``, degree (``links``) and internal degree (``inside``)."""

    members: DataFrame
    books: DataFrame


def find_communities(
    readings: DataFrame, scratch: Scratch, max_iterations: int = 500
) -> Communities:
    """Cluster distinct (``user_id``, ``book_id``) edges using modularity label propagation.

    Follows Barber and Clark (2009). Books and members alternately join the community where their
    edge count most exceeds the count expected from its size. This stops hubs such as a set text or
    a school account from merging all communities. Only one side is updated at a time, so modularity
    never decreases. Ties go to the lower community id, which guarantees convergence.
    Runs until no member changes community; raises ``RuntimeError`` after ``max_iterations``.
    """
    spark = readings.sparkSession
    num_edges = readings.count()
    columns = {
        side: (side, "community", "links", "inside") for side in (_MEMBER, _BOOK)
    }
    if not num_edges:
        empty_df = spark.range(0).select("id", "id", "id", "id")
        return Communities(*(empty_df.toDF(*names) for names in columns.values()))
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_edges // _SMALLEST_BLOCK
    )
    num_blocks = max(parallelism, math.ceil(num_edges / _LARGEST_BLOCK))

    with ExitStack() as cleanup:

        def persist(table: Blocks) -> Blocks:
            cleanup.callback(table.unpersist)
            return table.persist()

        degrees = {
            side: scratch.save(readings.groupBy(side).count()) for side in columns
        }
        edges = {
            side: persist(
                _partition_edges(
                    readings.select(side, other), degrees[side], num_blocks, scratch
                )
            )
            for side, other in ((_MEMBER, _BOOK), (_BOOK, _MEMBER))
        }
        degree_messages = Blocks.of(degrees[_BOOK], num_blocks).map(
            lambda books: np.vstack([books, books])
        )
        member_labels = _send_to_neighbours(
            degree_messages, edges[_BOOK], _top_two_books
        ).map(_initial_labels)
        for completed in range(0, max_iterations, _SWEEPS_PER_SAVE):
            iterations = min(_SWEEPS_PER_SAVE, max_iterations - completed)
            labels, converged = _propagate_labels(
                persist(member_labels), edges, num_edges, iterations, persist
            )
            checkpoints = [
                scratch.save(labels[side].rows(spark, *columns[side]))
                for side in columns
            ]
            if converged:
                return Communities(*checkpoints)
            # Resume from the checkpointed member labels to truncate the lineage.
            member_labels = Blocks.of(checkpoints[0], num_blocks).map(
                _sort_by_first_column
            )
    raise RuntimeError(f"Members were still moving after {max_iterations} sweeps")


def _partition_edges(
    edges: DataFrame, degrees: DataFrame, num_blocks: int, scratch: Scratch
) -> Blocks:
    """Partition edges by source node, salting high-degree nodes across several blocks."""
    side = edges.columns[0]
    hubs = scratch.save(degrees.filter(F.col("count") >= _LINKS_PER_LANE))
    num_salts = (F.floor(F.zeroifnull("count") / _LINKS_PER_LANE) + 1).alias("lanes")
    with_num_salts = skew_join(edges, hubs, side, "left").select(
        *edges.columns, num_salts
    )
    partitioned = Blocks.of(
        with_num_salts,
        num_blocks,
        lambda rows: hash_ids(rows[0]) + hash_ids(rows[1]) % rows[2],
    )
    return partitioned.map(lambda rows: _sort_by_first_column(rows[:2]))


def _propagate_labels(
    member_labels: Blocks,
    edges: dict[str, Blocks],
    total: int,
    max_iterations: int,
    persist: Callable[[Blocks], Blocks],
) -> tuple[dict[str, Blocks], bool]:
    """Run up to ``max_iterations`` and return both sides' labels and whether they converged."""
    labels, tallies = {_MEMBER: member_labels}, {}
    messages = member_labels.map(_label_votes)
    volume_bound = member_labels.total(_largest_volume)
    for side, other in ((_BOOK, _MEMBER), (_MEMBER, _BOOK)) * max_iterations:
        stale_tables = [tables[side] for tables in (labels, tallies) if side in tables]
        votes = _send_to_neighbours(messages, edges[other], _sum_by_key)
        new_tallies = (
            tallies[side].map(_update_tallies, votes)
            if side in tallies
            else votes.map(_sum_by_key)
        )
        tallies[side] = persist(new_tallies)
        candidates = persist(
            new_tallies.map(partial(_candidate_labels, volume_bound / total))
        )
        best_labels = candidates.map(
            partial(_select_best_labels, total),
            _lookup_candidate_volumes(candidates, labels[other]),
        )
        if side in labels:
            labels[side] = persist(
                best_labels.map(lambda new, old: np.vstack([new, old[1]]), labels[side])
            )
            messages = labels[side].map(_vote_deltas)
            num_changed, volume_bound = labels[side].total(_convergence_stats)
        else:
            labels[side] = persist(best_labels)
            messages = best_labels.map(_label_votes)
            volume_bound = best_labels.total(_largest_volume)
        for table in (*stale_tables, candidates):
            table.unpersist()
        if side == _MEMBER and not num_changed:
            return labels, True
    return labels, False


def _send_to_neighbours(
    messages: Blocks, edges: Blocks, combiner: Callable[[Table], Table]
) -> Blocks:
    """Send messages to all neighbours as tallies, applying ``combiner`` before the shuffle."""
    edges_per_salt = _LINKS_PER_LANE
    num_blocks = edges.count

    def replicate_per_salt(rows: Table) -> Table:
        # Cap at the block count: further salts wrap around to blocks that already have the message.
        num_salts = np.minimum(rows[1] // edges_per_salt + 1, num_blocks)
        return np.vstack(
            [
                rows.repeat(num_salts, axis=1),
                _concat_ranges(np.zeros_like(num_salts), num_salts),
            ]
        )

    def fan_out(local_edges: Table, rows: Table) -> Table:
        node, _, community, votes, _ = rows
        starts = np.searchsorted(local_edges[0], node)
        sizes = np.searchsorted(local_edges[0], node, "right") - starts
        neighbour = local_edges[1][_concat_ranges(starts, sizes)]
        return combiner(
            np.stack([neighbour, community.repeat(sizes), votes.repeat(sizes)])
        )

    salted_messages = messages.map(replicate_per_salt).deal(
        lambda rows: hash_ids(rows[0]) + rows[4]
    )
    return edges.map(fan_out, salted_messages).deal()


def _lookup_candidate_volumes(options: Blocks, other_side_labels: Blocks) -> Blocks:
    """Look up, per block, the candidate community volumes for nodes with multiple candidates."""
    num_blocks = options.count

    def build_requests(rows: Table) -> Table:
        _, sizes = _find_runs(rows[0])
        communities = np.unique(rows[1][(sizes > 1).repeat(sizes)])
        return np.stack(
            [communities, (hash_ids(rows[0][:1]) % num_blocks).repeat(len(communities))]
        )

    def build_responses(requests: Table, partial_volumes: Table) -> Table:
        community, volume = _sum_by_key(partial_volumes)
        return np.stack(
            [requests[0], volume[np.searchsorted(community, requests[0])], requests[1]]
        )

    responses = (
        options.map(build_requests)
        .deal()
        .map(build_responses, other_side_labels.map(_community_volumes).deal())
    )
    return responses.deal(lambda rows: rows[2])


def _top_two_books(tallies: Table) -> Table:
    member, book, reader_count = tallies
    ranked = tallies.take(np.lexsort((book, -reader_count, member)), axis=1)
    starts, sizes = _find_runs(ranked[0])
    capped_sizes = np.minimum(sizes, 2)
    # Add the dropped rows to the weight of each member's first row to preserve the degree.
    weights = np.ones_like(member)
    weights[starts] += sizes - capped_sizes
    return np.vstack([ranked, weights]).take(
        _concat_ranges(starts, capped_sizes), axis=1
    )


def _initial_labels(leading: Table) -> Table:
    """Label each member with their second most popular book, or their only one.

    The most popular one is often a set text, which says nothing about the member's preferences.
    """
    member, book, _, weights = leading.take(
        np.lexsort((leading[1], -leading[2], leading[0])), axis=1
    )
    starts, sizes = _find_runs(member)
    return np.stack(
        [member[starts], book[starts + (sizes > 1)], np.add.reduceat(weights, starts)]
    )


def _update_tallies(tallies: Table, votes: Table) -> Table:
    """Merge votes into the tallies, re-aggregating only the nodes that received votes."""
    starts, sizes = _find_runs(tallies[0])
    has_votes = np.isin(tallies[0][starts], votes[0]).repeat(sizes)
    updated = _sum_by_key(np.hstack([tallies.compress(has_votes, axis=1), votes]))
    return _sort_by_first_column(
        np.hstack([tallies.compress(~has_votes, axis=1), updated])
    )


def _candidate_labels(largest_share: float, tallies: Table) -> Table:
    """Return labels that could score best if no community's edge share exceeds ``largest_share``."""
    node, community, internal_degree = tallies
    starts, sizes = _find_runs(node)
    degree = np.add.reduceat(internal_degree, starts)
    score_lower_bound = (
        np.maximum.reduceat(internal_degree, starts) - degree * largest_share
    )
    labels = np.stack([node, community, degree.repeat(sizes), internal_degree])
    return labels.compress(internal_degree >= score_lower_bound.repeat(sizes), axis=1)


def _select_best_labels(total: int, options: Table, volumes: Table) -> Table:
    """Select each node's first candidate with the highest modularity score.

    A node's only candidate is always selected, regardless of its volume.
    """
    node, community, degree, internal_degree = options
    community_ids, volume, _ = _sort_by_first_column(volumes)
    score = internal_degree - degree * (
        np.append(volume, 0)[np.searchsorted(community_ids, community)] / total
    )
    starts, sizes = _find_runs(node)
    best = options.compress(
        score == np.maximum.reduceat(score, starts).repeat(sizes), axis=1
    )
    return best.take(_find_runs(best[0])[0], axis=1)


def _label_votes(labels: Table) -> Table:
    node, community, degree = labels[:3]
    return np.stack([node, degree, community, np.ones_like(node)])


def _vote_deltas(labels: Table) -> Table:
    changed = labels.compress(labels[1] != labels[4], axis=1)
    node, _, degree, _, previous_community = changed
    return np.hstack(
        [
            _label_votes(changed),
            np.stack([node, degree, previous_community, -np.ones_like(node)]),
        ]
    )


def _community_volumes(labels: Table) -> Table:
    return _sum_by_key(labels[1:3])


def _largest_volume(labels: Table) -> np.ndarray:
    """Return the block's largest community volume. The sum over blocks is a global upper bound."""
    return _community_volumes(labels)[1].max(initial=0)


def _convergence_stats(labels: Table) -> np.ndarray:
    return np.array([np.count_nonzero(labels[1] != labels[4]), _largest_volume(labels)])


def _sum_by_key(table: Table) -> Table:
    """Sum the last column, grouped and sorted by the other columns, and drop zero sums."""
    ordered = table.take(np.lexsort(table[-2::-1]), axis=1)
    starts, _ = _find_runs(*ordered[:-1])
    sums = np.add.reduceat(ordered[-1], starts)
    return np.vstack([ordered[:-1].take(starts[sums != 0], axis=1), sums[sums != 0]])


def _sort_by_first_column(table: Table) -> Table:
    return table.take(np.argsort(table[0], kind="stable"), axis=1)


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + (starts - np.cumsum(sizes) + sizes).repeat(sizes)
