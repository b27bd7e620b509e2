import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendlake.llm.batches import map_batches
from lendlake.llm.components import propagate_component_min, to_star_edges
from lendlake.llm.frames import Workspace
from lendlake.llm.tiles import deal_tiles, iter_tiles, find_verified_edges
from tests.llm.support import reference_components, table
from tests.support.compare import assert_same_rows, collect_rows


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_star_edges_point_to_component_minimum(edges):
    items, roots = to_star_edges(*np.array(edges).T)
    assert dict(zip(items, roots)) == reference_components(np.ravel(edges), edges)


def test_connects_chains_hubs_and_pairs_across_partitions(scattered):
    shuffled = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled),
        *((999, n) for n in range(200, 500)),
    ]
    edges += [(-5, 600), (600, -5), (601, 601)]
    items = sorted({700, *np.ravel(edges).tolist()})
    with Workspace(scattered) as scratch:
        labels = table(scattered, zip(items, items), "item long, lowest long")
        result = propagate_component_min(
            labels, table(scattered, edges, "a long, b long"), scratch
        )
        assert dict(collect_rows(result)) == reference_components(items, edges)


def test_tiles_are_bounded_and_cover_each_pair_in_large_bucket_once(scattered):
    buckets = {1: range(200), 2: [5, 900], 3: [901], 4: [5, 900], 5: range(300, 321)}
    members = [(bucket, item) for bucket, items in buckets.items() for item in items]

    def generate_pairs(batches):
        for tile in iter_tiles(batches):
            left = tile.left["item"]
            right = tile.right["item"]
            assert max(len(left), len(right)) < 40
            rows, columns = np.nonzero(tile.once(np.ones((len(left), len(right)))))
            endpoints = np.sort([left[rows], right[columns]], axis=0)
            yield pa.record_batch(
                [np.full(len(rows), tile.bucket), *endpoints], ["bucket", "a", "b"]
            )

    tiles = deal_tiles(
        table(scattered, members, "bucket long, item long"), block_size=20
    )
    expected = [
        (bucket, *pair)
        for bucket in (1, 2, 5)
        for pair in combinations(buckets[bucket], 2)
    ]
    assert_same_rows(
        map_batches(tiles, generate_pairs, "bucket long, a long, b long"), expected
    )


def find_links_within(
    spark, buckets: dict, max_distance: int, block_size: int
) -> tuple[list, int]:
    """Return edges connecting items at most ``max_distance`` apart, and the comparison count."""
    comparisons = spark.sparkContext.accumulator(0)

    def is_close(left, right):
        comparisons.add(len(left["item"]) * len(right["item"]))
        return np.abs(left["item"][:, None] - right["item"]) <= max_distance

    rows = [(bucket, item) for bucket, items in buckets.items() for item in items]
    members = table(spark, rows, "bucket long, item long")
    with Workspace(spark) as scratch:
        return (
            collect_rows(find_verified_edges(members, is_close, block_size, scratch)),
            comparisons.value,
        )


@pytest.mark.parametrize("block_size", [4, 64])
def test_large_bucket_components_match_all_pairs_comparison(scattered, block_size):
    buckets = {
        # A dense cluster with a sparse chain attached, distant pairs, and singletons.
        1: [*range(300), *range(399, 2000, 100), 5000, 5100, 6000, 6001, 7000, 7101],
        # Two clusters bridged by one edge, two disconnected clusters, and a simple chain.
        2: [*range(10_000, 10_100), *range(10_199, 10_300)],
        3: [*range(20_000, 20_100), *range(20_200, 20_300)],
        4: range(30_000, 45_000, 100),
        5: [7101, 7102],
    }
    edges, _ = find_links_within(scattered, buckets, 100, block_size)
    expected_edges = [
        (a, b)
        for members in buckets.values()
        for a, b in combinations(members, 2)
        if b - a <= 100
    ]
    items = set().union(*buckets.values())
    assert reference_components(items, edges) == reference_components(
        items, expected_edges
    )


def test_comparisons_scale_linearly_with_near_duplicate_cluster_size(scattered):
    cluster = range(20_000)
    singletons = [10**6, 10**7]
    block_size = 128
    edges, comparisons = find_links_within(
        scattered, {1: [*cluster, *singletons]}, len(cluster), block_size
    )
    assert set(reference_components([*cluster, *singletons], edges).values()) == {
        0,
        *singletons,
    }
    assert comparisons < 2 * block_size * len(cluster)
