"""Tests comparing generic operators to brute force on inputs that exercise scale-out paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations, product
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake import Database
from lendlake.operators import cooccurrence, graph, intervals, ranking, similarity
from lendlake.plans.audits.plausibility import double_lent_copies
from tests.support.compare import assert_same_rows, run_reference_sql


def make_links_df(spark, links):
    return spark.createDataFrame(sorted(links), "item long, group long")


def random_links(
    seed: int, num_items: int, group_sizes: list[int]
) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    items_by_group = [rng.sample(range(num_items), size) for size in group_sizes]
    return {
        (item, group) for group, items in enumerate(items_by_group) for item in items
    }


def count_shared_groups(links) -> Counter:
    items_by_group = defaultdict(list)
    for item, group in links:
        items_by_group[group].append(item)
    return Counter(
        pair for items in items_by_group.values() for pair in permutations(items, 2)
    )


# A few very large groups, enough medium groups to overflow the hub lists, and many small groups.
SKEWED_LINKS = random_links(1, 150, [140, 120, 100, 90] + [11] * 70 + [2, 3, 4, 1] * 30)


def test_row_numbers_match_sort_order_for_ids_of_any_magnitude(spark):
    rng = random.Random(2)
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 18, 42, 63)
        for _ in range(300)
    }
    rows = [(rng.choice("ab"), rng.randrange(3), key) for key in ids]
    df = spark.createDataFrame(rows, "kind string, tier int, id long").repartition(5)
    expected = [
        (*row, row_number)
        for kind in "ab"
        for row_number, row in enumerate(
            sorted(row for row in rows if row[0] == kind), start=1
        )
    ]
    assert_same_rows(ranking.number_rows(df, ["tier", "id"], ["kind"]), expected)


def test_large_range_expands_without_gaps(spark):
    range_df = ranking.expand_range(spark.range(1), F.lit(5), F.lit(200_000))
    stats_df = range_df.selectExpr(
        "min(number)", "max(number)", "count(*)", "count(DISTINCT number)"
    )
    assert tuple(stats_df.first()) == (5, 200_000, 199_996, 199_996)


def test_splitting_hot_keys_preserves_interval_overlaps(spark, awkward):
    loans_df = Database(spark, awkward)["book_loans"]
    result_df = intervals.find_earlier_overlaps(
        loans_df, "instance_id", crowded_above=8
    )
    assert_same_rows(result_df, run_reference_sql(double_lent_copies, awkward))


@pytest.mark.parametrize("closed", [0, 600, 1200])
def test_tiled_pairs_emits_each_pair_once_when_either_link_matches(spark, closed):
    links_df = spark.range(1200).selectExpr("id AS item", "0 AS group")
    pairs_df = cooccurrence.tiled_pairs(links_df, F.col("item") >= closed)
    pair_key = F.least("a.item", "b.item"), F.greatest("a.item", "b.item")
    counts_df = pairs_df.agg(F.count("*"), F.count_distinct(*pair_key))
    assert tuple(counts_df.first()) == (comb(1200, 2) - comb(closed, 2),) * 2


@pytest.mark.parametrize(("min_shared", "hub_size"), [(3, 10), (3, 50), (1, 50)])
def test_top_partners_are_exact_with_hubs(spark, monkeypatch, min_shared, hub_size):
    monkeypatch.setattr(cooccurrence, "_HUBS_PER_ITEM", 8)
    partners = defaultdict(list)
    for (item, partner), shared_count in count_shared_groups(SKEWED_LINKS).items():
        if shared_count >= min_shared:
            partners[item].append((-shared_count, partner))
    expected = [
        (item, partner, -negated_count, rank)
        for item, candidates in partners.items()
        for rank, (negated_count, partner) in enumerate(sorted(candidates)[:5], start=1)
    ]
    result_df = cooccurrence.top_partners(
        make_links_df(spark, SKEWED_LINKS), min_shared, 5, hub_size
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("hub_size", [10, 30])
def test_partner_counts_are_exact_with_hubs(spark, monkeypatch, hub_size):
    monkeypatch.setattr(cooccurrence, "_HUBS_PER_ITEM", 8)
    hub_links = {(item, group) for item in (0, 1, 2) for group in range(73)}
    links = random_links(3, 400, [90, 60, 40] + [11] * 70 + [2, 3, 1] * 40) | hub_links
    expected = Counter(item for item, _ in count_shared_groups(links))
    result_df = cooccurrence.partner_counts(make_links_df(spark, links), hub_size)
    assert_same_rows(result_df, expected.items())


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 5), (0.3, 1)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold, min_size):
    sizes = Counter(item for item, _ in SKEWED_LINKS)
    scored_pairs = [
        (a, b, shared_count / (sizes[a] + sizes[b] - shared_count))
        for (a, b), shared_count in count_shared_groups(SKEWED_LINKS).items()
        if a < b and min(sizes[a], sizes[b]) >= min_size
    ]
    expected = [row for row in scored_pairs if row[2] >= threshold]
    assert expected
    result_df = similarity.find_similar_sets(
        make_links_df(spark, SKEWED_LINKS), threshold, min_size
    )
    assert_same_rows(result_df, expected)


def test_words_share_a_pattern_iff_within_edit_distance_one(spark):
    def get_deletion_variants(word: str) -> set[str]:
        return {word[:index] + word[index + 1 :] for index in range(len(word))}

    words = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("až𝔄", repeat=size)
    ]
    df = spark.createDataFrame([(word,) for word in words], "word string")
    patterns = dict(
        df.select("word", similarity.one_edit_patterns(F.col("word"))).collect()
    )
    for short, long in combinations(words, 2):
        is_substitution = (
            len(short) == len(long) and sum(a != b for a, b in zip(short, long)) == 1
        )
        has_shared_pattern = bool(set(patterns[short]) & set(patterns[long]))
        assert has_shared_pattern == (
            is_substitution or short in get_deletion_variants(long)
        )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(4).sample(range(500), 500)
    star = [(2000, leaf) for leaf in range(1000, 1300)]
    edges = [*zip(chain, chain[1:]), *star, (-1, -2), (7, 7)]
    expected = [(item, 0, 500) for item in chain] + [(-1, -2, 2), (-2, -2, 2)]
    expected += [(item, 1000, 301) for item in (2000, *range(1000, 1300))]
    result_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert_same_rows(result_df, expected)


def test_hop_distances_on_ring_with_large_group(spark):
    ring = {(item % 70, group) for group in range(70) for item in (group, group + 1)}
    large_group = {(item, 100) for item in (3, *range(200, 260))}
    links_df = make_links_df(spark, ring | large_group | {(900, 900)})
    expected = [(item, min(item, 70 - item)) for item in range(70)]
    expected += [(item, 4) for item in range(200, 260)]
    assert_same_rows(
        graph.hop_distances(links_df, spark.range(1).toDF("item")), expected
    )


def test_hop_distances_on_chain_with_shortcut_uses_far_fewer_jobs_than_levels(spark):
    edges = [(item, item + 1) for item in range(2000)] + [
        (50, 1500),
        (3000, 3001),
        (3001, 3000),
    ]
    links_df = make_links_df(
        spark, {(item, group) for group, edge in enumerate(edges) for item in edge}
    )
    spark.sparkContext.setJobGroup("chain", "")
    result_df = graph.hop_distances(links_df, spark.range(1).toDF("item"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(
        result_df, [(item, min(item, 51 + abs(item - 1500))) for item in range(2001)]
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 300


def test_top_partners_avoids_pair_explosion_when_hubs_contain_every_item(spark):
    links_df = spark.range(50 * 4000).selectExpr(
        "id DIV 50 AS item", "id % 50 AS group"
    )
    expected = [(item, int(item == 0), 50, 1) for item in range(4000)]
    assert_same_rows(cooccurrence.top_partners(links_df, min_shared=3, k=1), expected)


def test_page_rank_matches_exact_solution_within_tolerance(spark):
    star = {(item, 500 + leaf) for leaf in range(8) for item in (300, 301 + leaf)}
    links = random_links(5, 120, [40] + [2, 2, 3, 1] * 20) | star
    weights = count_shared_groups(links)
    items = sorted({item for item, _ in weights})
    adjacency = np.array([[weights[a, b] for b in items] for a in items], dtype=float)
    transition_matrix = adjacency / adjacency.sum(0)
    expected = np.linalg.solve(
        np.eye(len(items)) - 0.85 * transition_matrix, np.ones(len(items))
    )
    ranks = dict(graph.page_rank(make_links_df(spark, links), 0.85, 1e-4).collect())
    assert ranks == pytest.approx(dict(zip(items, expected)), rel=1e-4)
