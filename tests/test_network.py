"""Tests for author influence and community detection, which have no reference SQL."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from lendlake.plans.network.authors import author_influence
from lendlake.plans.network.readers import reading_communities
from tests.support.compare import query, collect_rows
from tests.support.models import read_keys

COAUTHOR_WEIGHTS_SQL = """
    WITH credits AS (
        SELECT DISTINCT author_id, book_id
        FROM authorship JOIN authors USING (author_id) JOIN books USING (book_id)
    )
    SELECT one.author_id AS one, other.author_id AS other, count(*)
    FROM credits one JOIN credits other USING (book_id)
    WHERE one.author_id <> other.author_id
    GROUP BY ALL
"""


def test_author_influence_matches_exact_page_rank(spark, sample):
    author_index = {
        author: i for i, author in enumerate(sorted(read_keys(sample, "authors")))
    }
    n = len(author_index)
    weights = np.zeros((n, n))
    for src, dst, shared_books in collect_rows(query(sample, COAUTHOR_WEIGHTS_SQL)):
        weights[author_index[src], author_index[dst]] = shared_books
    adjacency = np.where(weights.sum(0) > 0, weights, 1.0)
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(0), np.full(n, 0.15 / n)
    )

    authors, coauthor_counts, scores = zip(
        *sorted(collect_rows(author_influence(spark, sample)))
    )
    assert list(authors) == list(author_index)
    assert list(coauthor_counts) == (weights > 0).sum(0).tolist()
    assert scores == pytest.approx(expected, rel=1e-6)
    assert sum(scores) == pytest.approx(1.0)


def test_recovers_planted_communities_despite_hub_nodes(spark, export):
    rng, day = random.Random(6), date(2023, 1, 1)
    num_groups, hub_book, hub_member = 6, 999, 9999
    edges = [(hub_book, member) for member in range(360)]
    edges += [(book, hub_member) for book in range(72)]
    for member in range(360):
        group_books = range(member % num_groups, 72, num_groups)
        edges += [
            (book, member) for book in (*rng.sample(group_books, 6), rng.randrange(72))
        ]
    books = {book for book, _ in edges}
    source = export(
        users=[(member, "Reader") for member in (*range(360), hub_member)],
        books=[(book, "Title", day, None) for book in books],
        book_instances=[(book, book, None, "c") for book in books],
        book_loans=[
            (key, book, member, day, day) for key, (book, member) in enumerate(edges)
        ],
    )
    nodes = reading_communities(spark, source).collect()
    assert Counter(node.kind for node in nodes) == {"member": 361, "book": 73}
    assignment_counts = Counter(
        (node.node_id % num_groups, node.community_id) for node in nodes
    )
    top_assignments = dict(assignment_counts.most_common(num_groups))
    assert len({group for group, _ in top_assignments}) == num_groups
    assert len({community for _, community in top_assignments}) == num_groups
    assert sum(top_assignments.values()) >= 0.95 * len(nodes)
    sizes = Counter((node.community_id, node.kind) for node in nodes)
    assert all(
        node.community_books == sizes[node.community_id, "book"] for node in nodes
    )
    assert all(0 <= node.affinity <= 1 for node in nodes)


@pytest.mark.parametrize("job", [author_influence, reading_communities])
def test_empty_input_returns_no_nodes(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_community_modularity_is_locally_optimal(spark, sample):
    sql = """
        WITH readings AS (
            SELECT DISTINCT user_id, book_id FROM book_loans JOIN users USING (user_id)
            JOIN book_instances USING (instance_id) JOIN books USING (book_id)
        ), ends (kind, node_id, other_kind, other_id) AS (
            SELECT 'member', user_id, 'book', book_id FROM readings
            UNION ALL SELECT 'book', book_id, 'member', user_id FROM readings
        ), offers AS (
            SELECT ends.kind, ends.node_id, community_id AS offer, count(*) AS inside
            FROM ends JOIN nodes ON nodes.kind = other_kind AND nodes.node_id = other_id
            GROUP BY ALL
        ), scored AS (
            SELECT *, inside - sum(inside) OVER (PARTITION BY kind, node_id)
                             * sum(inside) OVER (PARTITION BY kind, offer)
                             / sum(inside) OVER (PARTITION BY kind) AS surplus
            FROM offers
        )
        SELECT max(best - coalesce(own, 0)), sum(own) / sum(links) FROM (
            SELECT max(surplus) AS best, max(surplus) FILTER (offer = community_id) AS own,
                   sum(inside) AS links
            FROM scored JOIN nodes USING (kind, node_id) GROUP BY kind, node_id
        )
    """
    nodes = reading_communities(spark, sample).toArrow()
    [(max_gain, modularity)] = collect_rows(query(sample, sql, nodes=nodes))
    assert max_gain < 1e-9
    assert modularity > 0.4
