"""Test that incremental label propagation matches full recomputation."""

import random
from collections import Counter, defaultdict

from lendlake.operators import communities
from lendlake.sources.scratch import Scratch
from tests.support.compare import assert_same_rows
from tests.support.costs import stages_run


def reference_label_propagation(edges) -> list[list[tuple]]:
    books_by_member = defaultdict(list)
    members_by_book = defaultdict(list)
    for member, book in edges:
        books_by_member[member].append(book)
        members_by_book[book].append(member)

    def update_labels(adjacency, labels):
        volumes = Counter(
            labels[other][0]
            for neighbours in adjacency.values()
            for other in neighbours
        )
        for node, neighbours in adjacency.items():
            votes = Counter(labels[other][0] for other in neighbours)
            shares = {label: volumes[label] / len(edges) for label in sorted(votes)}
            best_label = max(
                shares, key=lambda label: votes[label] - len(neighbours) * shares[label]
            )
            yield node, (best_label, len(neighbours), votes[best_label])

    member_labels = {
        member: (
            sorted(books, key=lambda book: (-len(members_by_book[book]), book))[:2][-1],
        )
        for member, books in books_by_member.items()
    }
    while True:
        book_labels = dict(update_labels(members_by_book, member_labels))
        previous, member_labels = member_labels, dict(
            update_labels(books_by_member, book_labels)
        )
        if all(
            previous[member][0] == member_labels[member][0] for member in member_labels
        ):
            return [
                [(node, *label) for node, label in side.items()]
                for side in (member_labels, book_labels)
            ]


def test_matches_reference_with_split_hubs_and_checkpoints_without_reshuffling_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(communities, "_LARGEST_BLOCK", 2000)
    monkeypatch.setattr(communities, "_LINKS_PER_LANE", 30)
    monkeypatch.setattr(communities, "_SWEEPS_PER_SAVE", 2)
    rng = random.Random(3)
    edges = {(2**63 - 1, book) for book in range(150)}
    for member in range(-200, 200):
        member_books = rng.sample(range(member % 6, 150, 6), rng.choice([1, 2, 20, 20]))
        edges |= {
            (member, book) for book in (*member_books, rng.randrange(150), -(2**63))
        }
    with Scratch(spark) as scratch:
        df = scratch.save(
            spark.createDataFrame(sorted(edges), "user_id long, book_id long")
        )
        with stages_run(spark) as stages:
            result = communities.find_communities(df, scratch)
        for actual, expected in zip(
            result, reference_label_propagation(edges), strict=True
        ):
            assert_same_rows(actual, expected)
    assert sum(stage.rows_shuffled for stage in stages) < 2 * len(edges)
