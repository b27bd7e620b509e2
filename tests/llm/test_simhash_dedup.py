import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendlake.llm.frames import Workspace
from lendlake.llm.golay import SEGMENT_BITS, fuzzy_keys, key_families, nearby_codewords
from lendlake.llm.simhash_dedup import (
    find_near_duplicate_edges,
    drop_simhash_duplicates,
    simhash,
    cluster_by_simhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_components,
    generate_words,
    records,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows, collect_rows


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(bit << position for position, bit in enumerate(bits)) - (bits[63] << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("tolerance", [1, 2])
def test_words_within_tolerance_share_a_codeword_for_every_syndrome(tolerance):
    words = np.arange(2048) | np.random.default_rng(1).integers(0, 4096, 2048) << 11
    codewords = nearby_codewords(words, tolerance)[:, :, None]
    for bits in product(range(23), repeat=tolerance):
        neighbour_codewords = nearby_codewords(
            words ^ sum({1 << bit for bit in bits}), tolerance
        )[:, None, :]
        assert (
            ((codewords == neighbour_codewords) & (codewords >= 0))
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize("max_distance", range(9))
def test_key_families_cover_every_bit_error_distribution(max_distance):
    for errors in product(range(max_distance + 1), repeat=len(SEGMENT_BITS)):
        assert sum(errors) > max_distance or any(
            all(
                tolerance is None or count <= tolerance
                for count, tolerance in zip(errors, family)
            )
            for family in key_families(max_distance)
        )


def test_fingerprints_at_hamming_distance_three_share_a_key():
    origin = np.array([0xF3A1_9C07_5BE2_48D6], np.uint64)
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)], "u8"
    )
    _, origin_keys = fuzzy_keys(origin, key_families(3))
    rows, keys = fuzzy_keys(origin ^ flip_masks, key_families(3))
    assert len(set(rows[np.isin(keys, origin_keys)])) == len(flip_masks)


def test_edges_yield_same_components_as_brute_force(scattered):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    items = {value - 2**63 for value in fingerprints}
    with Workspace(scattered) as workspace:
        edges = collect_rows(
            find_near_duplicate_edges(
                table(scattered, zip(items), "item long"), 3, workspace
            )
        )
    expected_edges = [pair for pair in combinations(items, 2) if distance(*pair) <= 3]
    assert reference_components(items, edges) == reference_components(
        items, expected_edges
    )


def test_single_shingle_simhash_matches_xxhash64(spark):
    docs = table(spark, [(1, "ONE\ttwo  Été"), (2, " One ")])
    expected_hash = F.xxhash64(
        F.when(F.col("doc_id") == 1, "one two Été").otherwise("one")
    )
    assert_same_rows(
        docs.select("doc_id", simhash(F.col("text"))),
        docs.select("doc_id", expected_hash),
    )


def test_clusters_match_brute_force(spark):
    edited_docs = [generate_words(seed % 6, 400) for seed in range(40)]
    for seed, words in enumerate(edited_docs):
        words[seed * 7] = "EDITED"
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *map(" ".join, edited_docs),
                " ".join(generate_words(9, 70_000)),
            ],
            -3,
        )
    )
    fingerprints = {key: fingerprint(text) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    components = reference_components(texts, edges)

    edge_case_rows = [(20, texts[20]), (None, texts[20]), (None, "alone and nameless")]
    actual = cluster_by_simhash(
        with_conflicting_columns(
            table(spark, [*texts.items(), *edge_case_rows]), "fingerprint"
        )
    )
    expected = [(key, fingerprints[key], components[key]) for key in [*texts, 20]]
    expected += [
        (None, fingerprints[20], components[20]),
        (None, fingerprint("alone and nameless"), None),
    ]
    assert_same_rows(actual, expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (5, "a b c"),
        (3, "A  b c"),
        (3, "A  b c"),
        (None, "a b c"),
        (3, "other words here"),
    ]
    rows += [(None, "no name"), (None, "no name"), (8, None), (9, "")]
    docs = with_conflicting_columns(table(spark, rows), "component_id", "place")
    deduplicated = drop_simhash_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(3, "A  b c"), (3, "other words here"), (None, "no name"), (8, None)]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_has_no_clusters(spark):
    assert records(cluster_by_simhash(table(spark, []))) == []
