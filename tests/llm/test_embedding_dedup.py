import numpy as np
import pytest

from lendlake.llm import embedding_dedup
from lendlake.llm.embedding_dedup import ForestConfig, cluster_embeddings
from lendlake.llm.tiles import deal_tiles
from tests.llm.support import reference_components, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (key, int(adjacency[key].sum()), root, key == root)
        for key, root in components.items()
    ]


@pytest.mark.parametrize(
    ("closeness", "recall"), [(0.995, 1), (0.98, ForestConfig.recall)]
)
def test_clusters_match_brute_force_and_edges_meet_recall(
    spark, monkeypatch, closeness, recall
):
    """A tight cluster has full recall; a loose cluster has pairs near the similarity threshold."""
    monkeypatch.setattr(embedding_dedup, "_BLOCK_SIZE", 100)
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((500, 32)))
    cluster = make_vectors_at_cosine(np.tile(base_vectors[0], (300, 1)), closeness, rng)
    neighbours = make_vectors_at_cosine(base_vectors[1:40], 0.97, rng)
    below_threshold = make_vectors_at_cosine(base_vectors[40:80], 0.9499, rng)
    two_hop_neighbours = make_vectors_at_cosine(neighbours, 0.97, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            neighbours * 7,
            two_hop_neighbours,
            below_threshold,
            cluster[:9],
        ]
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings = table(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = (
        cluster_embeddings(embeddings, ForestConfig(leaf_size=64))
        .orderBy("vec_id")
        .toArrow()
    )
    expected = [(key, root, key == root) for key, root in components.items()]
    assert_same_rows(actual.drop_columns("n_links"), expected)
    degrees = actual["n_links"].to_numpy()
    assert (degrees <= adjacency.sum(axis=1)).all()
    assert degrees.sum() >= recall * adjacency.sum()


def test_pairs_at_threshold_meet_target_recall(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors, 0.950001, rng)]
    )
    embeddings = table(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = cluster_embeddings(embeddings, ForestConfig(leaf_size=128))
    assert np.mean([degree for _, degree, _, _ in collect_rows(actual)]) >= 0.998


def test_edge_counts_are_exact_for_adjacent_cliques_and_border_points(
    scattered, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_SIZE", 100)
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((200, 12)))
    centres = np.vstack(
        [
            base_vectors[:1],
            make_vectors_at_cosine(base_vectors[:1], 0.955, rng),
            base_vectors[1:2],
        ]
    )
    counts_by_cosine = {0.999: 100, 0.9874: 20, 0.96: 20, 0.9: 10, 0.6: 20}
    neighbours = [
        make_vectors_at_cosine(centres.repeat(n, axis=0), cosine, rng)
        for cosine, n in counts_by_cosine.items()
    ]
    vectors = np.vstack(
        [base_vectors, *neighbours, neighbours[0][::30], neighbours[2][::7]]
    )
    embeddings = table(scattered, enumerate(vectors.tolist()), SCHEMA)
    actual = cluster_embeddings(embeddings, ForestConfig(leaf_size=48, recall=1 - 1e-7))
    assert_same_rows(actual, brute_force_dedup(vectors))


def test_shuffles_only_vectors_with_neighbours_outside_their_clique(spark, monkeypatch):
    shuffled_counts = []

    def deal_tiles_spy(*args):
        tiles = deal_tiles(*args)
        shuffled_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(embedding_dedup, "deal_tiles", deal_tiles_spy)
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.standard_normal((5001, 64)))
    cluster = make_vectors_at_cosine(np.tile(base_vectors[-1], (10_000, 1)), 0.995, rng)
    vectors = np.vstack(
        [
            base_vectors[:-1],
            make_vectors_at_cosine(base_vectors[:100], 0.97, rng),
            cluster,
        ]
    )
    actual = cluster_embeddings(table(spark, enumerate(vectors.tolist()), SCHEMA))
    assert_same_rows(
        actual.groupBy("n_links").count(), [(0, 4900), (1, 200), (9999, 10_000)]
    )
    assert sum(shuffled_counts) < 1000


def test_invalid_vectors_have_no_edges(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    valid_rows = [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    valid_rows += [(None, [2.0, 2.0]), (22, [1.0, 1.0, 0.0]), (None, [-1.0, 0.0])]
    embeddings = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA),
        "n_links",
        "vector",
    )
    expected = [(key, 0, key, True) for key in [*range(len(invalid_vectors)), 22]]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_same_rows(
        cluster_embeddings(embeddings), [*expected, (None, 0, None, False)]
    )


def test_empty_input_has_no_clusters(spark):
    assert cluster_embeddings(table(spark, [], SCHEMA)).isEmpty()
