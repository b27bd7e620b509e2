import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm.quality_classifier import fit_quality_model, score_quality
from lendlake.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    records,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_example(seed: int) -> tuple[int, str, int]:
    """Build a labelled example: prose for even seeds, one of three corruptions for odd seeds."""
    words = generate_words(seed, 40 + seed % 97)
    corrupted = [
        [f"{word}###" for word in words],
        [word.upper() for word in words],
        words[:3] * 30,
    ]
    return seed, " ".join(corrupted[seed % 3] if seed % 2 else words), 1 - seed % 2


TRAINING_EXAMPLES = [make_example(seed) for seed in range(120)]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        table(spark, [row[:2] for row in TRAINING_EXAMPLES]), "quality", "label", "key"
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    label_rows = [(key, quality) for key, _, quality in TRAINING_EXAMPLES]
    ignored_rows = [(None, 1), (0, None), (1, 7), (999, 0), *label_rows[:9]]
    labels = table(spark, label_rows + ignored_rows, LABEL_SCHEMA)
    return fit_quality_model(docs, labels, pooling=0.5, shrinkage=0.1)


def test_computes_statistics_for_short_text():
    actual = dict(
        zip(STATISTICS, text_statistics(pa.array(["", "Ab 1#\nab 1#\nc."]))[1])
    )
    assert np.expm1([actual.pop("words"), actual.pop("word_length")]) == pytest.approx(
        [5, 2]
    )
    expected_ratios = [0.4, 0.1, 0.2, 0.1, 0.2, 1 / 5, 2 / 5, 1 / 5, 1 / 3]
    assert np.sin(list(actual.values())) ** 2 == pytest.approx(expected_ratios)


def test_log_density_matches_regularized_gaussian_formula(model):
    features = text_statistics(pa.array(text for _, text, _ in TRAINING_EXAMPLES))
    class_features = [features[1::2], features[::2]]
    class_covariances = [np.cov(rows.T, bias=True) for rows in class_features]
    shrinkage_target = np.diag(np.maximum(features.var(axis=0), 0.05**2))
    for rows, covariance, density in zip(
        class_features, class_covariances, (model.poor, model.good)
    ):
        shrunk_cov = (
            0.9 * (covariance + np.mean(class_covariances, axis=0)) / 2
            + 0.1 * shrinkage_target
        )
        deviations = features - rows.mean(axis=0)
        distances = np.sum(
            deviations * np.linalg.solve(shrunk_cov, deviations.T).T, axis=1
        )
        expected = np.log(0.5) - (np.linalg.slogdet(shrunk_cov)[1] + distances) / 2
        assert density.log_density(features) == pytest.approx(expected)


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [make_example(seed) for seed in range(200, 300)]
    rows.append((None, " ".join(generate_words(1, 5_000) + ["SPAM###"] * 200_000), 0))
    docs = table(spark, rows + rows[:2], "doc_id long, text string, quality int")
    scored = records(
        score_quality(with_conflicting_columns(docs, "quality_score"), model)
    )
    assert len(scored) == len(rows) + 2
    assert all((row["quality_score"] >= 0.7) == row["quality"] for row in scored)


def test_edge_cases_get_valid_probabilities_and_null_scores_as_empty(spark, model):
    scored = records(score_quality(table(spark, enumerate(EDGE_CASE_TEXTS)), model))
    scores = {row["text"]: row["quality_score"] for row in scored}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    assert score_quality(table(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("good", "bound", "score"), [(0, 9, 1 / 2), (8, 9, 9 / 10), (8, 2, 3 / 4)]
)
def test_single_class_model_predicts_smoothed_prior(spark, docs, good, bound, score):
    labels = table(spark, [(key, 1) for key in range(good)], LABEL_SCHEMA)
    model = fit_quality_model(docs, labels, max_labels=bound)
    assert model.probabilities(text_statistics(pa.array(["", "a b"]))) == pytest.approx(
        [score] * 2
    )
