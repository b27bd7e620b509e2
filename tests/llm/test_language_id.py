import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm.language_id import (
    fit_language_model,
    identify_languages,
    ngram_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    records,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": "ba ke li mo nu", "bb": "ba ke zü sch ör", "cc": "да не ко ли ми"}


def generate_text(language: str, seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (n, generate_text(language, n, 60), language)
        for n, language in enumerate(list(SYLLABLES) * 10)
    ]
    invalid_rows = [
        (None, None, "aa"),
        (50, "123", "dd"),
        (51, generate_text("aa", 51, 60), None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            table(spark, training_rows + invalid_rows, SCHEMA), "language", "count"
        )
    )


def test_sparse_ngram_counts_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["Abab, ABAB... ba"]
    rows, _, counts = ngram_counts(pa.array(texts), 3)
    for row, text in enumerate(texts):
        letters = "".join(
            char.lower()[0] if char.isalpha() else " " for char in f" {text} "
        )
        normalized = re.sub(" +", " ", letters) if letters.strip() else ""
        ngrams = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(counts[rows == row]) == sorted(ngrams.values())


def test_fit_ignores_languages_without_alphabetic_text(model):
    assert model.languages == ("aa", "bb", "cc")
    assert np.exp(model.log_priors) == pytest.approx([1 / 3] * 3)


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (n, generate_text(language, 100 + n, 12), language)
        for n, language in enumerate(list(SYLLABLES) * 20)
    ]
    rows.append(
        (
            None,
            f"{generate_text('aa', 1, 20_000)} {generate_text('bb', 2, 200_000)}",
            "bb",
        )
    )
    docs = with_conflicting_columns(table(spark, rows + rows[:2], SCHEMA), "lang_pred")
    predictions = records(identify_languages(docs, model))
    assert len(predictions) == len(rows) + 2
    assert all(
        row["lang_pred"] == row["lang"] and 0.9 < row["lang_score"] <= 1
        for row in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    for row in records(
        identify_languages(table(spark, enumerate(EDGE_CASE_TEXTS)), model)
    ):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter == (row["lang_score"] > 0)


def test_breaks_ties_alphabetically(spark):
    docs = table(spark, [(1, "same", "yy"), (2, "same", "xx")], SCHEMA)
    predictions = identify_languages(docs, fit_language_model(docs))
    assert {(row["lang_pred"], row["lang_score"]) for row in records(predictions)} == {
        ("xx", 0.5)
    }


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = table(spark, [], SCHEMA)
    assert identify_languages(empty_df, model).isEmpty()
    [row] = records(
        identify_languages(table(spark, [(1, "word")]), fit_language_model(empty_df))
    )
    assert (row["lang_pred"], row["lang_score"]) == ("und", 0)


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 256"):
        fit_language_model(table(spark, [(n, "a", str(n)) for n in range(257)], SCHEMA))
