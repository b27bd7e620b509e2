import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendlake.llm.passages import MatchConfig, TextSlice
from lendlake.llm.substring_dedup import pairwise_jaccard, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_components,
    generate_words,
    records,
    table,
    with_conflicting_columns,
    words_of,
)


def line(seed: int, num_words: int) -> str:
    return " ".join(f"w{seed}.{i}é" for i in range(num_words))


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "edit" if i in positions else word for i, word in enumerate(text.split())
    )


def reference_substring_dedup(texts: dict[int, str]) -> dict[int, list[str]]:
    """Deduplicate by brute force over all windows and paragraph pairs; return the remaining words."""
    removed_positions = defaultdict(set)
    first_seen = {}
    paragraphs = {}
    for key, text in sorted(texts.items()):
        words, start = words_of(text), 0
        for i in range(len(words) - 49):
            if first_seen.setdefault(tuple(words[i : i + 50]), key) < key:
                removed_positions[key].update(range(i, i + 50))
        for paragraph_words in map(words_of, text.split("\n")):
            if len(paragraph_words) >= 50:
                shingles = {
                    tuple(paragraph_words[i : i + 5])
                    for i in range(len(paragraph_words) - 4)
                }
                paragraphs[key, start, start + len(paragraph_words)] = shingles
            start += len(paragraph_words)
    pairs = combinations(paragraphs.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if len(x & y) / len(x | y) >= 0.8]
    for (key, start, stop), (canonical_key, _, _) in reference_components(
        paragraphs, edges
    ).items():
        removed_positions[key].update(range(start, stop) if canonical_key < key else ())
    return {
        key: [
            word
            for i, word in enumerate(words_of(text))
            if i not in removed_positions[key]
        ]
        for key, text in texts.items()
    }


PASSAGE = line(1, 50)
SHORT = line(2, 49)
PARAGRAPH = line(3, 90)
LONG = line(4, 150_000)
# Case name -> (doc_id, input text, expected text). An ellipsis means the text is unchanged.
CASES = {
    "first holder": (1, f"{PASSAGE}\n{SHORT}\n{PARAGRAPH}", ...),
    "inside a paragraph": (2, f"{line(6, 20)} {PASSAGE} after", f"{line(6, 20)} after"),
    "a line of its own": (3, f"above\n{PASSAGE}\nbelow", "above\nbelow"),
    "wrapped and in capitals": (
        4,
        PASSAGE.replace(" ", "\r\n").replace("w", "W") + " end",
        "end",
    ),
    "one word too short": (5, f"start {SHORT} stop", ...),
    "nearly the paragraph": (6, f"title\n{replace_words(PARAGRAPH, 45)}", "title"),
    "linked through a near copy": (8, replace_words(PARAGRAPH, 45, 10), ""),
    "repeated in one text": (9, f"{line(5, 60)}\n{line(5, 60)}", ...),
    "repeated row": (9, f"{line(5, 60)}\n{line(5, 60)}", ...),
    "same key, other text": (2, f"{PASSAGE} {line(7, 20)} {PASSAGE}", line(7, 20)),
    "no key": (None, PASSAGE, ...),
    "end of a very long text": (10, f"{LONG} {PASSAGE}", LONG),
    **{f"odd text {i}": (20 + i, text, ...) for i, text in enumerate(EDGE_CASE_TEXTS)},
}


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [(key, text, case) for case, (key, text, _) in CASES.items()]
    docs = table(spark, rows, "doc_id long, text string, case string")
    actual = records(
        remove_repeated_passages(
            with_conflicting_columns(docs, "doc", "spans", "removed_spans")
        )
    )
    assert len(actual) == len(CASES)
    return {row["case"]: row for row in actual}


@pytest.mark.parametrize("case", CASES)
def test_removes_expected_passages(cleaned, case):
    _, text, expected = CASES[case]
    row = cleaned[case]
    assert row["text"] == (text if expected is ... else expected)
    assert row["n_removed_words"] == len(words_of(text)) - len(words_of(row["text"]))
    for span in reversed(row["removed_spans"]):
        text = text[: span["start"]] + text[span["stop"] :]
    assert (text, row["spans"]) == (row["text"], "extra")


def test_overlapping_passage_removal_matches_brute_force(scattered):
    rng = random.Random(1)
    source = generate_words(0, 400)
    texts = {}
    for key in range(90):
        start = rng.randrange(300)
        words = generate_words(key + 1, 70)
        position = rng.randrange(70)
        words[position:position] = source[start : start + rng.randint(40, 100)]
        variant = replace_words(
            line(key % 3, 80), *rng.sample(range(80), rng.randint(0, 3))
        )
        texts[key] = "\n".join(
            [" ".join(words), variant, "tick tock " * rng.randrange(90)]
        )
    actual = records(remove_repeated_passages(table(scattered, texts.items())))
    assert {
        row["doc_id"]: words_of(row["text"]) for row in actual
    } == reference_substring_dedup(texts)


def test_paragraphs_at_threshold_meet_target_lsh_collision_rate():
    texts = [line(seed, 94) for seed in range(2000)]
    original_buckets, edited_buckets = (
        TextSlice(pa.array(batch), MatchConfig()).passages[0].buckets
        for batch in (texts, [replace_words(text, 30, 60) for text in texts])
    )
    assert (original_buckets == edited_buckets).any(axis=1).mean() >= 0.99
    assert not (original_buckets[1:] == edited_buckets[:-1]).any()


@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=6))
def test_pairwise_jaccard_matches_python_sets(sets):
    arrays = np.fromiter((np.array(list(values)) for values in sets), object)
    expected = np.array([[len(a & b) / len(a | b) for b in sets] for a in sets])
    assert (pairwise_jaccard(arrays[:1], arrays[1:]) == expected[:1, 1:]).all()
    assert (pairwise_jaccard(arrays, arrays) == expected).all()


def test_empty_input_returns_empty_output(spark):
    cleaned = remove_repeated_passages(table(spark, []))
    assert cleaned.columns == ["doc_id", "text", "n_removed_words", "removed_spans"]
    assert cleaned.isEmpty()
