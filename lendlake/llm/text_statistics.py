"""Text quality features that separate prose from noise in any language with delimited words."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.batches import find_run_starts
from lendlake.llm.text_arrays import RunHasher, Words, map_characters

STATISTICS = (
    "words",
    "word_length",
    "lower_case",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "commonest_word",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
)

_CHAR_CLASSES = _SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)
_PROSE_PUNCTUATION = frozenset(".,;:?'\"()-–—‘’“”«»¿。、，")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``STATISTICS``.

    Lengths are log-transformed and ratios use the arcsine square root transform, which brings both
    closer to a normal distribution.
    """
    num_texts = len(texts)
    char_classes = map_characters("".join(texts.to_pylist()), _classify_char, np.uint8)
    bin_ids = (
        np.repeat(
            np.arange(num_texts) * len(_CHAR_CLASSES), pc.utf8_length(texts).to_numpy()
        )
        + char_classes
    )
    class_counts = np.bincount(
        bin_ids, minlength=num_texts * len(_CHAR_CLASSES)
    ).reshape(num_texts, -1)[:, _LOWER:]
    char_counts = class_counts.sum(axis=1)

    words = Words.of(texts)
    text_ids = words.owners()
    word_counts = np.diff(words.text_bounds)
    hasher = RunHasher(words.hashes)
    word_repeats, max_repeats = _count_duplicates(text_ids, words.hashes, num_texts)
    same_text = text_ids[1:] == text_ids[:-1]
    bigram_repeats, _ = _count_duplicates(
        text_ids[1:][same_text], hasher.windows(2)[same_text], num_texts
    )
    bounds = np.unique(words.line_bounds)
    line_text_ids = text_ids[bounds[:-1]]
    line_repeats, _ = _count_duplicates(
        line_text_ids, hasher.spans(bounds[:-1], bounds[1:]), num_texts
    )

    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(char_counts / np.maximum(word_counts, 1)),
            _arcsine_ratio(class_counts, char_counts[:, None]),
            _arcsine_ratio(max_repeats, word_counts),
            _arcsine_ratio(word_repeats, word_counts),
            _arcsine_ratio(bigram_repeats, word_counts),
            _arcsine_ratio(
                line_repeats, np.bincount(line_text_ids, minlength=num_texts)
            ),
        ]
    )


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    category = unicodedata.category(character)[0]
    if category in "LM":
        return _UPPER if character.isupper() else _LOWER
    if category == "N":
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))


def _count_duplicates(
    text_ids: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeat occurrences per text, both in total and for the most frequent hash."""
    keys = np.sort((text_ids << 48) | (hashes >> 16).astype(np.int64))
    starts = find_run_starts(keys)
    run_text_ids = keys[starts] >> 48
    repeats = np.diff(starts, append=len(keys)) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    return np.bincount(run_text_ids, repeats, num_texts), max_repeats
