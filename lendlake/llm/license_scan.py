"""Detect licenses by comparing texts with templates using the Dice coefficient of word bigrams.

Two multisets can reach a coefficient ``t`` only if the smaller is at least ``t / (2 - t)`` times
the size of the larger. This bound first prunes templates with too little overlap, which for most
texts is all of them, and then prunes spans that are too short or too long.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import map_texts
from lendlake.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate

# A word is a run of letters or a number such as 2.1; "v3" is two words.
_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_BOUNDARY_PATTERN = re.compile(r"[\n()<>]|[.!?;:]\s")
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
_CANONICAL_SPELLINGS |= {f"{major}.0": str(major) for major in range(10)}
_EPSILON = 1e-9

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "score": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
_MATCHES_DDL = "array<struct<license: string, terms: string, score: double, start: long, stop: long>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add ``license_matches``, the distinct ``licenses`` and the strictest ``license_terms``.

    Every span of whole lines and sentences is a candidate, so a notice is detected anywhere in a
    long text, regardless of line wrapping. Case, punctuation and comment markers are ignored. Each
    match contains the ``license``, ``terms``, Dice ``score``, and ``start`` and ``stop`` character
    offsets. When matches overlap, the highest-scoring one is kept; ties go to the longer match,
    then to the stricter terms.

    Texts that are null, empty or contain no license get empty arrays and null terms. Rows are
    scanned independently, with no shuffle. Existing columns with the output names are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    matcher = _TemplateMatcher(templates, threshold)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(matcher.matches, texts.to_pylist()), pa.list_(_MATCH_TYPE))

    matches = F.col("license_matches")
    strictest_first = (
        F.when(F.array_contains(matches["terms"], t), t) for t in reversed(TERMS)
    )
    summary_cols = {
        "licenses": F.array_sort(F.array_distinct(matches["license"])),
        "license_terms": F.coalesce(*strictest_first),
    }
    scanned = docs.withColumn(
        "license_matches", map_texts(F.col(text_col), scan_batch, _MATCHES_DDL)
    )
    return scanned.withColumns(summary_cols)


def _lower_preserving_length(text: str) -> str:
    """Lowercase text, preserving its length. Only dotted capital I would expand to two characters."""
    return text.replace("İ", "i").lower()


def _tokenize(text: str) -> list[str]:
    words = _WORD_PATTERN.findall(_lower_preserving_length(text))
    return list(map(_CANONICAL_SPELLINGS.get, words, words))


class _TemplateMatcher:
    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        self._templates = templates
        self._bags = [
            Counter(pairwise(_tokenize(template.text))) for template in templates
        ]
        self._sizes = [bag.total() for bag in self._bags]
        self._threshold = threshold
        self._least_share = threshold / (2 - threshold) - _EPSILON
        self._holders = defaultdict(dict)
        for template_idx, bag in enumerate(self._bags):
            for bigram, count in bag.items():
                self._holders[bigram][template_idx] = count
        self._known = frozenset(self._holders)

    def matches(self, text: str) -> list[dict]:
        words = _tokenize(text)
        overlaps = Counter()
        for bigram in self._known.intersection(pairwise(words)):
            overlaps.update(self._holders[bigram])
        candidates = [
            i
            for i, overlap in overlaps.items()
            if overlap >= self._least_share * self._sizes[i]
        ]
        return self._best_spans(text, words, candidates) if candidates else []

    def _best_spans(
        self, text: str, words: list[str], candidates: list[int]
    ) -> list[dict]:
        char_starts, char_stops = zip(
            *(
                word.span()
                for word in _WORD_PATTERN.finditer(_lower_preserving_length(text))
            )
        )
        inner_boundaries = (
            bisect_left(char_starts, sep.end())
            for sep in _BOUNDARY_PATTERN.finditer(text)
        )
        boundaries = sorted({0, len(words), *inner_boundaries})
        bigrams = list(pairwise(words))
        scored_spans = [
            (
                -score,
                start - stop,
                -TERMS.index(self._templates[i].terms),
                i,
                start,
                stop,
            )
            for i in candidates
            for score, start, stop in self._spans(bigrams, boundaries, i)
        ]
        covered, selected = bytearray(len(words)), []
        for neg_score, _, _, template_idx, start, stop in sorted(scored_spans):
            if not any(covered[start:stop]):
                covered[start:stop] = b"\1" * (stop - start)
                template = self._templates[template_idx]
                values = (
                    template.license,
                    template.terms,
                    -neg_score,
                    char_starts[start],
                    char_stops[stop - 1],
                )
                selected.append(dict(zip(_MATCH_TYPE.names, values)))
        return sorted(selected, key=lambda match: match["start"])

    def _spans(
        self, bigrams: list, boundaries: list[int], template_idx: int
    ) -> Iterator[tuple]:
        """Yield the score and start/stop (exclusive) word indices of each span matching a template."""
        bag = self._bags[template_idx]
        size = self._sizes[template_idx]
        hits = [pos for pos, bigram in enumerate(bigrams) if bigram in bag]
        min_length = size * self._least_share
        max_length = size / self._least_share
        for start in boundaries:
            for stop_idx in range(
                bisect_left(boundaries, start + min_length + 1), len(boundaries)
            ):
                length = boundaries[stop_idx] - start - 1
                if length > max_length:
                    break
                span_hits = hits[
                    bisect_left(hits, start) : bisect_left(hits, start + length)
                ]
                if len(span_hits) >= min_length:
                    overlap = (Counter(bigrams[pos] for pos in span_hits) & bag).total()
                    if (score := 2 * overlap / (size + length)) >= self._threshold:
                        yield score, start, boundaries[stop_idx]
