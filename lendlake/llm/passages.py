"""Split texts into passages for substring deduplication and compute their MinHash LSH buckets.

There are two passage types. A *paragraph* is a line with at least ``min_words`` words and is
matched approximately. A *window* is any sequence of exactly that many words, which detects text
copied into the middle of a paragraph or spread over short lines. Adjacent windows usually share a
MinHash, so they are merged into a *span* and processed as a single passage.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lendlake.llm.batches import offsets, concat_ranges, find_run_starts
from lendlake.llm.text_arrays import RunHasher, Words, mix64

_MAX_MINHASHES = 64


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting duplicate passages.

    A passage has at least ``min_words`` words. Paragraphs match when the Jaccard similarity of
    their shingles is at least ``similarity``; at that threshold they share an LSH bucket with
    probability at least ``recall``. Identical windows always share a bucket.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.995

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("A shingle needs from 1 to min_words words")
        if not (0 < self.similarity < 1 and 0 < self.recall < 1):
            raise ValueError("The similarity and the recall must lie between 0 and 1")

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the longest bands that meet the target recall."""

        def required_bands(rows_per_band: int) -> int:
            return math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.similarity**rows_per_band))
            )

        feasible_rows = (
            n
            for n in range(1, _MAX_MINHASHES)
            if n * required_bands(n) <= _MAX_MINHASHES
        )
        rows_per_band = max(feasible_rows, default=1)
        return required_bands(rows_per_band), rows_per_band


@dataclass(frozen=True)
class Passages:
    """Passages of one type, stored as word offsets into a slice of texts."""

    is_paragraph: bool
    starts: np.ndarray
    stops: np.ndarray
    # LSH bucket keys, with one row per passage and one column per band.
    buckets: np.ndarray
    # Size of the word n-grams used to verify candidate matches.
    run_words: int


class TextSlice:
    """A slice of texts, tokenized into words and split into passages."""

    def __init__(self, texts: pa.Array, config: MatchConfig):
        self.words = Words.of(texts)
        self.owners = self.words.owners()
        self.runs = RunHasher(self.words.hashes)
        self.passages = (self._paragraphs(config), self._stretches(config.min_words))

    def _paragraphs(self, config: MatchConfig) -> Passages:
        bounds = self.words.line_bounds
        size = config.shingle_words
        long_enough = np.diff(bounds) >= config.min_words
        starts = bounds[:-1][long_enough]
        stops = bounds[1:][long_enough]
        shingles = self.runs.windows(size)[
            concat_ranges(starts, stops - size + 1)
        ].astype(np.uint32)
        shingle_offsets = offsets(stops - starts - size + 1)[:-1]

        num_bands, rows_per_band = config.banding()
        seeds = mix64(
            np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)
        ).reshape(num_bands, rows_per_band)
        buckets = np.empty((len(starts), num_bands), np.uint64)
        for band, band_seeds in enumerate(seeds):
            keys = np.full(len(starts), band_seeds[0])
            for multiplier in band_seeds.astype(np.uint32) | 1:
                keys = mix64(
                    keys + np.minimum.reduceat(shingles * multiplier, shingle_offsets)
                )
            buckets[:, band] = keys
        return Passages(True, starts, stops, buckets.view(np.int64), size)

    def _stretches(self, size: int) -> Passages:
        """Merge adjacent windows with the same MinHash into spans.

        Each window has a single band: its MinHash over shingles of half the window length.
        A span contains at most ``size`` windows, so any two of them overlap.
        """
        shingle_size = (size + 1) // 2
        minhashes = _sliding_minima(
            self.runs.windows(shingle_size), size - shingle_size + 1
        )
        positions = np.flatnonzero(
            self.owners[: len(minhashes)] == self.owners[size - 1 :]
        )
        run_starts = find_run_starts(minhashes[positions], self.owners[positions])
        run_lengths = np.diff(run_starts, append=len(positions))
        num_spans = -(-run_lengths // size)
        starts = np.repeat(positions[run_starts], num_spans) + size * concat_ranges(
            np.zeros_like(num_spans), num_spans
        )
        stops = (
            np.minimum(
                starts + size, np.repeat(positions[run_starts] + run_lengths, num_spans)
            )
            + size
            - 1
        )
        return Passages(
            False, starts, stops, minhashes[starts, None].view(np.int64), size
        )


def _sliding_minima(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
