"""Represent a slice of texts as flat NumPy arrays of characters or words."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.batches import MAX_SLICE_BYTES, offsets

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_NEWLINE, _SPACE, _TAB, _CARRIAGE_RETURN = b"\n \t\r"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class RunHasher:
    """A 64-bit polynomial rolling hash that uses prefix sums to hash any subarray in O(1) time."""

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        powers, self._inverses = (
            _default_hash_powers()
            if size <= 2 * MAX_SLICE_BYTES
            else _hash_powers(size)
        )
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(values * powers[: size - 1], out=self._sums[1:])

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        sums = (self._sums[stops] - self._sums[starts]) * self._inverses[starts]
        return mix64(sums + ((stops - starts).astype(np.uint64) << 32))

    def windows(self, size: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``size`` values."""
        sums = self._sums[size:] - self._sums[:-size]
        return mix64(sums * self._inverses[: len(sums)])


@dataclass(frozen=True)
class Words:
    """Ordered word hashes for a slice of texts, split on ASCII whitespace with A-Z lowercased."""

    hashes: np.ndarray
    # Word offsets at which each text and each line starts. Both arrays end with the total count.
    text_bounds: np.ndarray
    line_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        joined = b"\n".join([b"", *texts.cast(pa.binary()).to_pylist(), b""]).lower()
        data = np.frombuffer(joined, np.uint8)
        is_whitespace = (data == _SPACE) | ((data >= _TAB) & (data <= _CARRIAGE_RETURN))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = boundaries[::2].copy()
        stops = boundaries[1::2]
        text_starts = offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(
            RunHasher(data).spans(starts, stops),
            np.searchsorted(starts, text_starts),
            np.searchsorted(starts, np.flatnonzero(data == _NEWLINE)),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.text_bounds) - 1), np.diff(self.text_bounds)
        )


def map_characters(text: str, func: Callable[[str], int], dtype: type) -> np.ndarray:
    """Map ``func`` over the characters of ``text``, calling it once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    unique_code_points = np.flatnonzero(counts)
    lookup[unique_code_points] = [
        func(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup[code_points]


def _hash_powers(size: int) -> tuple[np.ndarray, ...]:
    """Return the first ``size`` powers of the hash base and of its inverse, modulo 2^64."""
    return tuple(
        np.cumprod(np.full(size, n, np.uint64))
        for n in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


@cache
def _default_hash_powers() -> tuple[np.ndarray, ...]:
    return _hash_powers(2 * MAX_SLICE_BYTES)
