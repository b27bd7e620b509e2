"""Fuzzy blocking keys for 64-bit fingerprints, based on the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of 4096
codewords. Decoding a word and its one-bit neighbours yields at most six codewords. Two words within
distance 2 always share one of them: the codeword of an intermediate word.
"""

from functools import cache
from itertools import combinations

import numpy as np

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_MAX_NEARBY_CODEWORDS = 6

SEGMENT_BITS = (22, 21, 21)

# A key family specifies the Hamming distance tolerated per segment; None excludes the segment.
KeyFamily = tuple[int | None, ...]


def _rotations(*family: int | None) -> list[KeyFamily]:
    return [family[shift:] + family[:shift] for shift in range(len(family))]


# For each Hamming distance, the families that cover every distribution of differing bits across
# segments. At distance 3, for example, either each segment differs by one bit, or one segment
# matches exactly and the next differs by at most two.
_KEY_FAMILIES = {
    2: _rotations(0, 1, None),
    3: [*_rotations(0, 2, None), (1, 1, 1)],
    5: _rotations(2, 2, None),
    8: _rotations(2, None, None),
}


def key_families(max_distance: int) -> list[KeyFamily]:
    """Return the most selective families that guarantee a shared key within ``max_distance``."""
    if not 0 <= max_distance <= max(_KEY_FAMILIES):
        raise ValueError(f"The bit distance must be from 0 to {max(_KEY_FAMILIES)}")
    return _KEY_FAMILIES[
        min(distance for distance in _KEY_FAMILIES if distance >= max_distance)
    ]


def fuzzy_keys(
    fingerprints: np.ndarray, families: list[KeyFamily]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and blocking keys for the unsigned fingerprints.

    Each key concatenates one value per included segment, so it has at least 33 bits at distance 3.
    """
    segments, remaining = [], fingerprints
    for num_bits in SEGMENT_BITS:
        segments.append((remaining % (1 << num_bits)).astype(np.int64))
        remaining = remaining >> num_bits

    results = []
    for family_idx, family in enumerate(families):
        rows = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprints), np.int64)
        for segment, tolerance in zip(segments, family):
            if tolerance == 0:
                keys = (keys << _WORD_BITS) | segment[rows]
            elif tolerance is not None:
                indices = nearby_codewords(segment, tolerance)[rows]
                row_idx, col_idx = np.nonzero(indices >= 0)
                rows = rows[row_idx]
                keys = (keys[row_idx] << _INDEX_BITS) | indices[row_idx, col_idx]
        results.append((rows, keys * len(families) + family_idx))
    return tuple(map(np.concatenate, zip(*results)))


def nearby_codewords(words: np.ndarray, tolerance: int) -> np.ndarray:
    """Return the indices of each word's nearby codewords, padded with -1.

    Words within ``tolerance`` bits share at least one index. When two words differ by one bit,
    exactly one has odd parity. At a tolerance of 1, only odd-parity words therefore decode their
    neighbours; even-parity words need just their own codeword.
    """
    flip_masks = _flip_masks_by_syndrome()[_syndromes(words)]
    if tolerance == 1:
        flip_masks[np.bitwise_count(words) % 2 == 0, 1:] = -1
    return np.where(flip_masks < 0, -1, (words[:, None] ^ flip_masks) >> _CHECK_BITS)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


@cache
def _flip_masks_by_syndrome() -> np.ndarray:
    """Build per-syndrome XOR masks that map a word to its own codeword, then to its neighbours'."""
    bits = [1 << bit for bit in range(_WORD_BITS)]
    patterns = np.array(
        [sum(subset) for weight in range(4) for subset in combinations(bits, weight)]
    )
    errors = patterns[np.argsort(_syndromes(patterns))]
    flips = np.array([0, *bits])
    flip_masks = flips ^ errors[np.arange(len(errors))[:, None] ^ _syndromes(flips)]
    unique_masks = (list(dict.fromkeys(masks)) for masks in flip_masks.tolist())
    return np.array(
        [masks + [-1] * (_MAX_NEARBY_CODEWORDS - len(masks)) for masks in unique_masks]
    )
