"""L2 normalization and random hyperplane (SimHash) sketches, computed on executors.

A sketch records which side of each of 128 random hyperplanes a vector lies on. Each bit differs
between two vectors with probability angle / pi (Charikar, 2002), so 16 bytes are enough to
distinguish similar vectors from dissimilar ones.
"""

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa

# The two bigint columns that hold a sketch.
SKETCH_COLUMNS = ("signs_low", "signs_high")
SKETCH_SCHEMA = ", ".join(f"{name} long" for name in SKETCH_COLUMNS)

_SKETCH_BITS = 64 * len(SKETCH_COLUMNS)
_FALSE_NEGATIVE_RATE = 1e-7


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, rescaling first so squares cannot overflow or underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def l2_normalize_lists(vectors: pa.Array) -> np.ndarray:
    """Apply ``l2_normalize`` to an Arrow array of equal-length lists."""
    return l2_normalize(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def sketches(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Compute each row's sketch, returned as arrays keyed by ``SKETCH_COLUMNS``."""
    packed_bits = np.packbits(
        vectors @ _random_hyperplanes(vectors.shape[1]) > 0, axis=1
    ).view(np.int64)
    return dict(zip(SKETCH_COLUMNS, packed_bits.T))


def max_sketch_distance(angle: float) -> int:
    """Return the Hamming distance that a pair at this angle exceeds with probability <= 1e-7."""
    p, tail_prob = min(angle / math.pi, 1), 0.0
    for bits in range(_SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(_SKETCH_BITS, bits) * p**bits * (1 - p) ** (_SKETCH_BITS - bits)
        )
        if tail_prob > _FALSE_NEGATIVE_RATE:
            return bits
    return 0


@lru_cache(maxsize=2)
def _random_hyperplanes(length: int) -> np.ndarray:
    return np.random.default_rng([length, _SKETCH_BITS]).standard_normal(
        (length, _SKETCH_BITS)
    )
