"""One-permutation MinHash (Li, Owen and Zhang, 2012), vectorized over many sets."""

import numpy as np

from tillwatch.llm.ragged import get_parent_indices

# Limit MinHash values to the number of bits that a double can represent exactly.
MINHASH_BITS = 53
EMPTY_BUCKET = 2**MINHASH_BITS


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection from unsigned 64-bit values to well-distributed hashes."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def compute_bucket_minima(
    hashes: np.ndarray, offsets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return each set's minimum hash per bucket, or ``EMPTY_BUCKET`` if there is none. Supports up to 2,048 buckets.

    The low bits of a hash select its bucket, and the high bits are its value within that bucket.
    """
    minima = np.full((len(offsets) - 1) * n_buckets, EMPTY_BUCKET, np.uint64)
    flat_indices = get_parent_indices(offsets) * n_buckets + (
        hashes % n_buckets
    ).astype(np.int64)
    np.minimum.at(minima, flat_indices, hashes >> (64 - MINHASH_BITS))
    return minima.reshape(-1, n_buckets)
