"""HyperMinHash sketches (Yu and Weber, 2017), vectorized over many sets.

Each of 256 buckets stores its minimum hash in floating-point form in a 16-bit register: six bits count the leading
zeros and ten hold the mantissa. This takes a quarter of the space of plain MinHash, for sets of any size.
"""

import numpy as np

from tillwatch.llm.hashing import (
    MINHASH_BITS,
    EMPTY_BUCKET,
    compute_bucket_minima,
    splitmix64,
)

NUM_BUCKETS = 256
REGISTER, MANTISSA_BITS, EMPTY = "<u2", 10, 0

# A pair is pruned without verification only if its estimate is this many standard errors below the threshold.
PRUNING_STANDARD_ERRORS = 5.5


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers for each set of uniformly distributed 64-bit hashes."""
    minima = compute_bucket_minima(hashes, offsets, NUM_BUCKETS)
    fraction, exponent = np.frexp(np.maximum(minima, 1).astype(np.float64))
    leading_zeros = MINHASH_BITS - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return np.where(
        minima == EMPTY_BUCKET, EMPTY, (leading_zeros + 1) << MANTISSA_BITS | mantissa
    ).astype(REGISTER)


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band, in registers, whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    valid_widths = (
        width
        for width in range(1, NUM_BUCKETS + 1)
        if (1 - similarity**width) ** (NUM_BUCKETS // width) <= miss_rate
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit LSH key per band of ``width`` registers in each sketch. The sets must be non-empty."""
    n_bands = NUM_BUCKETS // width
    bands = _densify(registers)[:, : n_bands * width].reshape(
        len(registers), n_bands, width
    )
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for index in range(width):
        keys = splitmix64(keys ^ bands[:, :, index])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own probe sequence (Shrivastava, 2017).

    Without this, all small sets would collide on their empty bands. Each value is tagged with its source bucket.
    """
    probes = (
        splitmix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
        .reshape(NUM_BUCKETS, NUM_BUCKETS)
        .argsort(axis=0)
    )
    source_buckets = np.tile(
        np.arange(NUM_BUCKETS, dtype=np.uint32), (len(registers), 1)
    )
    rows, buckets = np.nonzero(registers == EMPTY)
    for probe in probes:
        source_buckets[rows, buckets] = probe[buckets]
        still_empty = registers[rows, probe[buckets]] == EMPTY
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    return source_buckets << 16 | np.take_along_axis(registers, source_buckets, axis=1)


def estimate_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Estimate how many registers collide between two disjoint sets of these sizes due to limited register precision.

    A bucket's minimum is exponentially distributed, with rate equal to the items per bucket. For each leading-zero
    count, the product of the two densities is integrated over that octave and multiplied by its mantissa step.
    """
    left_rate, right_rate = (
        np.asarray(size, np.float64)[..., None] / NUM_BUCKETS
        for size in (left_size, right_size)
    )
    octaves = 0.5 ** np.arange(1, MINHASH_BITS + 1)
    total_rate = np.maximum(left_rate + right_rate, 1 / NUM_BUCKETS)
    overlap = (
        left_rate
        * right_rate
        / total_rate
        * (np.exp(-total_rate * octaves) - np.exp(-2 * total_rate * octaves))
    )
    return NUM_BUCKETS * (overlap * octaves / 2**MANTISSA_BITS).sum(axis=-1)


def estimate_jaccard(
    left: np.ndarray, left_size: np.ndarray, right: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and the number of buckets it is based on."""
    n_occupied = np.maximum(np.count_nonzero(left | right, axis=-1), 1)
    n_matches = np.count_nonzero((left == right) & (left != EMPTY), axis=-1)
    return (
        np.maximum(n_matches - estimate_collisions(left_size, right_size), 0)
        / n_occupied,
        n_occupied,
    )


def may_meet_threshold(
    threshold: float,
    left: np.ndarray,
    left_size: np.ndarray,
    right: np.ndarray,
    right_size: np.ndarray,
) -> np.ndarray:
    """Return whether each sketch pair's Jaccard similarity could reach ``threshold``, allowing for estimation error."""
    estimate, n_occupied = estimate_jaccard(left, left_size, right, right_size)
    standard_error = np.sqrt(threshold * (1 - threshold) / n_occupied)
    return (
        estimate + 1 / n_occupied
        >= threshold - PRUNING_STANDARD_ERRORS * standard_error
    )
