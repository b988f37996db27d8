"""Build per-document sets of word shingles as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwatch.llm.hashing import splitmix64
from tillwatch.llm.ragged import lengths_to_offsets, concat_ranges
from tillwatch.llm.texts import split_words


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes as a flat array plus per-text offsets.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text's shingle doesn't include words from the next one.
    text_starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.codes) + shingle_size * len(texts), np.uint64)
    padded_hashes[concat_ranges(text_starts, word_counts)] = words.hashes()

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    shingle_starts = concat_ranges(text_starts, shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for word_index in range(shingle_size):
        hashes = splitmix64(hashes ^ padded_hashes[shingle_starts + word_index])

    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
