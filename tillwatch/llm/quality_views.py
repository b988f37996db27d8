"""Two disjoint feature views of a document, for co-training.

The *content* view covers character frequencies, word frequencies and repetition. The *metadata* view covers page
properties that a crawler knows without interpreting the text: source, language, length, layout and compression
ratio. Each view is a fixed-length float16 vector packed into one binary value.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.hashing import splitmix64
from tillwatch.llm.ragged import get_list_offsets, get_parent_indices
from tillwatch.llm.texts import (
    block_slices,
    pack_rows,
    to_byte_buffer,
    split_words,
    unpack_rows,
    sanitize_text,
)

CHARACTERS = 129
WORD_BUCKETS = 256
REPETITION_MEASURES = 3
SOURCE_BUCKETS, LANGUAGE_BUCKETS = 64, 16

# Each layout metric is log2-transformed, then encoded over NUM_KNOTS knots spanning its range below.
NUM_KNOTS = 12
LAYOUT_RANGES = {
    "declared length": (3, 20),
    "lines": (0, 11),
    "mean line": (2, 13),
    "longest line": (2, 13),
    "bytes per space": (1.5, 4),
    "packing": (-0.5, 5),
}

VIEW_DIMENSIONS = {
    "content": CHARACTERS + WORD_BUCKETS + REPETITION_MEASURES * NUM_KNOTS,
    "metadata": SOURCE_BUCKETS + LANGUAGE_BUCKETS + len(LAYOUT_RANGES) * NUM_KNOTS,
}
VIEWS, VALUE = tuple(VIEW_DIMENSIONS), "<f2"

# Limit the text bytes per batch, since counting characters uses 30 times the input size in memory.
FEATURE_BATCH_SIZE = 2**20


def document_views() -> Column:
    """Build a struct of both feature views and ``has_words`` from ``text``, ``source``, ``lang`` and ``n_chars``.

    A null source or language is treated as its own category. A null ``n_chars`` falls back to the text length.
    """
    extract_views_udf = F.arrow_udf(
        _extract_views, "content binary, metadata binary, has_words boolean"
    )
    return extract_views_udf(
        sanitize_text(),
        F.pmod(F.xxhash64("source"), F.lit(SOURCE_BUCKETS)),
        F.pmod(F.xxhash64("lang"), F.lit(LANGUAGE_BUCKETS)),
        F.coalesce(F.col("n_chars").cast("long"), F.length(sanitize_text())),
    )


def unpack_view_matrix(packed: pa.Array, view: str) -> np.ndarray:
    """Unpack one view into a float32 feature matrix with one row per document."""
    return unpack_rows(packed, VALUE, VIEW_DIMENSIONS[view]).astype(np.float32)


def _extract_views(
    texts: pa.Array, sources: pa.Array, languages: pa.Array, lengths: pa.Array
) -> pa.Array:
    content, metadata = (
        np.zeros((len(texts), dim), VALUE) for dim in VIEW_DIMENSIONS.values()
    )
    has_words = np.zeros(len(texts), bool)
    for rows in block_slices(to_byte_buffer(texts)[1], FEATURE_BATCH_SIZE):
        content[rows], has_words[rows] = _extract_content_features(texts[rows])
        source, language, length = (
            column[rows].to_numpy() for column in (sources, languages, lengths)
        )
        one_hot_features = [
            np.eye(SOURCE_BUCKETS)[source],
            np.eye(LANGUAGE_BUCKETS)[language],
        ]
        metadata[rows] = np.hstack([*one_hot_features, _layout(texts[rows], length)])
    return pa.StructArray.from_arrays(
        [pack_rows(content), pack_rows(metadata), has_words], [*VIEWS, "has_words"]
    )


def _extract_content_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    words = split_words(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    same_text = text_indices[1:] == text_indices[:-1]
    bigram_text_indices = text_indices[1:][same_text]
    bigram_hashes = (splitmix64(hashes[1:]) ^ hashes[:-1])[same_text]
    repetition_counts = [
        _count_duplicate_hashes(hashes, text_indices, len(texts)),
        _count_duplicate_hashes(bigram_hashes, bigram_text_indices, len(texts)),
        np.bincount(
            bigram_text_indices, (hashes[1:] == hashes[:-1])[same_text], len(texts)
        ),
    ]
    features = [
        _sqrt_frequencies(np.minimum(data, CHARACTERS - 1), offsets, CHARACTERS),
        _sqrt_frequencies(
            (hashes % WORD_BUCKETS).astype(np.int64), words.bounds, WORD_BUCKETS
        ),
        *(
            _encode_piecewise_linear(count / np.maximum(word_counts, 1), 0, 1)
            for count in repetition_counts
        ),
    ]
    return np.hstack(features), word_counts > 0


def _layout(texts: pa.Array, declared_lengths: np.ndarray) -> np.ndarray:
    sizes = np.diff(to_byte_buffer(texts)[1]) + 1
    lines = pc.split_pattern(texts, "\n")
    line_offsets = get_list_offsets(lines)
    metrics = {
        "declared length": np.maximum(declared_lengths, 1),
        "lines": np.diff(line_offsets),
        "mean line": sizes / np.diff(line_offsets),
        "longest line": np.maximum.reduceat(
            pc.binary_length(lines.flatten()).to_numpy(), line_offsets[:-1]
        )
        + 1,
        "bytes per space": sizes / (pc.count_substring(texts, " ").to_numpy() + 1),
        "packing": sizes
        / np.array([len(zlib.compress(text.as_buffer(), 1)) for text in texts]),
    }
    return np.hstack(
        [
            _encode_piecewise_linear(np.log2(metrics[name]), *limits)
            for name, limits in LAYOUT_RANGES.items()
        ]
    )


def _sqrt_frequencies(
    bucket_ids: np.ndarray, offsets: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the square roots of each text's relative bucket frequencies, a unit vector that upweights rare buckets."""
    counts = np.bincount(
        get_parent_indices(offsets) * num_buckets + bucket_ids,
        minlength=(len(offsets) - 1) * num_buckets,
    ).reshape(-1, num_buckets)
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _count_duplicate_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, texts: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    keys = np.sort(text_indices << 32 | (hashes >> 32).astype(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=texts)


def _encode_piecewise_linear(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Encode each value as interpolation weights on its two nearest knots, so a linear model can fit nonlinear effects."""
    position = np.clip((values - low) / (high - low), 0, 1) * (NUM_KNOTS - 1)
    return np.maximum(1 - np.abs(position[:, None] - np.arange(NUM_KNOTS)), 0)
