"""Utilities for processing document text as NumPy arrays inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.ragged import lengths_to_offsets, get_parent_indices

# Temporary arrays use roughly 20 times the memory of the input text, so batches are processed in blocks.
BLOCK_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lookup tables for the bytes that count as part of a word. Both include all non-ASCII bytes.
NON_WHITESPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC_MASK = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

LOWERCASE_TABLE = bytes(range(256)).lower()
NO_WORDS = pa.array([], pa.binary())


def limit_text_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BLOCK_BYTES``, unless the session already has an explicit limit.

    Several copies of each batch are held outside the executor's heap, and the default limit is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BLOCK_BYTES)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` cleaned by :func:`sanitize_text`."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its offsets."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    return from_byte_buffer(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def unpack_rows(packed: pa.Array, dtype: str, width: int) -> np.ndarray:
    """Unpack binary values into the rows of a matrix. Inverse of :func:`pack_rows`."""
    return to_byte_buffer(packed)[0].view(dtype).reshape(len(packed), width)


def block_slices(offsets: np.ndarray, block_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slice the items delimited by ``offsets`` into blocks of roughly ``block_size``, without splitting any item."""
    block_starts = np.flatnonzero(np.diff(offsets[:-1] // block_size, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*block_starts.tolist(), len(offsets) - 1])
    )


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows of ``batches`` in blocks with roughly ``BLOCK_BYTES`` of ``text``."""
    for batch in batches:
        for row_slice in block_slices(to_byte_buffer(batch["text"])[1]):
            yield batch[row_slice]


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a block of texts.

    Attributes:
        distinct: the dictionary of unique words, as bytes.
        codes: all words in order, as indices into ``distinct``.
        bounds: offsets such that text ``i`` has the words ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return get_parent_indices(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        distinct_hashes = map(
            xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.codes]


def split_words(
    texts: pa.Array,
    word_mask: np.ndarray = NON_WHITESPACE_MASK,
    known: pa.Array = NO_WORDS,
) -> TokenizedTexts:
    """Split texts into maximal runs of the bytes allowed by ``word_mask``, lowercasing ASCII letters.

    The dictionary starts with the ``known`` words, which must be unique, whether or not they occur in the texts.
    """
    data, offsets = to_byte_buffer(texts)
    text_bytes = data.tobytes()
    in_word = np.frombuffer(text_bytes.translate(word_mask.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = text_bytes.translate(
        LOWERCASE_TABLE, delete=bytes(np.flatnonzero(~word_mask).tolist())
    )
    words = from_byte_buffer(word_bytes, lengths_to_offsets(ends - starts + 1))
    words = pa.concat_arrays([known.cast(words.type), words]).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy()[len(known) :],
        np.searchsorted(starts, offsets),
    )
