"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017) for compression-based text similarity.

LZ78 parsing splits a text into the shortest phrases not yet seen. The fingerprint is a MinHash signature of that
phrase dictionary, so comparing two fingerprints estimates the Jaccard similarity of their dictionaries. Unrelated
texts in the same language share their shortest phrases, so they score about 0.2 to 0.3.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.hashing import EMPTY_BUCKET, compute_bucket_minima, splitmix64
from tillwatch.llm.ragged import lengths_to_offsets
from tillwatch.llm.texts import (
    block_slices,
    pack_rows,
    to_byte_buffer,
    unpack_rows,
    sanitize_text,
)

# A signature stores 16 bits of the minimum phrase hash per bucket, or 0 for an empty bucket.
NUM_BUCKETS = 128
MARK, MARKS = "<u2", 2**16 - 1

# Bytes of text per chunk. A chunk's phrases are hashed together while they are still in the CPU cache.
PARSE_CHUNK_SIZE = 2**14


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and :func:`phrase_fingerprint` per row, keeping duplicates and null ids, without a shuffle."""
    return documents.select("doc_id", phrase_fingerprint("text").alias("fingerprint"))


def phrase_fingerprint(text: Column | str) -> Column:
    """Compute the 256-byte fingerprint of the full text. Null or empty text yields all zeros."""
    return F.arrow_udf(_compute_fingerprints, "binary")(sanitize_text(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute fingerprint similarity in [0, 1]. Equal texts score 1, even if empty; a null input yields null."""
    return F.arrow_udf(_compute_similarity, "double")(left, right)


def extract_lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text. Each phrase extends an earlier phrase by one character."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    signatures = np.zeros((len(texts), NUM_BUCKETS), MARK)
    for rows in block_slices(to_byte_buffer(texts)[1], PARSE_CHUNK_SIZE):
        dictionaries = [
            list(extract_lz78_phrases(text)) for text in texts[rows].to_pylist()
        ]
        hashes = _hash_phrases(list(chain.from_iterable(dictionaries)))
        minima = compute_bucket_minima(
            hashes, lengths_to_offsets(list(map(len, dictionaries))), NUM_BUCKETS
        )
        signatures[rows] = np.where(minima == EMPTY_BUCKET, 0, minima % MARKS + 1)
    return pack_rows(signatures)


def _hash_phrases(phrases: list[str]) -> np.ndarray:
    """Compute a 64-bit hash of each phrase from the sum of its (position, byte) hashes."""
    data, offsets = to_byte_buffer(pa.array(phrases, pa.string()))
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets)) + 1
    return splitmix64(
        np.add.reduceat(
            splitmix64((positions << 8 | data).view(np.uint64)), offsets[:-1]
        )
    )


def _compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    left_sigs, right_sigs = (
        unpack_rows(side.fill_null(bytes(2 * NUM_BUCKETS)), MARK, NUM_BUCKETS)
        for side in (left, right)
    )
    n_occupied = np.count_nonzero(left_sigs | right_sigs, axis=1)
    n_mismatches = np.count_nonzero(left_sigs != right_sigs, axis=1)
    null_mask = pc.or_(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False)
    return pa.array(1 - n_mismatches / np.maximum(n_occupied, 1), mask=null_mask)
