"""Tests for vectorised text splitting against a regex baseline."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tillwatch.llm.ragged import lengths_to_offsets
from tillwatch.llm.shingles import build_shingle_sets
from tillwatch.llm.texts import (
    BATCH_BYTES_SETTING,
    BLOCK_BYTES,
    ALPHANUMERIC_MASK,
    NON_WHITESPACE_MASK,
    block_slices,
    limit_text_batches,
    split_words,
)

TEXTS_STRATEGY = st.lists(
    st.text(" \n\x0b\x1c\x00 aAb_1.É🙂", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_and_shingles_match_regex_baseline(texts):
    block = pa.array(["before the slice", *texts])[1:]
    for word_mask, reference_split in (
        (NON_WHITESPACE_MASK, brute_force.words),
        (ALPHANUMERIC_MASK, brute_force.license_words),
    ):
        words = split_words(block, word_mask)
        decoded = words.distinct.cast(pa.string()).take(words.codes).to_pylist()
        assert [decoded[start:stop] for start, stop in pairwise(words.bounds)] == list(
            map(reference_split, texts)
        )
    hashes, offsets = build_shingle_sets(block, 5)
    assert np.diff(offsets).tolist() == [
        len(brute_force.shingles(text)) for text in texts
    ]
    assert len(set(hashes)) == len(set().union(*map(brute_force.shingles, texts)))


def test_block_slices_cover_each_text_once_without_splitting():
    assert list(block_slices(lengths_to_offsets([3, 0, 8, 50, 0, 2, 9]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 7),
    ]
    assert list(block_slices(lengths_to_offsets([]), 10)) == []


@pytest.mark.parametrize(
    ("own_limit", "batch_rows"), [(None, [4, 4, 4]), (2 * BLOCK_BYTES, [8, 4])]
)
def test_arrow_batch_limit_defaults_to_block_size_unless_configured(
    spark, own_limit, batch_rows
):
    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)
    limit_text_batches(session)
    texts_df = session.range(12, numPartitions=1).selectExpr(
        f"repeat('a', {BLOCK_BYTES // 4}) AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    assert [row.rows for row in batch_sizes_df.collect()] == batch_rows
