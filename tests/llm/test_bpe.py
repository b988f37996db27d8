"""Tests for byte-pair encoding and decoding against a brute-force reference and the ``tokenizers`` library."""

import json
import random
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
)
from tillwatch.llm.bpe import BpeDecoder, BpeEncoder, decode_token_ids, encode_documents
from tillwatch.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tillwatch.llm.merge_tree import MIN_WORDS_PER_BATCH, MergeTable
from tillwatch.llm.ragged import lengths_to_offsets
from tillwatch.llm.tokenizing import SegmentEncoder, TokenizerFile

SYMBOL_STRATEGY = st.integers(0, 4)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer(request) -> TokenizerFile:
    return TokenizerFile.read(request.param)


@settings(deadline=None, database=None, max_examples=300)
@given(
    merges=st.lists(
        st.tuples(SYMBOL_STRATEGY, SYMBOL_STRATEGY, SYMBOL_STRATEGY), max_size=15
    ),
    words=st.lists(st.lists(SYMBOL_STRATEGY, max_size=35), max_size=8),
    copies=st.sampled_from([1, MIN_WORDS_PER_BATCH]),
)
def test_merge_table_applies_leftmost_lowest_rank_merge(merges, words, copies):
    words = words * copies
    symbols, offsets = MergeTable(merges).apply(
        np.array([*chain(*words)], int), lengths_to_offsets(list(map(len, words)))
    )
    actual = [symbols[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [brute_force.apply_bpe_merges(word, merges) for word in words]


def test_random_unicode_encoding_and_decoding_match_reference(tokenizer):
    rng = random.Random(0)
    reference = tokenizer.load()
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *"       aB1.'é́᠎​",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|",
        "the",
        *whitespace,
    ]
    fragments += [
        chr(code) for code in rng.sample([*range(0xD800), *range(0x10000, 0x20000)], 15)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.cuts_at_spaces()
    for encode in (BpeEncoder(tokenizer).encode, tokenizer.library_encoder()):
        segment_encoder = SegmentEncoder(encode, cuts_at_spaces=True)
        first, second = (
            segment_encoder(pa.array(batch)).to_pylist()
            for batch in (texts[:1500], texts[1500:])
        )
        assert first + second == expected

    token_ids = [
        *expected[:200],
        *(
            [rng.randrange(rng.choice([256, 60_000])) for _ in range(9)]
            for _ in range(200)
        ),
    ]
    assert BpeDecoder(tokenizer).decode(
        pa.array(token_ids)
    ).to_pylist() == reference.decode_batch(token_ids, False)


def test_context_dependent_tokenizer_encodes_unsplit_texts():
    config = TokenizerFile.read(BYTE_TOKENIZER).settings()
    tokenizer = TokenizerFile(
        json.dumps(config | {"normalizer": {"type": "Prepend", "prepend": "x"}})
    )
    texts = EDGE_CASE_TEXTS[1:7]
    assert not tokenizer.cuts_at_spaces()
    actual = SegmentEncoder(BpeEncoder(tokenizer).encode, cuts_at_spaces=False)(
        pa.array(texts)
    ).to_pylist()
    assert actual == [encoding.ids for encoding in tokenizer.load().encode_batch(texts)]
    with pytest.raises(ValueError, match="dropout"):
        BpeEncoder(
            TokenizerFile(
                json.dumps(config | {"model": config["model"] | {"dropout": 0.1}})
            )
        )


def test_encodes_and_decodes_edge_case_rows_without_truncation(
    tokenizer, odd_documents, no_documents
):
    reference = tokenizer.load()
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    actual_df = encode_documents(odd_documents, tokenizer).withColumn(
        "text", decode_token_ids("ids", tokenizer)
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (doc_id, ids, reference.decode(ids, False)) for doc_id, ids in expected
    )
    assert encode_documents(no_documents, tokenizer).collect() == []
    assert BpeDecoder(tokenizer).decode(
        pa.array([None, [None, -1, 0]])
    ).to_pylist() == ["", "!"]
