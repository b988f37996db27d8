"""Tests for directly addressable codes (DACs) and the file-based token store."""

import io
import shutil

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import sort_rows, make_edge_case_rows, collect_sorted_rows
from tillwatch.llm.addressable_codes import PAGE_BYTES, TokenFile, encode_file
from tillwatch.llm.jobs import BYTE_TOKENIZER
from tillwatch.llm.ragged import lengths_to_offsets, to_list_array
from tillwatch.llm.token_store import TokenStore
from tillwatch.llm.tokenizing import TokenizerFile


class ByteCountingFile(io.BytesIO):
    """An in-memory file that counts the bytes read from it."""

    bytes_read = 0

    def read(self, size=-1):
        self.bytes_read += size
        return super().read(size)


@pytest.mark.parametrize("kinds", [1, 256, 257, 512, 70_000])
def test_sequential_and_random_reads_round_trip_for_any_level_count(kinds):
    rng = np.random.default_rng(kinds)
    tokens = (
        rng.permutation(
            np.append(np.arange(kinds), rng.zipf(1.3, 3 * kinds) % kinds)
        ).astype(np.int32)
        * 3
    )
    doc_ids = pa.array([None, -5, 2**62])
    token_ids = to_list_array(tokens, np.array([0, 1, 1, len(tokens)]))
    token_file = TokenFile(pa.BufferReader(encode_file(doc_ids, token_ids)))
    assert token_file.documents() == (doc_ids, token_ids)
    positions = rng.permutation(len(tokens))
    assert (token_file.take(positions) == tokens[positions]).all()


def test_token_lookup_reads_few_pages_and_encoding_is_compact():
    tokens = (np.random.default_rng(0).zipf(1.3, 1_000_000) * 7919 % 50_000).astype(
        np.int32
    )
    content = encode_file(
        pa.array([1]), to_list_array(tokens, np.array([0, len(tokens)]))
    )
    rarest_position = np.argmin(np.bincount(tokens)[tokens])
    source = ByteCountingFile(content)
    assert (
        TokenFile(pa.PythonFile(source, "r")).take(np.array([rarest_position]))
        == tokens[rarest_position]
    )
    assert source.bytes_read < 6 * PAGE_BYTES and len(content) < 1.5 * len(tokens)
    for corrupted in (content[:-8], b"something else" + content):
        with pytest.raises(ValueError):
            TokenFile(pa.BufferReader(corrupted))


def test_stores_edge_case_rows_in_order_and_fetches_every_token(
    spark, odd_documents, tmp_path
):
    tokenizer_file = TokenizerFile.read(BYTE_TOKENIZER)
    path = tmp_path / "a store"
    TokenStore.write(
        odd_documents, str(path), tokenizer_file, end_id=2, file_tokens=100
    )
    # Simulate an orphan file left by a failed task attempt.
    shutil.copy(
        next(path.glob("tokens/*.dac")), path / "tokens" / "00000000-00000000-lost.dac"
    )

    store = TokenStore(spark, str(path))
    tokenizer = tokenizer_file.load()
    rows = sorted(make_edge_case_rows(), key=lambda row: (row[0] is not None, row[0]))
    token_lists = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text, *_ in rows
    ]
    offsets = lengths_to_offsets(list(map(len, token_lists))).tolist()
    assert collect_sorted_rows(store.documents()) == sort_rows(
        zip([row[0] for row in rows], offsets, token_lists)
    )
    tokens_df = store.tokens_at(spark.range(-3, offsets[-1] + 3).toDF("position"))
    assert sorted(tokens_df.collect()) == list(
        enumerate(token for token_ids in token_lists for token in token_ids)
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(odd_documents, str(path), tokenizer_file, end_id=2)


def test_empty_input_creates_empty_store(no_documents, tmp_path):
    store = TokenStore.write(
        no_documents,
        str(tmp_path / "store"),
        TokenizerFile.read(BYTE_TOKENIZER),
        end_id=2,
    )
    assert store.manifest().collect() == store.documents().collect() == []
