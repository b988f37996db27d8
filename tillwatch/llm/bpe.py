"""Byte-pair encoding and decoding of whole documents, matching the output of the ``tokenizers`` library.

Merging and decoding are implemented here; merging uses the segment trees in :mod:`tillwatch.llm.merge_tree`. Only
the normalizer and pre-tokenizer come from the library, since their Unicode tables determine word boundaries.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.merge_tree import NO_SYMBOL, MergeTable
from tillwatch.llm.ragged import (
    lengths_to_offsets,
    concat_lists,
    get_list_offsets,
    to_list_array,
)
from tillwatch.llm.texts import block_slices, select_id_and_text, iter_text_blocks
from tillwatch.llm.tokenizing import SegmentEncoder, TokenizerFile, pack_token_ids

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

DECODE_BATCH_SIZE = 2**20


def encode_documents(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Tokenize the full ``text`` of each row and return its ``doc_id`` and token ``ids``.

    No special tokens are added, but those already in the text map to their own ids. Null or empty text yields no
    ids. All rows are preserved, including duplicates and null ``doc_id`` values, and no shuffle is needed. Raises
    ``ValueError`` if the tokenizer file uses unsupported options.
    """
    return select_id_and_text(documents).mapInArrow(
        BpeEncoder(tokenizer).encode_batches, "doc_id long, ids array<int>"
    )


def encode_and_decode_documents(
    documents: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    """Return the columns of :func:`encode_documents` plus the ``decoded`` text, computed in a single pass."""
    encoder = BpeEncoder(tokenizer)
    decoder = BpeDecoder(tokenizer)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encoder.encode_batches(batches):
            yield batch.append_column("decoded", decoder.decode(batch["ids"]))

    return select_id_and_text(documents).mapInArrow(
        encode_and_decode, "doc_id long, ids array<int>, decoded string"
    )


def round_trip_documents(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Encode as in :func:`encode_documents`, then decode, to show how much of the text a vocabulary preserves.

    Returns ``doc_id``, the ``packed_ids`` as little-endian unsigned 32-bit integers, and the ``decoded`` text.
    """
    encoder = BpeEncoder(tokenizer)
    decoder = BpeDecoder(tokenizer)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in (
            batch.columns for batch in encoder.encode_batches(batches)
        ):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "packed_ids": pack_token_ids(ids),
                    "decoded": decoder.decode(ids),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        round_trip, "doc_id long, packed_ids binary, decoded string"
    )


def decode_token_ids(ids: Column | str, tokenizer: TokenizerFile) -> Column:
    """Decode id arrays to text, keeping special tokens. Skips null and unknown ids and treats a null array as empty."""
    decoder = BpeDecoder(tokenizer)

    def decode(id_lists: pa.Array) -> pa.Array:
        slices = block_slices(get_list_offsets(id_lists), DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                pa.array([], pa.string()),
                *(decoder.decode(id_lists[rows]) for rows in slices),
            ]
        )

    return F.arrow_udf(decode, "string")(ids)


class BpeEncoder:
    """Encodes text to token ids using a tokenizer file's vocabulary and merges, stored as arrays."""

    def __init__(self, file: TokenizerFile):
        settings = file.settings()
        hf_tokenizer = file.load()
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        unsupported = [
            option for option in UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            option
            for option in UNSUPPORTED_TOKEN_OPTIONS
            if any(token[option] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE models are supported, got {model['type']} with {unsupported}"
            )
        self.normalizer = hf_tokenizer.normalizer
        self.splitter = hf_tokenizer.pre_tokenizer
        self.cuts_at_spaces = file.cuts_at_spaces()

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = MergeTable(
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in pairs
            ]
        )
        self.inner_symbols = _symbols(vocabulary, "")
        self.last_symbols = _symbols(vocabulary, suffix)

        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode one partition's (``doc_id``, ``text``) batches into (``doc_id``, ``ids``) batches."""
        encode_block = SegmentEncoder(self.encode, self.cuts_at_spaces)
        for block in iter_text_blocks(batches):
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "ids": encode_block(block["text"])}
            )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        pre_tokens = [self._pieces(text) for text in texts]
        words = [
            token
            for token in dict.fromkeys(chain.from_iterable(pre_tokens))
            if isinstance(token, str)
        ]
        special_ids = list(self.special_ids.values())
        ids = pa.concat_arrays(
            [
                self._merged(words),
                pa.array([[id_] for id_ in special_ids], pa.list_(pa.int32())),
            ]
        )
        token_to_index = {
            token: index for index, token in enumerate(words + special_ids)
        }
        indices = np.fromiter(
            map(token_to_index.__getitem__, chain.from_iterable(pre_tokens)), np.int64
        )
        return concat_lists(
            ids.take(indices), lengths_to_offsets(list(map(len, pre_tokens)))
        )

    def _pieces(self, text: str) -> list[str | int]:
        """Normalize and pre-tokenize a text into words, replacing special tokens with their ids."""
        pre_tokens = []
        for part in self.special.split(text):
            if part in self.special_ids:
                pre_tokens.append(self.special_ids[part])
            elif part := (
                self.normalizer.normalize_str(part)
                if self.normalizer is not None
                else part
            ):
                splits = (
                    self.splitter.pre_tokenize_str(part)
                    if self.splitter is not None
                    else [(part, None)]
                )
                pre_tokens += [word for word, _ in splits]
        return pre_tokens

    def _merged(self, words: list[str]) -> pa.ListArray:
        """Apply the BPE merges and return each word's token ids. Out-of-vocabulary characters are dropped."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        offsets = lengths_to_offsets(list(map(len, words)))
        symbols = self.inner_symbols.take(code_points, mode="clip")
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self.last_symbols.take(
            code_points[last_indices], mode="clip"
        )
        in_vocabulary = symbols != NO_SYMBOL
        return to_list_array(
            *self.merges.apply(
                symbols[in_vocabulary], lengths_to_offsets(in_vocabulary)[offsets]
            )
        )


def _symbols(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus ``suffix``. The last entry covers all higher code points."""
    ids = {
        ord(token[0]): id_
        for token, id_ in vocabulary.items()
        if token and token[1:] == suffix
    }
    lookup = np.full(max(ids, default=0) + 2, NO_SYMBOL, np.int32)
    lookup[list(ids)] = list(ids.values())
    return lookup


class BpeDecoder:
    """Decodes ids to text: concatenates bytes for a byte-level decoder, or joins tokens with spaces if none is set."""

    def __init__(self, file: TokenizerFile):
        settings = file.settings()
        self.byte_level = settings["decoder"] is not None
        if self.byte_level and settings["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"only byte-level decoders are supported, got {settings['decoder']['type']}"
            )
        id_to_token = {id_: token for token, id_ in settings["model"]["vocab"].items()}
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        char_to_byte = _build_byte_alphabet() if self.byte_level else {}
        id_to_bytes = {
            id_: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for id_, token in id_to_token.items()
        }
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self.spellings) - 1
        tokens = self.spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        offsets = get_list_offsets(id_lists)
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        joined = pc.binary_join(
            to_list_array(tokens, offsets), b"" if self.byte_level else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes map to themselves; the rest use U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }
