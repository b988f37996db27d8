"""Load tokenizer files and encode text, caching the token ids of distinct segments within each task."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwatch.llm.ragged import (
    lengths_to_offsets,
    from_list_array,
    concat_lists,
    to_list_array,
)
from tillwatch.llm.texts import from_byte_buffer, to_byte_buffer

# Encodes each text as a list of token ids.
EncodeFn = Callable[[list[str]], pa.ListArray]

# Maximum number of segments cached per task, encoded per tokenizer call, and concatenated into one input text.
REMEMBERED = 500_000
ENCODED_AT_ONCE = 20_000
GLUED_AT_MOST = 64

# Tokenizer steps that process the text before a space independently of the text from that space onward.
LOCAL_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# The last two UTF-8 bytes of each non-ASCII whitespace character.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


@dataclass(frozen=True)
class TokenizerFile:
    """The JSON content of a ``tokenizers`` file. It is serialized with each task, so executors don't need the file."""

    content: str

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read the file from an absolute path or relative to ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ.get("TOKENIZER_DIR", "."), name).read_text(
                encoding="utf-8"
            )
        )

    def settings(self) -> dict:
        return json.loads(self.content)

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def library_encoder(self) -> EncodeFn:
        """Return an encode function backed by the ``tokenizers`` library. It does not add special tokens."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self.load()
        token_bytes = self._token_bytes()

        def encode(texts: list[str]) -> pa.ListArray:
            ids = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            return to_list_array(
                np.fromiter(chain.from_iterable(ids), np.int32),
                lengths_to_offsets(list(map(len, ids))),
            )

        return (
            encode
            if token_bytes is None
            else partial(_encode_concatenated, encode, token_bytes)
        )

    def _token_bytes(self) -> np.ndarray | None:
        """Return the byte length of each token by id, or None if tokenization is not known to be lossless."""
        settings = self.settings()
        model = settings["model"]
        pre_tokenizer = settings["pre_tokenizer"]
        has_subword_affix = model.get("end_of_word_suffix") or model.get(
            "continuing_subword_prefix"
        )
        if (
            model["type"] != "BPE"
            or has_subword_affix
            or settings["normalizer"]
            or not self.cuts_at_spaces()
        ):
            return None
        if not _is_plain_byte_level(pre_tokenizer) or not model["vocab"].keys() >= set(
            ByteLevel.alphabet()
        ):
            return None
        lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
        lengths |= {
            token["id"]: len(token["content"].encode())
            for token in settings["added_tokens"]
        }
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    def cuts_at_spaces(self) -> bool:
        """Return whether splitting text between a word and the following space is known to preserve its token ids."""
        settings = self.settings()
        added_tokens = settings["added_tokens"]
        first, *rest = _get_component_steps(
            settings["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        return (
            all(
                step in LOCAL_NORMALIZERS
                for step in _get_component_steps(settings["normalizer"], "normalizers")
            )
            and (
                first == WORD_SPLITTER
                or (_is_plain_byte_level(first) and first.get("use_regex", True))
            )
            and all(map(_is_plain_byte_level, rest))
            and not any(
                " " in token["content"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
            and not settings["model"].get("dropout")
        )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _is_plain_byte_level(step: dict) -> bool:
    return step.get("type") == "ByteLevel" and not step["add_prefix_space"]


def _encode_concatenated(
    encode: EncodeFn, token_bytes: np.ndarray, texts: list[str]
) -> pa.ListArray:
    """Concatenate texts at safe split points, encode them, and split the token ids back into one list per text.

    This amortizes the library's per-call overhead, which exceeds the cost of encoding a word.
    """
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    is_merged = np.isin(offsets, _find_safe_split_points(data))
    is_merged[::GLUED_AT_MOST] = False
    ids, _ = from_list_array(
        encode(
            from_byte_buffer(data, offsets[~is_merged]).cast(pa.string()).to_pylist()
        )
    )
    return to_list_array(
        ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
    )


def pack_token_ids(id_lists: pa.Array) -> pa.Array:
    """Pack each list of token ids into a little-endian uint32 binary value, the format training code memory-maps."""
    ids, offsets = from_list_array(id_lists)
    return from_byte_buffer(ids.astype("<u4").view(np.uint8), 4 * offsets)


class SegmentEncoder:
    """Encodes blocks of texts using a per-task segment cache.

    A few frequent words make up most of a corpus. If the tokenizer allows it, texts are split before each space that
    follows a word, and only uncached segments are passed to ``encode``. Otherwise, texts are encoded whole.
    """

    def __init__(self, encode: EncodeFn, cuts_at_spaces: bool):
        self.encode = encode
        self.cuts_at_spaces = cuts_at_spaces
        self.known = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self.cuts_at_spaces:
            return self.encode(texts.to_pylist())
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_find_safe_split_points(data)] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = from_byte_buffer(data, segment_offsets).dictionary_encode()
        ids = self._ids_of(segments.dictionary)
        # The cache is reallocated for every block, and Arrow's allocator would otherwise retain all the old buffers.
        pa.default_memory_pool().release_unused()
        return concat_lists(
            ids.take(segments.indices), np.searchsorted(segment_offsets, text_offsets)
        )

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        while len(self.known) > REMEMBERED or self.known.nbytes > 32 * REMEMBERED:
            # Evict the newer half of the cache, since the segments seen first tend to be the most frequent.
            self.known, self.ids = (
                self.known[: len(self.known) // 2],
                self.ids[: len(self.ids) // 2],
            )
        # Probe with the cache so the hash table holds only this block's segments. Unmatched entries go to an extra slot.
        cache_indices = np.full(len(segments) + 1, -1)
        cache_indices[pc.index_in(self.known, segments).fill_null(-1).to_numpy()] = (
            np.arange(len(self.known))
        )
        cache_indices = cache_indices[:-1]
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(len(misses))
        batches = (
            misses[start : start + ENCODED_AT_ONCE].cast(pa.string())
            for start in range(0, len(misses), ENCODED_AT_ONCE)
        )
        self.ids = pa.concat_arrays(
            [self.ids, *(self.encode(batch.to_pylist()) for batch in batches)]
        )
        self.known = pa.concat_arrays([self.known, misses])
        return self.ids.take(cache_indices)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each space whose preceding character is guaranteed not to be whitespace."""
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) & (data[1:-1] > ord(" "))) + 2
    preceding_bytes = (
        data[space_offsets - 2].astype(np.int32) << 8 | data[space_offsets - 1]
    )
    return space_offsets[~np.isin(preceding_bytes, UNICODE_SPACE_SUFFIXES)]
