"""Token id file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are assigned codes by descending frequency, and each code is split into 8-bit chunks, least significant first.
Level 0 holds the first chunk of every token, level 1 the second chunk of those that have one, and so on. Each
level's bitmap marks the tokens that continue, and a token's rank (the number of set bits before it) is its index
in the next level. A rank directory stores the rank every 512 bits, so random access to a token takes a few small
reads and no block decoding.

A file contains ``MAGIC``, the array count, the array lengths and the arrays, all little-endian and padded to 8 bytes::

    doc_ids i8, has_id u1, doc_bounds i8, symbols u4, (chunks u1, bitmap u8, directory u8)..., chunks u1
"""

from collections.abc import Sequence
from itertools import chain, cycle, islice

import numpy as np
import pyarrow as pa

from tillwatch.llm.ragged import lengths_to_offsets, from_list_array, to_list_array

MAGIC = b"TOKDAC01"
HEAD_TYPES = ("<i8", "u1", "<i8", "<u4")
LEVEL_TYPES = ("u1", "<u8", "<u8")
CHUNK_BITS = 8
WORD_BITS, WORDS_PER_RANK = 64, 8
PAGE_BYTES = 4096


def encode_file(doc_ids: pa.Array, token_ids: pa.Array) -> bytes:
    """Serialize document ids and their token id lists to the token file format. Token ids must be non-negative."""
    tokens, offsets = from_list_array(token_ids)
    frequencies = np.bincount(tokens)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    codes = np.zeros(len(frequencies), np.uint32)
    codes[symbols] = np.arange(len(symbols))

    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    arrays = [
        doc_ids.fill_null(0).to_numpy(),
        has_id,
        offsets,
        symbols,
        *_encode_levels(codes[tokens]),
    ]
    header = np.array([len(arrays), *map(len, arrays)], "<u8")
    buffers = [
        array.astype(dtype).tobytes()
        for array, dtype in zip(arrays, _get_array_dtypes(len(arrays)))
    ]
    return b"".join(
        [
            MAGIC,
            header.tobytes(),
            *(buffer + bytes(-len(buffer) % 8) for buffer in buffers),
        ]
    )


def _get_array_dtypes(n_arrays: int) -> Sequence[np.dtype]:
    return [
        np.dtype(name)
        for name in islice(chain(HEAD_TYPES, cycle(LEVEL_TYPES)), n_arrays)
    ]


def _encode_levels(codes: np.ndarray) -> list[np.ndarray]:
    arrays = [codes.astype(np.uint8)]
    while (has_next := codes >= 2**CHUNK_BITS).any():
        padded = np.pad(has_next, (0, -len(has_next) % (WORD_BITS * WORDS_PER_RANK)))
        bitmap = np.packbits(padded, bitorder="little").view("<u8")
        directory = lengths_to_offsets(np.bitwise_count(bitmap))[:-1:WORDS_PER_RANK]
        codes = codes[has_next] >> CHUNK_BITS
        arrays += [bitmap, directory, codes.astype(np.uint8)]
    return arrays


class _PagedArray:
    """A file-backed array. Indexing reads only the pages that contain the requested items."""

    def __init__(self, file: pa.NativeFile, offset: int, dtype: np.dtype, length: int):
        self.file = file
        self.offset = offset
        self.dtype = dtype
        self.length = length

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        count = min(stop or self.length, self.length) - start
        item_size = self.dtype.itemsize
        return np.frombuffer(
            self.file.read_at(count * item_size, self.offset + start * item_size),
            self.dtype,
            count,
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        per_page = PAGE_BYTES // self.dtype.itemsize
        page_ids, page_indices = np.unique(indices // per_page, return_inverse=True)
        pages = [
            self.read(page_id * per_page, (page_id + 1) * per_page)
            for page_id in page_ids.tolist()
        ]
        return np.concatenate([np.empty(0, self.dtype), *pages])[
            page_indices * per_page + indices % per_page
        ]


class TokenFile:
    """Reader for files produced by :func:`encode_file`. Raises ``ValueError`` for a truncated or unrecognized file."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(16, 0)
        if header[:8] != MAGIC:
            raise ValueError("not a token file")
        count = int.from_bytes(header[8:], "little")
        lengths = np.frombuffer(file.read_at(8 * count, 16), "<u8", count).tolist()
        dtypes = _get_array_dtypes(count)
        padded_sizes = [
            -(-length * dtype.itemsize // 8) * 8
            for length, dtype in zip(lengths, dtypes)
        ]
        offsets = (16 + 8 * count + lengths_to_offsets(padded_sizes)).tolist()
        if offsets[-1] != file.size():
            raise ValueError(
                f"the token file has {file.size()} bytes instead of {offsets[-1]}"
            )
        arrays = [
            _PagedArray(file, *layout) for layout in zip(offsets, dtypes, lengths)
        ]
        self._doc_ids, self._has_id, self._bounds, self._symbols, *levels = arrays
        self._chunks = levels[::3]
        self._bitmaps = levels[1::3]
        self._directories = levels[2::3]

    def documents(self) -> tuple[pa.Array, pa.ListArray]:
        """Read all document ids and their token id lists. A sequential scan needs no rank lookups."""
        codes = self._chunks[-1].read().astype(np.uint32)
        for chunks, bitmap in zip(self._chunks[-2::-1], self._bitmaps[::-1]):
            has_next = np.unpackbits(
                bitmap.read().view(np.uint8), count=chunks.length, bitorder="little"
            )
            high_bits = codes << CHUNK_BITS
            codes = chunks.read().astype(np.uint32)
            codes[np.flatnonzero(has_next)] |= high_bits
        doc_ids = pa.array(self._doc_ids.read(), mask=self._has_id.read() == 0)
        return doc_ids, to_list_array(
            self._symbols.read().astype(np.int32)[codes], self._bounds.read()
        )

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Read the token ids at the given positions in the file's flattened token sequence."""
        codes = self._chunks[0][positions].astype(np.int64)
        pending = np.arange(len(positions))
        for level, (bitmap, directory) in enumerate(
            zip(self._bitmaps, self._directories), start=1
        ):
            block, bit_offset = np.divmod(positions, WORD_BITS * WORDS_PER_RANK)
            words = bitmap[block[:, None] * WORDS_PER_RANK + np.arange(WORDS_PER_RANK)]
            rank_in_block = _count_set_bits_before(words, bit_offset)
            has_next = _count_set_bits_before(words, bit_offset + 1) > rank_in_block
            positions = (directory[block].astype(np.int64) + rank_in_block)[has_next]
            pending = pending[has_next]
            codes[pending] |= (
                self._chunks[level][positions].astype(np.int64) << CHUNK_BITS * level
            )
        return self._symbols[codes].astype(np.int32)


def _count_set_bits_before(words: np.ndarray, bit_offset: np.ndarray) -> np.ndarray:
    """Count the set bits among the first ``bit_offset`` bits of each row of ``words``."""
    shifts = np.clip(
        WORD_BITS * np.arange(1, WORDS_PER_RANK + 1) - bit_offset[:, None], 0, WORD_BITS
    )
    prefix_bits = np.where(
        shifts < WORD_BITS, words << (shifts % WORD_BITS).astype(np.uint64), 0
    )
    return np.bitwise_count(prefix_bits).sum(axis=1, dtype=np.int64)
