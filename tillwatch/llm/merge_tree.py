"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each word has a tree whose leaf ``i`` packs the rank of the pair starting at symbol ``i`` (high bits) with ``i``
(low bits). Internal nodes hold the minimum of their children, so the root identifies the leftmost lowest-rank pair.
A merge updates three leaves and their paths to the root, so a word of n symbols takes O(n log n) steps. Words of
similar length are vectorized as rows of one array. When a batch has few words, as is typical for very long words,
it is faster to process them one at a time.
"""

from collections.abc import Sequence

import numpy as np

from tillwatch.llm.ragged import lengths_to_offsets, concat_ranges

NO_SYMBOL = -1
NO_MERGE = np.iinfo(np.int64).max

# Leaves per batch, chosen so that the trees fit in the CPU cache.
LEAF_BATCH_SIZE = 2**16
MIN_WORDS_PER_BATCH = 12


class MergeTable:
    """Ranked BPE merge rules, each a tuple of (left, right, merged) symbol ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        rank_by_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        } | {NO_MERGE: 0}
        self.rank_of = rank_by_pair
        self.pairs = np.array(sorted(rank_by_pair), np.int64)
        self.ranks = np.array(
            [rank_by_pair[pair] for pair in self.pairs.tolist()], np.int64
        )
        self.unions = np.array([merged_id for _, _, merged_id in merges], np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word until none remain. Takes and returns flattened symbols and word offsets."""
        merged = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        # Pad each word with at least one NO_SYMBOL, a sentinel after its last symbol and (cyclically) before its first.
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            width = 2**height
            bucket = np.flatnonzero(heights == height)
            for batch in np.array_split(
                bucket, min(len(bucket), -(-len(bucket) * width // LEAF_BATCH_SIZE))
            ):
                flat_indices = concat_ranges(offsets[batch], lengths[batch])
                padded_indices = concat_ranges(
                    np.arange(len(batch)) * width, lengths[batch]
                )
                padded = np.full(len(batch) * width, NO_SYMBOL, np.int64)
                padded[padded_indices] = merged[flat_indices]
                if len(batch) >= MIN_WORDS_PER_BATCH:
                    self._merge_rows(padded, height)
                else:
                    for word in padded.reshape(-1, width):
                        word[:] = self._merge_word(word, height)
                merged[flat_indices] = padded[padded_indices]
        remaining = merged != NO_SYMBOL
        return merged[remaining], lengths_to_offsets(remaining)[offsets]

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, position: np.ndarray, height: int
    ) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs,
            self.ranks[indices] << height | position,
            NO_MERGE,
        )

    def _trees(
        self, symbols: np.ndarray, height: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the segment trees and row-relative next/previous positions for rows of ``2 ** height`` symbols.

        Each tree uses a heap layout: node 1 is the root, node i has children 2i and 2i + 1, and the leaves fill the
        second half.
        """
        width = 2**height
        position = np.arange(len(symbols)) % width
        trees = np.zeros((len(symbols) // width, 2 * width), np.int64)
        trees[:, width:] = self._leaves(
            symbols, np.roll(symbols, -1), position, height
        ).reshape(-1, width)
        for level_start in (width >> shift for shift in range(1, height + 1)):
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees.ravel(), (position + 1) % width, (position - 1) % width

    def _merge_word(self, word: np.ndarray, height: int) -> list[int]:
        """Apply merges to one padded word. The right symbol of each merged pair becomes ``NO_SYMBOL``."""
        symbols, width = word.tolist(), len(word)
        nodes, next_pos, prev_pos = (
            array.tolist() for array in self._trees(word, height)
        )
        while nodes[1] != NO_MERGE:
            rank, left = divmod(nodes[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.unions[rank]), NO_SYMBOL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (prev_pos[left], left, right):
                rank = self.rank_of.get(
                    symbols[position] << 32 | symbols[next_pos[position]]
                )
                node = width + position
                min_value = NO_MERGE if rank is None else rank << height | position
                while node and nodes[node] != min_value:
                    nodes[node] = min_value
                    node, min_value = node // 2, min(min_value, nodes[node ^ 1])
        return symbols

    def _merge_rows(self, symbols: np.ndarray, height: int) -> None:
        """Apply merges to many rows in place; the vectorized equivalent of :meth:`_merge_word`."""
        width = 2**height
        nodes, next_pos, prev_pos = self._trees(symbols, height)
        # A row at offset i in ``symbols`` has its tree at offset 2i in ``nodes``.
        row_starts = np.arange(0, len(symbols), width)
        while (row_starts := row_starts[nodes[2 * row_starts + 1] != NO_MERGE]).size:
            tree_starts = 2 * row_starts
            rank, left = np.divmod(nodes[tree_starts + 1], width)
            right = next_pos[row_starts + left]
            before = prev_pos[row_starts + left]
            after = next_pos[row_starts + right]
            merged_ids = self.unions[rank]
            symbols[row_starts + left], symbols[row_starts + right] = (
                merged_ids,
                NO_SYMBOL,
            )
            next_pos[row_starts + left], prev_pos[row_starts + after] = after, left

            nodes[tree_starts + width + before] = self._leaves(
                symbols[row_starts + before], merged_ids, before, height
            )
            nodes[tree_starts + width + left] = self._leaves(
                merged_ids, symbols[row_starts + after], left, height
            )
            nodes[tree_starts + width + right] = NO_MERGE
            changed = np.stack([before, left, right]) + width
            for _ in range(height):
                changed >>= 1
                parent = tree_starts + changed
                child = parent + changed
                nodes[parent] = np.minimum(nodes[child], nodes[child + 1])
