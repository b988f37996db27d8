"""Ragged arrays: variable-length lists stored as a flat values array plus offsets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of Arrow lists into ``lists.flatten()``. Null lists are treated as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array."""
    return lists.flatten().to_numpy(), get_list_offsets(lists)


def concat_lists(lists: pa.Array, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive ``group_offsets`` into one list per group."""
    return to_list_array(lists.flatten(), get_list_offsets(lists)[group_offsets])
