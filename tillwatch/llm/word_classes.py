"""Distributed exchange clustering of words into classes (Martin, Liermann and Ney, 1998).

Each word is reassigned to the class that maximizes the corpus likelihood under a class bigram model. As in
Uszkoreit and Brants (2008), every task starts from the same assignments and reassigns its own words sequentially,
after which the class bigrams are recounted. Only a third of the words are updated per round, so that concurrent
updates rarely cancel each other out.

Clustering operates on *units*: single words or buckets of rare words. Unit 0 is the end-of-text marker and the
only member of class 0. Units are partitioned into groups, identified by the ``team`` column. Unit bigram counts
stay in a DataFrame. Only the classes are shipped to tasks, at one byte per unit for up to 256 classes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.packing import pack_numbers, unpack_numbers
from tillwatch.llm.ragged import lengths_to_offsets
from tillwatch.llm.texts import block_slices
from tillwatch.storage.scratch import materialize

END = 0
ROUNDS_PER_SWEEP = 3

# Groups stay small until a round has SMALL_TEAMS of them. Beyond that, their number scales with the token count
# to bound their size.
UNITS_PER_TEAM = 128
SMALL_TEAMS = 16
TOKENS_PER_TEAM = 2**20

# Units are reassigned in mini-batches covering about this fraction of the corpus's bigrams, capped at about this count.
SHARE_AT_ONCE, BIGRAMS_AT_ONCE = 2**-15, 4096

# Counts below this use a lookup table for x log x.
X_LOG_X_TABLE_SIZE = 2**18

# Maximum number of cells buffered per group before they are merged into its totals.
MAX_BUFFERED_CELLS = 2**20

# Each side holds packed cell indices and counts: "after" for a group's successors, "before" for its predecessors.
SIDES = ("after", "before")
GROUP_BIGRAMS_SCHEMA = "team long, after array<binary>, before array<binary>"

SparseCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WordClasses:
    """The class assignment of each unit (``of_unit``) and the class bigram count matrix (``bigrams``)."""

    of_unit: np.ndarray
    bigrams: np.ndarray

    def likelihood(self) -> float:
        """Return the class-dependent part of the corpus log-likelihood."""
        return (
            _x_log_x(self.bigrams).sum() - 2 * _x_log_x(self.bigrams.sum(axis=1)).sum()
        )


@dataclass(frozen=True)
class Teams:
    """Round-robin partitioning of ``units`` units into ``count`` groups, with one cell per (unit, neighbour) pair."""

    units: int
    count: int

    @classmethod
    def of_corpus(cls, n_units: int, n_tokens: int) -> "Teams":
        min_groups = min(
            SMALL_TEAMS, math.ceil(n_units / (ROUNDS_PER_SWEEP * UNITS_PER_TEAM))
        )
        return cls(
            n_units,
            ROUNDS_PER_SWEEP
            * max(
                min_groups, math.ceil(n_tokens / (ROUNDS_PER_SWEEP * TOKENS_PER_TEAM))
            ),
        )

    def bigrams(self, tokens: np.ndarray) -> pa.RecordBatch:
        """Count bigrams into ``GROUP_BIGRAMS_SCHEMA`` rows, given the unit IDs of whole, ``END``-terminated texts."""
        cells_per_group = math.ceil(self.units / self.count) * self.units
        local_ids = tokens // self.count
        row_offsets = (
            tokens - local_ids * self.count
        ) * cells_per_group + local_ids * self.units
        columns = {"team": np.arange(self.count)}
        for side, shift in zip(SIDES, (-1, 1)):
            cells, counts = np.unique(
                row_offsets + np.roll(tokens, shift), return_counts=True
            )
            splits = np.searchsorted(cells, columns["team"][1:] * cells_per_group)
            cells -= cells // cells_per_group * cells_per_group
            columns[side] = list(
                map(
                    _pack_sparse_counts,
                    np.split(cells, splits),
                    np.split(counts, splits),
                )
            )
        return pa.record_batch(columns)

    def entries(
        self, row: dict, side: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack one side of a group's row into arrays of units, neighbours and counts."""
        cells, counts = _unpack_sparse_counts(row[side])
        local_ids = cells // self.units
        return (
            local_ids * self.count + row["team"],
            cells - local_ids * self.units,
            counts,
        )


def cluster_units(
    bigrams: DataFrame, teams: Teams, n_classes: int, n_sweeps: int
) -> WordClasses:
    """Cluster units from the partial counts of :meth:`Teams.bigrams`. Return the highest-likelihood classes seen."""
    group_bigrams = materialize(
        bigrams.repartition("team")
        .sortWithinPartitions("team")
        .mapInArrow(_sum_bigrams_by_group, GROUP_BIGRAMS_SCHEMA)
    )
    class_ids = np.arange(1, n_classes, dtype=np.min_scalar_type(n_classes - 1))
    best = current = _count_class_bigrams(
        group_bigrams,
        teams,
        np.insert(np.resize(class_ids, teams.units - 1), 0, END),
        n_classes,
    )
    for round_index in range(n_sweeps * ROUNDS_PER_SWEEP):
        active_groups = group_bigrams.filter(
            F.col("team") % ROUNDS_PER_SWEEP == round_index % ROUNDS_PER_SWEEP
        )
        updates = active_groups.mapInArrow(
            partial(_run_exchange_step, teams, current), "team long, classes binary"
        ).toArrow()
        assignments = current.of_unit.copy()
        for row in updates.to_pylist():
            assignments[row["team"] :: teams.count] = np.frombuffer(
                row["classes"], assignments.dtype
            )
        if (assignments != current.of_unit).any():
            current = _count_class_bigrams(group_bigrams, teams, assignments, n_classes)
            best = max(best, current, key=WordClasses.likelihood)
    return best


def _pack_sparse_counts(cells: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [pack_numbers(np.diff(cells, prepend=0)), pack_numbers(counts)]


def _unpack_sparse_counts(packed: list[bytes]) -> SparseCounts:
    deltas, counts = map(unpack_numbers, packed)
    return deltas.cumsum(), counts


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def _sum_bigrams_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum partial counts into one row per group, merging incrementally to bound memory use for frequent words."""
    for group_id, rows in groupby(_iter_rows(batches), itemgetter("team")):
        buffers, n_buffered = {side: [] for side in SIDES}, 0
        for row in rows:
            for side, parts in buffers.items():
                parts.append(_unpack_sparse_counts(row[side]))
                n_buffered += len(parts[-1][0])
            if n_buffered > MAX_BUFFERED_CELLS:
                buffers, n_buffered = {
                    side: [_merge_sparse_counts(parts)]
                    for side, parts in buffers.items()
                }, 0
        yield pa.record_batch(
            {"team": [group_id]}
            | {
                side: [_pack_sparse_counts(*_merge_sparse_counts(parts))]
                for side, parts in buffers.items()
            }
        )


def _merge_sparse_counts(parts: list[SparseCounts]) -> SparseCounts:
    cells, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(cells, kind="stable")
    cells = cells.take(order)
    run_ends = np.flatnonzero(np.diff(cells, append=-1) != 0)
    return cells.take(run_ends), np.diff(
        counts.take(order).cumsum().take(run_ends), prepend=0
    )


def _count_class_bigrams(
    group_bigrams: DataFrame, teams: Teams, assignments: np.ndarray, n_classes: int
) -> WordClasses:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(n_classes**2)
        for row in _iter_rows(batches):
            units, neighbours, counts = teams.entries(row, "after")
            cells += np.bincount(
                assignments[units].astype(np.int64) * n_classes
                + assignments[neighbours],
                counts,
                n_classes**2,
            )
        yield pa.record_batch({"cells": [cells]})

    partial_counts = (
        group_bigrams.select("team", "after")
        .mapInArrow(count_partition, "cells array<double>")
        .toArrow()["cells"]
        .combine_chunks()
    )
    return WordClasses(
        assignments,
        partial_counts.flatten()
        .to_numpy()
        .reshape(-1, n_classes, n_classes)
        .sum(axis=0),
    )


def _run_exchange_step(
    teams: Teams, start: WordClasses, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reassign each group's units to their best classes, one mini-batch at a time, and yield the new assignments."""
    bigrams_per_block = int(
        np.clip(start.bigrams.sum() * SHARE_AT_ONCE, 1, BIGRAMS_AT_ONCE)
    )
    for row in _iter_rows(batches):
        state = WordClasses(start.of_unit.copy(), start.bigrams.copy())
        successor_entries, (units, predecessors, counts) = (
            teams.entries(row, side) for side in SIDES
        )
        units, neighbours, counts = map(
            np.concatenate,
            zip(successor_entries, (units, predecessors + teams.units, counts)),
        )
        order = np.argsort(units, kind="stable")[np.count_nonzero(units == END) :]
        units = units[order]
        neighbours = neighbours[order]
        counts = counts[order]
        offsets = np.append(np.flatnonzero(np.diff(units, prepend=-1) != 0), len(units))
        for unit_slice in block_slices(
            lengths_to_offsets(counts)[offsets], bigrams_per_block
        ):
            entry_slice = slice(offsets[unit_slice.start], offsets[unit_slice.stop])
            move_to_best_class(
                state, units[entry_slice], neighbours[entry_slice], counts[entry_slice]
            )
        yield pa.record_batch(
            {
                "team": [row["team"]],
                "classes": [state.of_unit[row["team"] :: teams.count].tobytes()],
            }
        )


def move_to_best_class(
    state: WordClasses,
    units: np.ndarray | int,
    neighbours: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Reassign each unit in place to the class with the highest likelihood gain, holding all other units fixed.

    ``units`` gives the unit for each entry in ``neighbours`` and must be sorted in ascending order. A successor
    is encoded as its unit ID, and a predecessor as its unit ID plus the total number of units.
    """
    bigrams = state.bigrams
    n_classes = len(state.bigrams)
    units = np.broadcast_to(units, neighbours.shape)
    offsets = np.concatenate(
        [[0], 1 + np.flatnonzero(units[1:] != units[:-1]), [len(units)]]
    )
    unique_units = units[offsets[:-1]]
    unit_indices = np.arange(len(offsets) - 1).repeat(offsets[1:] - offsets[:-1])
    is_predecessor = (neighbours >= len(state.of_unit)).astype(np.int64)
    neighbour_ids = neighbours - is_predecessor * len(state.of_unit)
    flat_indices = (2 * unit_indices + is_predecessor) * n_classes + state.of_unit.take(
        neighbour_ids
    )
    context_counts = np.bincount(
        flat_indices,
        counts * (neighbour_ids != units),
        len(unique_units) * 2 * n_classes,
    ).reshape(-1, 2, n_classes)
    self_counts = np.zeros(len(unique_units))
    self_indices = np.flatnonzero(neighbours == units)
    np.add.at(self_counts, unit_indices[self_indices], counts[self_indices])

    source_classes = state.of_unit[unique_units]
    target_classes = 1 + _compute_move_gains(
        bigrams, source_classes, context_counts, self_counts
    )[:, 1:].argmax(axis=1)
    state.of_unit[unique_units], moved = (
        target_classes,
        target_classes != source_classes,
    )
    if moved.any():
        affected_classes = np.concatenate(
            [source_classes[moved], target_classes[moved]]
        )[:, None]
        all_classes = np.arange(n_classes)
        cells = np.concatenate(
            [
                affected_classes * n_classes + all_classes,
                all_classes * n_classes + affected_classes,
                affected_classes * (n_classes + 1),
            ],
            axis=1,
        )
        deltas = np.concatenate(
            [
                context_counts[moved].reshape(-1, 2 * n_classes),
                self_counts[moved, None],
            ],
            axis=1,
        ).ravel()
        bigrams += np.bincount(
            cells.ravel(), np.concatenate([-deltas, deltas]), n_classes**2
        ).reshape(n_classes, -1)


def _compute_move_gains(
    bigrams: np.ndarray,
    source_classes: np.ndarray,
    context_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Compute the likelihood gain of adding each unit to each class, after removing it from its source class.

    ``context_counts`` holds each unit's successor and predecessor counts by class. It excludes the bigrams in
    which a unit follows itself, which are given in ``self_counts``.
    """
    # Off the diagonal, only the columns and rows of a unit's neighbouring classes can change.
    n_classes = len(bigrams)
    flat_indices = np.flatnonzero(context_counts != 0)
    vectors = np.concatenate([bigrams.T, bigrams])
    increments = context_counts.take(flat_indices)
    entry_indices = np.arange(len(flat_indices))
    unit_indices, vector_indices = np.divmod(flat_indices, 2 * n_classes)
    (sides, neighbour_classes), entry_sources = (
        np.divmod(vector_indices, n_classes),
        source_classes[unit_indices],
    )
    entry_gains = _line_gains(vectors, vector_indices, increments)

    # Removing a unit reduces one cell of each vector, and every cell in its source class's row and column.
    in_source = np.flatnonzero(neighbour_classes == entry_sources)
    reduced_counts = vectors[vector_indices, entry_sources] - increments
    entry_gains[entry_indices, entry_sources] = _gain(reduced_counts, increments)
    entry_gains[in_source] = _gain(
        vectors[vector_indices[in_source]]
        - context_counts[unit_indices[in_source], 1 - sides[in_source]],
        increments[in_source, None],
    )
    entry_gains[entry_indices, neighbour_classes] = 0

    diagonal_increments = (
        context_counts[:, 0] + context_counts[:, 1] + self_counts[:, None]
    )
    unit_counts = (context_counts[:, 0].sum(axis=1) + self_counts)[:, None]
    gains = _class_gains(bigrams.diagonal(), source_classes, diagonal_increments)
    gains -= 2 * _class_gains(
        bigrams.sum(axis=1), source_classes, unit_counts.repeat(n_classes, axis=1)
    )
    n_entries = np.bincount(unit_indices, minlength=len(source_classes))
    gains[n_entries > 0] += np.add.reduceat(
        entry_gains, (n_entries.cumsum() - n_entries)[n_entries > 0]
    )
    return gains


def _line_gains(
    vectors: np.ndarray, vector_indices: np.ndarray, increments: np.ndarray
) -> np.ndarray:
    """Compute the :func:`_gain` of incrementing every cell of each selected row or column of the class bigram matrix.

    Rare words mostly add the same small counts to the same vectors, so each distinct pair is computed only once.
    """
    pairs = pa.array(
        increments.astype(np.int64) * len(vectors) + vector_indices
    ).dictionary_encode()
    pair_indices = pairs.indices.to_numpy()
    vectors = vectors.astype(np.int64)
    increments, vector_indices = np.divmod(pairs.dictionary.to_numpy(), len(vectors))
    cells = vectors.take(vector_indices, axis=0)
    cells += increments[:, None]
    gains = _integer_x_log_x(cells)
    gains -= _integer_x_log_x(vectors).take(vector_indices, axis=0)
    return gains.take(pair_indices, axis=0)


def _class_gains(
    counts: np.ndarray, source_classes: np.ndarray, increments: np.ndarray
) -> np.ndarray:
    """Compute the per-class :func:`_gain` of each unit's ``increments``, which its source class already includes."""
    baseline = _x_log_x(counts)
    unit_indices = np.arange(len(source_classes))
    gains = _x_log_x(counts + increments) - baseline
    gains[unit_indices, source_classes] = baseline[source_classes] - _x_log_x(
        counts[source_classes] - increments[unit_indices, source_classes]
    )
    return gains


def _gain(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    terms = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(terms, out=terms), out=terms)


def _integer_x_log_x(counts: np.ndarray) -> np.ndarray:
    terms = _x_log_x_table().take(counts, mode="clip")
    large_indices = np.flatnonzero(counts >= X_LOG_X_TABLE_SIZE)
    terms.put(large_indices, _x_log_x(counts.take(large_indices)))
    return terms


@cache
def _x_log_x_table() -> np.ndarray:
    return _x_log_x(np.arange(X_LOG_X_TABLE_SIZE))
