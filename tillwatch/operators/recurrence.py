"""Stateful processing of each key's ordered rows, where every update depends on the previous state.

Window functions can't express "the previous accepted row", so the updates run in NumPy. Spark does
the rest: a single shuffle co-locates and sorts each key's initial state and rows, which are then streamed
in Arrow batches spanning many keys. A task never holds more than one batch.

Hot keys are split into chunks that are processed in parallel from estimated initial states. The estimates
are updated from the final states of the preceding chunks until they reach a fixed point, where they are exact.
The chunk count is bounded by the number of shuffle partitions (see ``skew``), regardless of data size.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillwatch.operators.skew import CHUNK_COL, split_hot_keys
from tillwatch.schemas import build_schema
from tillwatch.storage.scratch import cached

log = logging.getLogger(__name__)

PASSES_BEFORE_REESTIMATE = 4

IS_ROW_COL = "_is_row"

Columns = dict[str, pa.Array]
State = dict[str, object]


class StateUpdater:
    """Updates a subset of the state columns over one batch of sorted rows.

    Attributes:
        state: the state columns that it updates.
        adds: names and types of the additional columns that it returns.
        private: internal columns that are excluded from the output.
        steers: whether its state affects the outcome of later rows, rather than only accumulating statistics.
    """

    state: Sequence[str]
    adds: dict[str, DataType] = {}
    private: Sequence[str] = ()
    steers = True

    def __call__(self, rows: Columns, is_start: np.ndarray) -> Columns:
        """Return the state immediately *before* each row.

        ``is_start`` marks the first row of each key, whose state columns hold the initial state. A row
        whose event columns are all null must leave the state unchanged.
        """
        raise NotImplementedError

    def hand_on(self, initial: State, estimated: State, final: State) -> State:
        """Predict a chunk's final state from ``initial``, given that a run from ``estimated`` produced ``final``."""
        changed = any(final[name] != estimated[name] for name in self.state)
        return {name: (final if changed else initial)[name] for name in self.state}


def with_running_state(
    rows: DataFrame,
    initial_states: DataFrame,
    key: str,
    order: Sequence[str],
    updaters: Sequence[StateUpdater],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add the state before each row, computed by applying ``updaters`` to the key's preceding rows.

    Args:
        rows: events with a non-null ``key``; the last ``order`` column must be unique within each key.
        initial_states: at most one row per key. Missing keys start with an all-null state.
        updaters: applied to each batch in sequence; each sees the output of the previous ones.
        sample: see ``skew.split_hot_keys``.
    """
    chunks = split_hot_keys(rows, key, order, sample)
    walker = _Walker(
        key, [name for name in initial_states.columns if name != key], updaters
    )
    chunk_states = initial_states.withColumn(CHUNK_COL, F.lit(0))
    if chunks.hot_rows is not None:
        chunk_states = chunk_states.unionByName(
            _resolve_initial_states(chunks.hot_rows, initial_states, order, walker)
        )

    merged = chunks.rows.withColumn(IS_ROW_COL, F.lit(True)).unionByName(
        chunk_states.withColumn(IS_ROW_COL, F.lit(False)), allowMissingColumns=True
    )
    types = {field.name: field.dataType for field in merged.schema}
    for updater in updaters:
        types |= updater.adds
    internal_cols = {CHUNK_COL, IS_ROW_COL}.union(
        *(updater.private for updater in updaters)
    )
    types = {
        name: data_type
        for name, data_type in types.items()
        if name not in internal_cols
    }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in walker.walk(batches):
            yield batch.select(list(types)).filter(batch[IS_ROW_COL])

    sorted_rows = merged.repartition(key, CHUNK_COL).sortWithinPartitions(
        key, CHUNK_COL, IS_ROW_COL, *order
    )
    return sorted_rows.mapInArrow(process_partition, build_schema(**types))


@dataclass
class _ChunkState:
    """Iteration state for one chunk of a hot key.

    Attributes:
        opening: the current estimate of the chunk's initial state.
        guessed: the initial state used in its last evaluation.
        closing: the final state produced by its last evaluation.
    """

    opening: State
    guessed: State | None = None
    closing: State | None = None


def _resolve_initial_states(
    hot_rows: DataFrame, seeds: DataFrame, order: Sequence[str], walker: "_Walker"
) -> DataFrame:
    """Compute the exact initial state of every hot-key chunk by fixed-point iteration from the per-key ``seeds``.

    The rows are sorted once, and each pass re-evaluates the chunks whose initial state changed, without a shuffle.
    A key's first stale chunk always has an exact initial state, so every pass resolves at least that chunk. Two
    passes suffice if runs from different initial states converge within a chunk, which happens at the first row
    that both accept.
    """
    key, spark = walker.key, hot_rows.sparkSession
    with cached(
        hot_rows.repartition(key, CHUNK_COL).sortWithinPartitions(
            key, CHUNK_COL, *order
        )
    ) as sorted_rows:
        chunk_ids = sorted_rows.select(key, CHUNK_COL).distinct()
        seeded_chunks = chunk_ids.join(
            seeds.join(F.broadcast(chunk_ids), key, "left_semi"), key, "left"
        )
        initial_estimates = seeded_chunks.toArrow().sort_by(
            [(key, "ascending"), (CHUNK_COL, "ascending")]
        )
        chunks = {
            (state[key], state[CHUNK_COL]): _ChunkState(state)
            for state in initial_estimates.to_pylist()
        }
        chunk_groups = [
            list(group)
            for _, group in groupby(chunks.values(), lambda chunk: chunk.opening[key])
        ]

        passes, reestimate_at = 0, PASSES_BEFORE_REESTIMATE
        while stale := [
            chunk.opening for chunk in chunks.values() if walker.is_stale(chunk)
        ]:
            passes += 1
            log.info("hot keys, pass %d: walking %d pieces", passes, len(stale))
            evaluator = _FinalStateEvaluator(
                walker, pa.RecordBatch.from_pylist(stale, initial_estimates.schema)
            )
            stale_rows = sorted_rows.filter(
                f"{CHUNK_COL} IN ({', '.join(str(state[CHUNK_COL]) for state in stale)})"
            )
            for final_state in (
                stale_rows.mapInArrow(evaluator, seeded_chunks.schema)
                .toArrow()
                .to_pylist()
            ):
                chunk = chunks[final_state[key], final_state[CHUNK_COL]]
                chunk.guessed, chunk.closing = chunk.opening, final_state
            for group in chunk_groups:
                walker.correct(group, afresh=passes == reestimate_at)
            reestimate_at *= 2 if passes == reestimate_at else 1
    initial_states = pa.Table.from_pylist(
        [chunk.opening for chunk in chunks.values()], initial_estimates.schema
    )
    return spark.createDataFrame(initial_states, seeded_chunks.schema)


@dataclass(frozen=True)
class _Walker:
    """Applies state updaters to the Arrow batches of one sorted partition."""

    key: str
    seed_columns: Sequence[str]
    walks: Sequence[StateUpdater]

    def walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with the state before each row. A chunk's first row must hold its initial state."""
        # Carry each batch's last row, with the state before it, into the next batch to initialize its state.
        carryover: Columns = {}
        for batch in batches:
            rows = dict(zip(batch.schema.names, batch.columns))
            if carryover:
                rows = {
                    name: pa.concat_arrays([carryover[name], column])
                    for name, column in rows.items()
                }
            is_start = self.opens(rows)
            start_indices = np.maximum.accumulate(
                np.where(is_start, np.arange(len(is_start)), 0)
            )
            rows |= {name: rows[name].take(start_indices) for name in self.seed_columns}
            for updater in self.walks:
                rows |= updater(rows, is_start)
            yield pa.RecordBatch.from_pydict(rows)[1 if carryover else 0 :]
            carryover = {name: column[-1:] for name, column in rows.items()}

    def opens(self, rows: Columns | pa.RecordBatch) -> np.ndarray:
        key, chunk = rows[self.key], rows[CHUNK_COL]
        is_boundary = pc.or_(
            pc.not_equal(key[1:], key[:-1]), pc.not_equal(chunk[1:], chunk[:-1])
        )
        return np.concatenate([[True], is_boundary.to_numpy(zero_copy_only=False)])

    def is_stale(self, chunk: _ChunkState) -> bool:
        """Check whether the chunk still needs to be evaluated from its current initial state."""
        decision_cols = (
            name for updater in self.walks if updater.steers for name in updater.state
        )
        return chunk.guessed is None or any(
            chunk.opening[name] != chunk.guessed[name] for name in decision_cols
        )

    def correct(self, chunks: list[_ChunkState], afresh: bool) -> None:
        """Set the initial state of each of a key's chunks to the predicted final state of the previous chunk.

        Repeated corrections mean that the state has changed permanently (e.g. to another city) to a value that runs
        from the seed never reach. With ``afresh``, the last exact state becomes the estimate for all later chunks.
        """
        is_exact = True
        for chunk, next_chunk in zip(chunks, chunks[1:]):
            is_exact = is_exact and not self.is_stale(chunk)
            final = chunk.guessed if afresh and not is_exact else chunk.closing
            for updater in self.walks:
                predicted = updater.hand_on(
                    chunk.opening,
                    chunk.guessed,
                    final if updater.steers else chunk.closing,
                )
                next_chunk.opening = next_chunk.opening | predicted


@dataclass(frozen=True)
class _FinalStateEvaluator:
    """Computes the final state of each chunk in a sorted partition that has an initial state in ``openings``."""

    walker: _Walker
    openings: pa.RecordBatch

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {
            self._name(run): run.take([run.num_rows - 1])
            for run in self.walker.walk(self._framed(batches))
        }
        return (state.select(self.openings.schema.names) for state in states.values())

    def _framed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split batches by chunk, adding the initial state and a trailing null row that captures the final state."""
        chunk_ids = zip(
            self.openings[self.walker.key].to_pylist(),
            self.openings[CHUNK_COL].to_pylist(),
        )
        index_by_chunk = {chunk_id: index for index, chunk_id in enumerate(chunk_ids)}
        for batch in map(_cast_timestamps_to_utc, batches):
            for row_indices in np.split(
                np.arange(batch.num_rows), np.flatnonzero(self.walker.opens(batch))[1:]
            ):
                rows = batch.take(
                    pa.concat_arrays([pa.array(row_indices), pa.nulls(1, pa.int64())])
                )
                if (index := index_by_chunk.get(self._name(rows))) is not None:
                    initial = self.openings.take(np.full(rows.num_rows, index))
                    yield pa.record_batch(
                        {
                            name: part[name]
                            for part in (rows, initial)
                            for name in part.schema.names
                        }
                    )

    def _name(self, rows: pa.RecordBatch) -> tuple:
        return rows[self.walker.key][0].as_py(), rows[CHUNK_COL][0].as_py()


def _cast_timestamps_to_utc(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cast timestamps to UTC to match data collected on the driver. Tasks receive them in the session time zone."""
    utc = pa.timestamp("us", "UTC")
    return batch.cast(
        pa.schema(
            f.with_type(utc) if pa.types.is_timestamp(f.type) else f
            for f in batch.schema
        )
    )
