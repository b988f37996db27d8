"""Vectorized card profile state updaters for :func:`recurrence.with_running_state`.

An updater only computes the profile in effect before each payment; the verdict and reason are then derived
with Spark expressions (``rules.classify``). Numbers are stored as floats, with NaN for null: all values are
small enough to be exact, and any comparison with a missing value is false, as the rules require.

Within a batch, row i has two *slots*: 2i holds the state from its seed columns and 2i + 1 holds its own values.
Slot indices increase with row order, so the effective value is in the highest slot written so far.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.config import ControlChart, Limits
from tillwatch.functions.geo import KM_PER_DEGREE
from tillwatch.operators.recurrence import Columns, State, StateUpdater
from tillwatch.schemas import DOUBLE, LONG, MAX_AMOUNT, TIME

# Maps each profile column that a genuine payment overwrites to its source column in the payment.
LAST_USE_COLUMNS = {
    "last_postcode": "postcode",
    "last_lat": "lat",
    "last_lon": "lon",
    "last_ts": "event_ts",
}

LOOKAHEAD = 4
ROWS_PER_LANE = 48


@dataclass(frozen=True)
class TravelUpdater(StateUpdater):
    """Updates the last-use location and time on each genuine payment and each write to those cells.

    Rows with a non-null ``cell`` are writes from external systems. ``suffix`` namespaces the state columns
    when several updaters with different limits run over the same rows.
    """

    limits: Limits
    suffix: str = ""

    @property
    def state(self) -> list[str]:
        return [name + self.suffix for name in LAST_USE_COLUMNS]

    @property
    def adds(self) -> dict:
        return {"distance_km" + self.suffix: DOUBLE}

    @property
    def private(self) -> list[str]:
        return ["lat", "lon", "last_lat" + self.suffix, "last_lon" + self.suffix]

    def __call__(self, rows: Columns, is_key_start: np.ndarray) -> Columns:
        slots = {
            name: _interleave_slots(rows[name + self.suffix], rows[source])
            for name, source in LAST_USE_COLUMNS.items()
        }
        postcode, lat, lon, epoch_secs = map(_to_float_array, slots.values())
        score, ucl, amount = (
            _to_float_array(rows[name]) for name in ("score", "ucl", "amount")
        )
        location_write_slots = _find_effective_slots(
            is_key_start, _cell_write_mask(rows, "postcode")
        )
        time_write_slots = _find_effective_slots(
            is_key_start, _cell_write_mask(rows, "transaction_dt")
        )

        is_unrated = (score == 0) & (ucl == 0) & ~np.isnan(amount)
        within_limits = (score >= self.limits.min_score) & (amount <= ucl)
        candidates = np.flatnonzero(is_unrated | (within_limits & ~np.isnan(lat[1::2])))
        candidate_slots = np.concatenate([[-1], 2 * candidates + 1])

        def is_genuine(previous, current):
            current_slot = candidate_slots[current]
            row = current_slot // 2
            location_slot = np.maximum(
                candidate_slots[previous], location_write_slots[row]
            )
            time_slot = np.maximum(candidate_slots[previous], time_write_slots[row])
            distance_km = _great_circle_km(
                lat[location_slot],
                lon[location_slot],
                lat[current_slot],
                lon[current_slot],
            )
            is_reachable = distance_km <= self.limits.max_speed * np.abs(
                epoch_secs[current_slot] - epoch_secs[time_slot]
            )
            return (is_unrated[row] & (postcode[location_slot] == 0)) | (
                within_limits[row] & is_reachable
            )

        genuine_mask = np.zeros(len(is_key_start), dtype=bool)
        genuine_mask[candidates] = mark_accepted_chain(
            len(candidate_slots), is_genuine
        )[1:]
        genuine_slots = _find_effective_slots(is_key_start, genuine_mask)
        last_use = _get_last_use_columns(
            slots,
            np.maximum(genuine_slots, location_write_slots),
            np.maximum(genuine_slots, time_write_slots),
        )
        return {
            name + self.suffix: column
            for name, column in (last_use | {"genuine": pa.array(genuine_mask)}).items()
        }


class RatingUpdater(StateUpdater):
    """Applies external writes to the score and limit. Any write creates a profile for an unknown card."""

    state = ("has_profile", "score", "ucl")

    def __call__(self, rows: Columns, is_key_start: np.ndarray) -> Columns:
        is_write = rows["cell"].is_valid()
        write_slots = _find_effective_slots(
            is_key_start, is_write.to_numpy(zero_copy_only=False)
        )
        cells = {
            name: _interleave_slots(rows[name], rows["cell_number"]).take(
                _find_effective_slots(is_key_start, _cell_write_mask(rows, name))
            )
            for name in ("score", "ucl")
        }
        return cells | {
            "has_profile": _interleave_slots(rows["has_profile"], is_write).take(
                write_slots
            )
        }

    def hand_on(
        self, start_state: State, assumed_state: State, end_state: State
    ) -> State:
        """Propagate each cell to the next chunk separately, since cells are written independently."""
        return {
            name: (
                start_state if end_state[name] == assumed_state[name] else end_state
            )[name]
            for name in self.state
        }


@dataclass(frozen=True)
class RunningStatsUpdater(StateUpdater):
    """Tracks running statistics over a card's prior payments for reporting. Runs after a :class:`TravelUpdater`.

    The state holds the latest event time, the number of genuine payments and the number not declined as fraud.
    """

    limits: Limits

    types = {"newest_ts": TIME, "genuine_before": LONG, "unrefused_before": LONG}
    state = tuple(types)
    steers = False

    def __call__(self, rows: Columns, is_key_start: np.ndarray) -> Columns:
        cells = score, ucl, *_ = [
            _to_float_array(rows[name])
            for name in ("score", "ucl", "last_postcode", "last_ts")
        ]
        amount = _to_float_array(rows["amount"])
        is_genuine = rows["genuine"].to_numpy(zero_copy_only=False)
        damaged_profile = (
            (_to_float_array(rows["has_profile"]) == 1)
            & np.isnan(cells).any(axis=0)
            & ~np.isnan(amount)
        )
        unknown_location = (
            (score >= self.limits.min_score)
            & (amount <= ucl)
            & np.isnan(_to_float_array(rows["distance_km"]))
        )
        count_masks = {
            "genuine_before": is_genuine,
            "unrefused_before": is_genuine | damaged_profile | unknown_location,
        }

        card_idx = np.cumsum(is_key_start) - 1
        card_starts = np.flatnonzero(is_key_start)
        running_counts = {}
        for name, mask in count_masks.items():
            prior_counts = np.cumsum(mask) - mask
            running_counts[name] = pa.array(
                rows[name].fill_null(0).to_numpy()
                + prior_counts
                - prior_counts[card_starts][card_idx]
            )

        # With slots ranked by (card, time), the running maximum rank identifies the card's latest timestamp so far.
        timestamps = _interleave_slots(rows["newest_ts"], rows["event_ts"])
        sort_order = np.lexsort(
            [
                np.nan_to_num(_to_float_array(timestamps), nan=-np.inf),
                np.repeat(card_idx, 2),
            ]
        )
        return running_counts | {
            "newest_ts": timestamps.take(
                sort_order[np.maximum.accumulate(np.argsort(sort_order))[::2]]
            )
        }

    def hand_on(
        self, start_state: State, assumed_state: State, end_state: State
    ) -> State:
        counts = {
            name: (start_state[name] or 0)
            + end_state[name]
            - (assumed_state[name] or 0)
            for name in self.state[1:]
        }
        return counts | {
            "newest_ts": max(
                filter(None, [start_state["newest_ts"], end_state["newest_ts"]])
            )
        }


@dataclass(frozen=True)
class AdaptiveLimitUpdater(StateUpdater):
    """Recomputes ``ucl`` from ``recent_amounts``, a sliding window of the card's genuine payment amounts.

    Each accepted amount changes the next limit, so rows depend on their predecessors. To vectorize this, a batch is
    split into *lanes* (short runs of one card's rows) that advance in lockstep. A card's later lanes start from an
    assumed state and are recomputed until their start state matches the previous lane's end state.
    """

    limits: Limits
    chart: ControlChart

    state = (*LAST_USE_COLUMNS, "recent_amounts")
    adds = {"distance_km": DOUBLE}
    private = ("lat", "lon", "last_lat", "last_lon", "recent_amounts")

    def __call__(self, rows: Columns, is_key_start: np.ndarray) -> Columns:
        slots = {
            name: _interleave_slots(rows[name], rows[source])
            for name, source in LAST_USE_COLUMNS.items()
        }
        postcode, lat, lon, epoch_secs = map(_to_float_array, slots.values())
        score, stored_ucl, amount = (
            _to_float_array(rows[name]) for name in ("score", "ucl", "amount")
        )

        def advance_states(states: np.ndarray, row: np.ndarray) -> np.ndarray:
            """Apply one row to each state. A state holds the last-use slot, the limit and the NaN-padded window."""
            last_slot = states[:, 0].astype(int)
            ucl = states[:, 1]
            current_slot = 2 * row + 1
            distance_km = _great_circle_km(
                lat[last_slot], lon[last_slot], lat[current_slot], lon[current_slot]
            )
            is_reachable = distance_km <= self.limits.max_speed * np.abs(
                epoch_secs[current_slot] - epoch_secs[last_slot]
            )
            is_new_card = (
                (score[row] == 0)
                & (ucl == 0)
                & (postcode[last_slot] == 0)
                & ~np.isnan(amount[row])
            )
            is_genuine = is_new_card | (
                (score[row] >= self.limits.min_score)
                & (amount[row] <= ucl)
                & is_reachable
            )
            windows = np.column_stack([states[is_genuine, 3:], amount[row[is_genuine]]])
            states[is_genuine] = np.column_stack(
                [
                    current_slot[is_genuine],
                    self._limits(windows, ucl[is_genuine]),
                    windows,
                ]
            )
            return states

        row_indices = np.arange(len(is_key_start))
        key_start_row = np.maximum.accumulate(np.where(is_key_start, row_indices, 0))
        lane_starts = np.flatnonzero((row_indices - key_start_row) % ROWS_PER_LANE == 0)
        windows = _to_left_padded_matrix(
            rows["recent_amounts"].take(lane_starts), self.chart.window
        )
        start_states = np.column_stack(
            [
                2 * key_start_row[lane_starts],
                self._limits(windows, stored_ucl[lane_starts]),
                windows,
            ]
        )
        row_states = _compute_lane_states(
            start_states, lane_starts, is_key_start, advance_states
        )

        last_slot, windows = row_states[:, 0].astype(int), row_states[:, 2:]
        is_filled = ~np.isnan(windows)
        list_type = rows["recent_amounts"].type
        amounts = pa.array(windows[is_filled]).cast(list_type.value_type)
        return _get_last_use_columns(slots, last_slot, last_slot) | {
            "recent_amounts": pa.ListArray.from_arrays(
                np.append(0, is_filled.sum(axis=1).cumsum()), amounts, list_type
            ),
            "ucl": pa.array(row_states[:, 1], from_pandas=True).cast(rows["ucl"].type),
        }

    def _limits(self, windows: np.ndarray, stored_ucl: np.ndarray) -> np.ndarray:
        """Return the exact control limit of each full window, rounded down, or ``stored_ucl`` for partial windows.

        Doubles lose precision when the sum of squares is large, so those few windows fall back to Python integers.
        """
        size = self.chart.window
        factor = self.chart.factor
        total = windows.sum(axis=1)
        sum_squares = np.square(windows).sum(axis=1)
        scaled_stddev = np.floor(
            np.sqrt(factor**2 * np.maximum(size * sum_squares - total**2, 0))
        )
        for i in np.flatnonzero(factor**2 * size * sum_squares >= 2**52):
            amounts = list(map(int, windows[i]))
            scaled_stddev[i] = math.isqrt(
                factor**2
                * (size * sum(amount**2 for amount in amounts) - sum(amounts) ** 2)
            )
        return np.where(
            np.isnan(total),
            stored_ucl,
            np.minimum((total + scaled_stddev) // size, MAX_AMOUNT),
        )


def _compute_lane_states(
    start_states: np.ndarray,
    lane_starts: np.ndarray,
    is_key_start: np.ndarray,
    advance_states: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the state before each row, iterating to a fixed point. Each card's first lane must start from its true state."""
    lengths = np.diff(lane_starts, append=len(is_key_start))
    has_next_lane = np.append(~is_key_start[lane_starts[1:]], False)
    row_states = np.empty((len(is_key_start), start_states.shape[1]))
    stale_lanes = np.arange(len(lane_starts))
    while stale_lanes.size:
        states = start_states[stale_lanes]
        for step in range(lengths[stale_lanes].max()):
            is_active = lengths[stale_lanes] > step
            row = lane_starts[stale_lanes[is_active]] + step
            row_states[row] = states[is_active]
            states[is_active] = advance_states(states[is_active], row)
        end_states = states[has_next_lane[stale_lanes]]
        next_lanes = stale_lanes[has_next_lane[stale_lanes]] + 1
        stale_lanes = next_lanes[
            ~np.isclose(
                end_states, start_states[next_lanes], rtol=0, atol=0, equal_nan=True
            ).all(axis=1)
        ]
        start_states[next_lanes] = end_states
    return row_states


def _to_left_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Return a matrix of the last ``width`` values of each list, left-padded with NaN."""
    values = _to_float_array(lists.flatten())
    row_idx = pc.list_parent_indices(lists).to_numpy()
    col_idx = (
        width + np.arange(len(values)) - np.searchsorted(row_idx, row_idx, side="right")
    )
    matrix = np.full((len(lists), width), np.nan)
    matrix[row_idx[col_idx >= 0], col_idx[col_idx >= 0]] = values[col_idx >= 0]
    return matrix


def mark_accepted_chain(
    size: int, accepts: Callable[[np.ndarray | int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a mask of the greedy chain from item 0, where each item links to the first later one it ``accepts``.

    Most items accept one of the next few, which a vectorized lookahead resolves. The Python loop only
    visits runs of rejected items, and scans long runs in exponentially growing blocks.
    """
    indices = np.arange(size)
    successors, pending = indices + 1, indices
    for _ in range(LOOKAHEAD):
        pending = pending[successors[pending] < size]
        pending = pending[~accepts(pending, successors[pending])]
        successors[pending] += 1
    unresolved = set(pending.tolist())

    in_chain, cursor = np.ones(size, dtype=bool), 0
    for i in np.flatnonzero(successors > indices + 1).tolist():
        if i < cursor:
            continue
        cursor, block_size = int(successors[i]), 64
        while i in unresolved and cursor < size:
            matches = np.flatnonzero(accepts(i, indices[cursor : cursor + block_size]))
            if matches.size:
                cursor += int(matches[0])
                break
            cursor = cursor + block_size
            block_size = 4 * block_size
        in_chain[i + 1 : cursor] = False
    return in_chain


def _interleave_slots(seed_values: pa.Array, row_values: pa.Array) -> pa.Array:
    return pa.concat_arrays([seed_values, row_values]).take(
        np.arange(2 * len(row_values)).reshape(2, -1).T.ravel()
    )


def _find_effective_slots(is_key_start: np.ndarray, is_write: np.ndarray) -> np.ndarray:
    """For each row, return the slot of the card's last preceding write, or its seed slot if there is none."""
    seed_slot = 2 * np.arange(len(is_key_start))
    follows_write = np.concatenate([[False], is_write[:-1]])
    return np.maximum.accumulate(
        np.where(is_key_start, seed_slot, np.where(follows_write, seed_slot - 1, 0))
    )


def _cell_write_mask(rows: Columns, cell: str) -> np.ndarray:
    if "cell" not in rows:
        return np.zeros(len(rows["amount"]), dtype=bool)
    return pc.equal(rows["cell"], cell).fill_null(False).to_numpy(zero_copy_only=False)


def _get_last_use_columns(
    slots: Columns, location_slots: np.ndarray, time_slots: np.ndarray
) -> Columns:
    """Return the last-use location and time at the given slots, plus each row's distance from that location."""
    lat = _to_float_array(slots["last_lat"])
    lon = _to_float_array(slots["last_lon"])
    distance_km = _great_circle_km(
        lat[location_slots], lon[location_slots], lat[1::2], lon[1::2]
    )
    last_use = {
        name: column.take(time_slots if name == "last_ts" else location_slots)
        for name, column in slots.items()
    }
    return last_use | {"distance_km": pa.array(distance_km, from_pandas=True)}


def _to_float_array(column: pa.Array) -> np.ndarray:
    if pa.types.is_timestamp(column.type):
        column = pc.divide(column.cast(pa.int64()), 1_000_000)
    return column.cast(pa.float64()).to_numpy(zero_copy_only=False)


def _great_circle_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """NumPy equivalent of ``geo.great_circle_km``."""
    sin_half_dlat = np.sin(np.radians(lat2 - lat1) / 2)
    sin_half_dlon = np.sin(np.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + np.cos(np.radians(lat1))
        * np.cos(np.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        np.degrees(2 * np.atan2(np.sqrt(haversine), np.sqrt(np.abs(1 - haversine))))
        * KM_PER_DEGREE
    )
