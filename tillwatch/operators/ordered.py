"""Skew-aware ordered window functions that split hot keys across tasks.

All functions require a non-null key, and the last ``order`` column must be unique within each key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.operators.keyed import latest_per_key
from tillwatch.operators.skew import CHUNK_COL, split_hot_keys
from tillwatch.storage.scratch import materialize

IS_OVERLAP_COL = "_borrowed"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` that can be computed per chunk and then merged.

    Attributes:
        over_window: aggregates a column over an ordered window.
        over_group: aggregates a column over an unordered group, given each row's sort key.
        combine: merges the result for the current chunk with the result for all preceding chunks.
    """

    value: Column
    over_window: Callable[[Column], Column]
    over_group: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value,
        over_window=F.sum,
        over_group=lambda column, _: F.sum(column),
        combine=lambda current, preceding: F.coalesce(current, F.lit(0))
        + F.coalesce(preceding, F.lit(0)),
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows, which is null if there are none."""
    return RunningAggregate(
        value,
        over_window=F.max,
        over_group=lambda column, _: F.max(column),
        combine=F.greatest,
    )


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value in the preceding rows. Over a union of two tables, this is an as-of join."""
    return RunningAggregate(
        value,
        over_window=lambda column: F.last(column, ignorenulls=True),
        over_group=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def preceding_chunks_window(key: str) -> WindowSpec:
    """Return a window over a key's preceding chunks, for a table with one row per key and chunk."""
    return (
        Window.partitionBy(key)
        .orderBy(CHUNK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates(
    rows: DataFrame, key: str, order: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order`` and excluding the current row.

    The window is evaluated per chunk, then combined with the aggregates of the preceding chunks. Those come
    from a table with one row per chunk, which is broadcast because the shuffle partition count bounds its size.
    """
    chunks = split_hot_keys(rows, key, order)
    window = (
        Window.partitionBy(key, CHUNK_COL)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = chunks.rows.withColumns(
        {name: c.over_window(c.value).over(window) for name, c in columns.items()}
    )
    prefix_cols = dict.fromkeys(columns, F.lit(None))
    if chunks.hot_rows is not None:
        sort_key = F.struct(*order)
        chunk_aggs = chunks.hot_rows.groupBy(key, CHUNK_COL).agg(
            *(
                c.over_group(c.value, sort_key).alias(name)
                for name, c in columns.items()
            )
        )
        prefix_aggs = chunk_aggs.select(
            key,
            CHUNK_COL,
            *(
                c.over_window(F.col(name))
                .over(preceding_chunks_window(key))
                .alias(f"_{name}")
                for name, c in columns.items()
            ),
        )
        result = result.join(F.broadcast(prefix_aggs), [key, CHUNK_COL], "left")
        prefix_cols = {name: F.col(f"_{name}") for name in columns}
    combined = [
        c.combine(F.col(name), prefix_cols[name]).alias(name)
        for name, c in columns.items()
    ]
    return result.select(*rows.columns, *combined)


def with_lookback(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    lookback: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window expressions that look at most ``lookback`` rows back, such as lags and moving averages.

    ``columns`` takes the ordered per-key window and returns the new columns.
    """
    window = Window.partitionBy(key, CHUNK_COL).orderBy(*order)
    return drop_overlap_rows(
        add_overlap_rows(rows, key, order, lookback).withColumns(columns(window))
    )


def add_overlap_rows(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    lookback: int,
    only: Column | None = None,
) -> DataFrame:
    """Split hot keys into chunks, and copy into each chunk the preceding ``lookback`` rows that match ``only``.

    Windows partitioned by the key and ``CHUNK_COL`` can then look back that far. Undo with :func:`drop_overlap_rows`.
    """
    chunks = split_hot_keys(rows, key, order)
    original_rows = chunks.rows.withColumn(IS_OVERLAP_COL, F.lit(False))
    if chunks.hot_rows is None or lookback == 0:
        return original_rows
    hot_rows = materialize(chunks.hot_rows)
    candidates = hot_rows if only is None else hot_rows.filter(only)
    last_chunks = hot_rows.groupBy(key).agg(F.max(CHUNK_COL).alias("_last_piece"))
    chunk_tails = latest_per_key(candidates, [key, CHUNK_COL], order, lookback).join(
        last_chunks, key
    )
    # Copy each row into later chunks, up to and including the one where it leaves the lookback window.
    end_chunk = F.coalesce(
        F.lead(CHUNK_COL, lookback).over(Window.partitionBy(key).orderBy(*order)),
        "_last_piece",
    )
    overlap_rows = (
        chunk_tails.withColumn("_last_piece", end_chunk)
        .filter(F.col("_last_piece") > F.col(CHUNK_COL))
        .withColumn(
            CHUNK_COL, F.explode(F.sequence(F.col(CHUNK_COL) + 1, "_last_piece"))
        )
    )
    return original_rows.unionByName(
        overlap_rows.withColumn(IS_OVERLAP_COL, F.lit(True)).drop("_last_piece")
    )


def drop_overlap_rows(rows: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns added by :func:`add_overlap_rows`."""
    return rows.filter(~F.col(IS_OVERLAP_COL)).drop(IS_OVERLAP_COL, CHUNK_COL)
