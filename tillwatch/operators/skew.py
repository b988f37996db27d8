"""Hot key detection, salting and range splitting for skewed data.

A corporate card or web gateway can account for a third of all rows. A key is *hot* if its row count exceeds
both half the average shuffle partition size and ``spark.tillwatch.hotKeyRows``. With P shuffle
partitions there are therefore fewer than 2P hot keys and 10P chunks, regardless of data size.
The choice of hot keys affects only partitioning, never results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwatch.functions.constants import typed_literal
from tillwatch.operators.sizing import count_below, estimate_input_bytes
from tillwatch.schemas import TIME
from tillwatch.storage.scratch import cached, materialize

HOT_KEY_ROWS_SETTING = "spark.tillwatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
SAMPLES_PER_HOT_KEY = 500
SAMPLES_PER_PIECE = 40

# Approximate size of a payment row in Parquet. Only used to skip sampling for small inputs.
ESTIMATED_BYTES_PER_ROW = 40

CHUNK_COL = "_piece"


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a column and the number of chunks to split each into."""

    column: str
    pieces: dict[object, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key. It never evaluates to null."""
        values = [value for value in self.pieces if value is not None]
        key = F.col(self.column)
        return (
            (key.isNull() | key.isin(values))
            if None in self.pieces
            else (key.isNotNull() & key.isin(values))
        )

    def scatter(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Salt hot-key rows by hashing ``row_id`` to a chunk. All other rows get chunk 0."""
        return rows.withColumn(
            CHUNK_COL, F.pmod(F.xxhash64(row_id), self._fan_out()).cast("int")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per chunk so they can be joined to rows salted by :meth:`scatter`."""
        return rows.withColumn(
            CHUNK_COL, F.explode(F.sequence(F.lit(0), self._fan_out() - 1))
        )

    def _fan_out(self) -> Column:
        map_args = [
            F.lit(item)
            for pair in self.pieces.items()
            if pair[0] is not None
            for item in pair
        ]
        num_chunks = (
            F.create_map(*map_args)[F.col(self.column)] if map_args else F.lit(None)
        )
        return F.when(
            self.matches(), F.coalesce(num_chunks, F.lit(self.pieces.get(None, 1)))
        ).otherwise(1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def sample_predicate(rows: DataFrame, key: str, row_id: str) -> Column | None:
    """Return a deterministic sampling predicate for hot key detection, or None if the input is only a few megabytes.

    Rows are sampled by hashing ``row_id``, which must be unique within a key. Unlike a random sample,
    this filter is pushed down below parsing and joins, so it costs little more than a scan.
    """
    if (
        estimate_input_bytes(rows)
        < _get_hot_key_threshold(rows) * ESTIMATED_BYTES_PER_ROW
    ):
        return None
    return F.pmod(F.xxhash64(key, row_id), F.lit(_sample_stride(rows))) == 0


def find_hot_keys(rows: DataFrame, key: str, row_id: str) -> HotKeys:
    """Estimate the hot values of ``key`` from the rows selected by :func:`sample_predicate`."""
    is_sampled = sample_predicate(rows, key, row_id)
    return (
        HotKeys(key, {})
        if is_sampled is None
        else _estimate_hot_keys(rows.filter(is_sampled), key)
    )


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _sample_stride(rows: DataFrame) -> int:
    return max(1, _get_hot_key_threshold(rows) // SAMPLES_PER_HOT_KEY)


def _estimate_hot_keys(sample: DataFrame, key: str) -> HotKeys:
    max_hot_keys = 2 * get_shuffle_partitions(sample.sparkSession)
    key_counts = (
        sample.rollup(key)
        .agg(
            F.grouping(key).alias("is_total"),
            (F.count("*") * _sample_stride(sample)).alias("size"),
        )
        .orderBy(F.desc("is_total"), F.desc("size"))
        .take(max_hot_keys + 1)
    )
    threshold = max(
        _get_hot_key_threshold(sample),
        key_counts[0].size / max_hot_keys if key_counts else 0,
    )
    return HotKeys(
        key,
        {
            row[key]: math.ceil(4 * row.size / threshold)
            for row in key_counts[1:]
            if row.size > threshold
        },
    )


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left", row_id: str = "seq"
) -> DataFrame:
    """Join ``rows`` to a potentially large ``lookup`` table with one row per key, salting the hot keys.

    Adaptive query execution can't split a skewed partition when one side comes directly from an aggregation
    on the join key, which is the common case here. ``how`` must be inner, left, left_semi or left_anti.
    """
    hot_keys = find_hot_keys(rows, key, row_id)
    if not hot_keys:
        return rows.join(lookup, key, how)
    return (
        hot_keys.scatter(rows, row_id)
        .join(hot_keys.replicate(lookup), [key, CHUNK_COL], how)
        .drop(CHUNK_COL)
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str, row_id: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function equivalent to an inner :func:`salted_lookup_join` on ``rows``, for use in a loop.

    The rows are salted, partitioned and cached once, so each call shuffles only the lookup table.
    """
    hot_keys = find_hot_keys(rows, key, row_id)
    join_keys = [key, CHUNK_COL] if hot_keys else [key]
    with cached(
        (hot_keys.scatter(rows, row_id) if hot_keys else rows)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    ) as partitioned:
        yield lambda lookup: partitioned.join(
            hot_keys.replicate(lookup) if hot_keys else lookup, join_keys
        ).drop(CHUNK_COL)


@dataclass(frozen=True)
class ChunkedRows:
    """Rows with a chunk ID that is non-decreasing in each key's sort order.

    Attributes:
        rows: All rows. Keys that aren't hot are entirely in chunk 0.
        hot_rows: Only the hot-key rows, with chunk IDs starting at 1, or None if there are no hot keys.
    """

    rows: DataFrame
    hot_rows: DataFrame | None


def split_hot_keys(
    rows: DataFrame,
    key: str,
    order_cols: Sequence[str],
    sample: DataFrame | None = None,
) -> ChunkedRows:
    """Range-partition each hot key's rows by ``order_cols`` into chunks of roughly equal size.

    The last of ``order_cols`` must be unique within a key. Hot keys and range boundaries come from the same
    ``sample``: the rows matching :func:`sample_predicate`, materialized here unless the caller provides them.
    A row's chunk then depends only on its own columns, so it is stable across recomputation.
    """
    if (
        sample is None
        and (is_sampled := sample_predicate(rows, key, order_cols[-1])) is not None
    ):
        sample = materialize(rows.filter(is_sampled).select(key, *order_cols))
    if sample is None or not (hot_keys := _estimate_hot_keys(sample, key)):
        return ChunkedRows(rows.withColumn(CHUNK_COL, F.lit(0)), None)

    timestamp_cols = {field.name for field in rows.schema if field.dataType == TIME}
    sort_key = F.struct(
        *(
            F.unix_micros(name).alias(name) if name in timestamp_cols else name
            for name in (key, *order_cols)
        )
    )
    hot_sample = sample.filter(hot_keys.matches()).select(sort_key.alias("position"))
    num_chunks = sum(hot_keys.pieces.values())
    downsampled = hot_sample.sample(
        min(1.0, SAMPLES_PER_PIECE * num_chunks / hot_sample.count()), seed=0
    )
    sorted_keys = (
        downsampled.agg(F.sort_array(F.collect_list("position"))).toArrow()[0][0].values
    )
    boundaries = sorted_keys.take(
        [len(sorted_keys) * i // num_chunks for i in range(1, num_chunks)]
    ).to_pylist()
    chunk_id = 1 + count_below(
        typed_literal(boundaries, ArrayType(hot_sample.schema[0].dataType)),
        sort_key,
        len(boundaries),
    )
    all_rows = rows.withColumn(
        CHUNK_COL, F.when(hot_keys.matches(), chunk_id).otherwise(0)
    )
    return ChunkedRows(
        all_rows, rows.filter(hot_keys.matches()).withColumn(CHUNK_COL, chunk_id)
    )
