"""In-order processing of a feed, in batches of bounded size.

A micro-batch contains all available data, because rows can only be sorted within a batch. For a new consumer that
is the full history. A large micro-batch is therefore split into consecutive ranges of its sort order, and each
range is a batch with its own label. The range boundaries are persisted first, so that a retry splits identically.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.sizing import (
    iter_slices,
    compute_slice_boundaries,
    estimate_input_bytes,
    slice_number,
)
from tillwatch.sources.feeds import batch_bytes
from tillwatch.sources.messages import FeedBatch, Feed
from tillwatch.storage.cuts import SliceBoundaryStore
from tillwatch.storage.scratch import materialize, scratch_scope
from tillwatch.storage.tables import Table
from tillwatch.streaming.sinks import create_stream_writer

# If filtering for each range would scan the files more times than this, they are first staged, partitioned by range.
MAX_UNSTAGED_READS = 3


def start_ordered_query(
    feed: Feed,
    handler: Callable[[DataFrame, str], None],
    table: Table,
    label_prefix: str,
    interval: str | None,
    slices: int = 1,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each batch's rows and label, replaying the same ones after a failure.

    Args:
        table: the table that ``handler`` writes to under the batch's label. It also holds the stream's checkpoint.
        label_prefix: the prefix of every batch label.
        slices: the minimum number of batches to split a micro-batch into.
    """
    boundary_store = SliceBoundaryStore(table.spark, f"{table.location.path}/_cuts")

    def process_micro_batch(micro_batch: DataFrame, batch_id: int) -> None:
        label = f"{label_prefix}.{batch_id}"
        with scratch_scope(), feed.open(micro_batch, label) as feed_batch:
            n_ranges = max(
                slices,
                math.ceil(
                    estimate_input_bytes(feed_batch.rows, unknown=0)
                    / batch_bytes(table.spark)
                ),
            )
            should_split = boundary_store.has(label) or (
                not table.has(label) and (n_ranges > 1 or feed_batch.breaks)
            )
            boundaries = (
                boundary_store.recall(
                    label, lambda: _compute_range_boundaries(feed_batch, n_ranges)
                )
                if should_split
                else []
            )
            for index, range_df in enumerate(
                _split_into_ranges(feed_batch, boundaries)
            ):
                with scratch_scope():
                    handler(range_df, f"{label}_{index}" if index else label)

    return (
        create_stream_writer(feed.stream(), table.checkpoint(), interval)
        .foreachBatch(process_micro_batch)
        .start()
    )


def _compute_range_boundaries(feed_batch: FeedBatch, n_ranges: int) -> list[int]:
    return sorted(
        {
            *compute_slice_boundaries(feed_batch.rows, feed_batch.position, n_ranges),
            *feed_batch.breaks,
        }
    )


def _split_into_ranges(
    feed_batch: FeedBatch, boundaries: list[int]
) -> Iterator[DataFrame]:
    reads_per_row = len(boundaries) + 1
    if feed_batch.files:
        ranges_per_file = [
            1 + bisect_left(boundaries, file.last) - bisect_left(boundaries, file.first)
            for file in feed_batch.files
        ]
        reads_per_row = fmean(
            ranges_per_file, weights=[file.rows for file in feed_batch.files]
        )
    if reads_per_row <= MAX_UNSTAGED_READS:
        return iter_slices(feed_batch.rows, feed_batch.position, boundaries)
    staged = materialize(
        feed_batch.rows.withColumn(
            "range", slice_number(feed_batch.position, boundaries)
        ),
        "range",
    )
    return (
        staged.filter(F.col("range") == index).drop("range")
        for index in range(len(boundaries) + 1)
    )
