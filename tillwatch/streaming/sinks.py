"""Streaming sinks with exactly-once output across restarts.

Every function takes a trigger ``interval``. With :data:`AVAILABLE_NOW`, the query processes all available
data and then stops.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.storage.tables import KeyedTable, Table

EVERY_SECOND = "1 second"
AVAILABLE_NOW = None

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that saves its progress in ``checkpoint``, and resumes from it if it exists."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(availableNow=True)
        if interval is AVAILABLE_NOW
        else writer.trigger(processingTime=interval)
    )


def start_upsert_sink(
    aggregates: DataFrame, table: KeyedTable, interval: str | None = EVERY_SECOND
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate, upserting only the rows that each batch changes."""
    return _start_update_mode_query(aggregates, table, table.upsert, interval)


def start_append_sink(
    updates: DataFrame, table: Table, interval: str | None = EVERY_SECOND
) -> StreamingQuery:
    """Append every row that a stream emits in update mode to ``table``."""
    return _start_update_mode_query(updates, table, table.append, interval)


def _start_update_mode_query(
    updates: DataFrame,
    table: Table,
    write_fn: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(batch_df, f"batch.{batch_id}")
        table.tidy()

    with _use_state_store_defaults(updates.sparkSession):
        return (
            create_stream_writer(updates, table.checkpoint(), interval)
            .outputMode("update")
            .foreachBatch(write_batch)
            .start()
        )


def start_parquet_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = EVERY_SECOND,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append a stream to a plain Parquet directory, using Spark's exactly-once file sink."""
    with _use_state_store_defaults(stream.sparkSession):
        return create_stream_writer(stream, checkpoint, interval).start(
            path, "parquet", partitionBy=partition_by
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    missing = {
        key: value
        for key, value in STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
