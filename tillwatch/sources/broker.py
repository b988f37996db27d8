"""Kafka message source. Reading requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import floor_div
from tillwatch.operators.ordered import max_before, with_running_aggregates

SCHEME = "kafka://"
ADDRESS_PATTERN = re.compile(rf"{SCHEME}(?P<servers>[^/\s]+)/(?P<name>[A-Za-z0-9._-]+)")

MAX_PARTITIONS = 2**16
MAX_RECORDS_PER_BATCH = 10_000_000


@dataclass(frozen=True)
class Topic:
    """A Kafka topic and its bootstrap servers. ``options`` are passed to Spark's Kafka source, e.g. for TLS."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, address: str) -> "Topic":
        """Parse an address of the form ``kafka://host:port[,host:port]/topic``."""
        match = ADDRESS_PATTERN.fullmatch(address)
        if not match:
            raise ValueError(f"expected {SCHEME}host:port/topic, got {address!r}")
        return cls(**match.groupdict())

    def reader_options(self, group_id: str) -> dict[str, str]:
        """Return the Kafka source options. Checkpointed offsets take precedence over ``startingOffsets``."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "kafka.group.id": group_id,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(MAX_RECORDS_PER_BATCH),
            **self.options,
        }

    def records(self, spark: SparkSession, group_id: str) -> DataFrame:
        """Read the topic as a streaming DataFrame with Spark's Kafka source schema."""
        return (
            spark.readStream.format("kafka")
            .options(**self.reader_options(group_id))
            .load()
        )


def extract_payload(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, decoding the value as UTF-8 and dropping the key.

    ``seq`` uniquely identifies a message and follows offset order within each ``lane`` (Kafka partition). Offsets
    are not comparable across partitions; for cross-partition ordering, see :func:`with_monotonic_arrival_time`.
    """
    return records.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("seq"),
        F.col("partition").alias("lane"),
        F.col("timestamp").alias("arrived_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def record_offset() -> Column:
    """Return the Kafka offset encoded in a message's ``seq``."""
    return floor_div(F.col("seq"), MAX_PARTITIONS)


def with_monotonic_arrival_time(messages: DataFrame) -> DataFrame:
    """Make ``arrived_at`` non-decreasing per partition, so sorting by time, lane and ``seq`` gives arrival order.

    Timestamps are set by the producer and may lag, but a record cannot arrive before one with a lower offset.
    """
    with_running_max = with_running_aggregates(
        messages, "lane", ["seq"], _ahead=max_before(F.col("arrived_at"))
    )
    return with_running_max.withColumn(
        "arrived_at", F.greatest("arrived_at", "_ahead")
    ).drop("_ahead")
