"""Raw point-of-sale message feeds: Parquet files, Kafka topics or exported logs, optionally merged with profile writes."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import DAY_S, floor_time
from tillwatch.operators.cards import profile_writes
from tillwatch.operators.sizing import repartition_if_small
from tillwatch.schemas import (
    INT,
    LONG,
    MESSAGES_SCHEMA,
    PUTS_SCHEMA,
    SEQ_ORDER,
    TIME,
    TIME_ORDER,
    TOPIC_LOG_SCHEMA,
    build_schema,
)
from tillwatch.sources.broker import (
    SCHEME,
    Topic,
    extract_payload,
    with_monotonic_arrival_time,
)
from tillwatch.sources.feeds import (
    SourceFile,
    list_batch_files,
    read_files,
    watch_files,
)
from tillwatch.storage.files import Location
from tillwatch.storage.scratch import cached, materialize
from tillwatch.storage.tables import KeyedTable

# Profile writes use a dedicated lane, which sorts before messages with the same timestamp.
WRITES_LANE = -1

# Up to this many messages, decoding in a single task is faster than repartitioning.
MESSAGES_PER_TASK = 5_000


@dataclass(frozen=True)
class FeedBatch:
    """The contents of one micro-batch.

    Attributes:
        rows: the feed's ordering columns and ``payload``.
        position: an integer that is non-decreasing in that order, used to split the batch into slices.
        files: the source files, if a filter on ``position`` can be used for file pruning.
        breaks: positions after which the batch must be split, regardless of its size.
    """

    rows: DataFrame
    position: Column = field(default_factory=lambda: F.unix_micros("arrived_at"))
    files: Sequence[SourceFile] = ()
    breaks: Sequence[int] = ()


class Feed(Protocol):
    """A source of messages that must be screened in ``order``."""

    order: Sequence[str]

    def stream(self) -> DataFrame:
        """Return the stream that Spark checkpoints. It reports each micro-batch's raw count as ``feed.messages``."""

    def open(
        self, batch_df: DataFrame, label: str
    ) -> AbstractContextManager[FeedBatch]:
        """Yield the messages of one micro-batch, valid for the duration of the context."""


def read_messages(
    spark: SparkSession, source: str | Topic | Feed, consumer: str
) -> Feed:
    """Return a feed for a topic, ``kafka://`` URL, or Parquet file or directory, starting at the earliest message."""
    if isinstance(source, str):
        source = (
            Topic.parse(source)
            if source.startswith(SCHEME)
            else FileFeed(spark, source)
        )
    return (
        TopicFeed(source.records(spark, consumer))
        if isinstance(source, Topic)
        else source
    )


class FileFeed:
    """A feed of Parquet files with ``seq``, ``arrived_at`` and ``payload``. Later files must have higher ``seq`` values."""

    order = SEQ_ORDER

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = _require_path(spark, path, "message folder")

    def stream(self) -> DataFrame:
        return _observe_message_count(
            watch_files(self.spark, self.path, MESSAGES_SCHEMA, "seq")
        )

    @contextmanager
    def open(self, batch_df: DataFrame, label: str) -> Iterator[FeedBatch]:
        files = list_batch_files(batch_df)
        df = read_files(self.spark, files, MESSAGES_SCHEMA)
        needs_parallelism = sum(file.rows for file in files) > MESSAGES_PER_TASK
        yield FeedBatch(
            repartition_if_small(df) if needs_parallelism else df, F.col("seq"), files
        )


class TopicFeed:
    """A feed backed by a stream of broker ``records`` with the schema of Spark's Kafka source."""

    order = TIME_ORDER

    def __init__(self, records: DataFrame):
        self.records = records

    def stream(self) -> DataFrame:
        return _observe_message_count(extract_payload(self.records))

    @contextmanager
    def open(self, batch_df: DataFrame, label: str) -> Iterator[FeedBatch]:
        with cached(batch_df) as messages:
            yield FeedBatch(with_monotonic_arrival_time(messages))


class TopicLogFeed:
    """A feed for one ``topic`` of a broker log exported to Parquet files, which may overlap.

    The last consumed offset of each partition is stored in the table at ``progress_dir``. Records up to that offset
    are skipped, and a partition with no stored offset is read from its earliest record.
    """

    order = TIME_ORDER

    def __init__(self, spark: SparkSession, path: str, topic: str, progress_dir: str):
        self.spark = spark
        self.path = _require_path(spark, path, "broker log")
        self.topic = topic
        self.progress = KeyedTable(
            spark,
            progress_dir,
            build_schema(lane=INT, last_seq=LONG, clock=TIME),
            ["lane"],
        )

    def stream(self) -> DataFrame:
        return _observe_message_count(
            watch_files(self.spark, self.path, TOPIC_LOG_SCHEMA, "msg_offset")
        )

    @contextmanager
    def open(self, batch_df: DataFrame, label: str) -> Iterator[FeedBatch]:
        topic_log = read_files(
            self.spark, list_batch_files(batch_df), TOPIC_LOG_SCHEMA
        ).filter(F.col("topic") == self.topic)
        records = topic_log.toDF("topic", "partition", "offset", "timestamp", "value")
        new_messages = (
            extract_payload(records)
            .join(F.broadcast(self.progress.read()), "lane", "left")
            .filter(F.isnull("last_seq") | (F.col("seq") > F.col("last_seq")))
            .select(
                "seq",
                "lane",
                F.greatest("arrived_at", "clock").alias("arrived_at"),
                "payload",
            )
        )
        messages = materialize(with_monotonic_arrival_time(new_messages.distinct()))
        yield FeedBatch(repartition_if_small(messages))
        latest_offsets = messages.groupBy("lane").agg(
            F.max("seq").alias("last_seq"), F.max("arrived_at").alias("clock")
        )
        self.progress.upsert(latest_offsets, label)
        self.progress.tidy()


class TimeOrderedFeed:
    """A feed that interleaves another feed's messages with external writes to the card table, by arrival time.

    A profile write has a ``write`` struct instead of a ``payload``. Puts to non-profile cells are dropped.

    Args:
        puts_path: optional Parquet file or directory to watch for puts.
        daily: split each batch at midnight, so that the caller can run a step between days.
    """

    order = TIME_ORDER

    def __init__(
        self,
        spark: SparkSession,
        messages: Feed,
        puts_path: str | None,
        daily: bool = False,
    ):
        self.spark = spark
        self.messages = messages
        self.daily = daily
        self.puts_path = puts_path and _require_path(
            spark, puts_path, "folder of profile writes"
        )

    def stream(self) -> DataFrame:
        messages = self.messages.stream().withColumn("is_put", F.lit(False))
        if not self.puts_path:
            return messages
        puts = watch_files(
            self.spark, self.puts_path, PUTS_SCHEMA, "put_id"
        ).withColumn("is_put", F.lit(True))
        return messages.unionByName(puts, allowMissingColumns=True)

    @contextmanager
    def open(self, batch_df: DataFrame, label: str) -> Iterator[FeedBatch]:
        with cached(batch_df) as cached_df, self.messages.open(
            cached_df.filter("NOT is_put").drop("is_put"), label
        ) as message_batch:
            puts = read_files(
                self.spark,
                list_batch_files(cached_df.filter("is_put")) if self.puts_path else [],
                PUTS_SCHEMA,
            )
            writes = profile_writes(puts).select(
                F.col("written_at").alias("arrived_at"),
                F.lit(WRITES_LANE).alias("lane"),
                F.col("put_id").alias("seq"),
                F.struct("card_id", "cell", "cell_value").alias("write"),
            )
            messages = (
                message_batch.rows
                if "lane" in message_batch.rows.columns
                else message_batch.rows.withColumn("lane", F.lit(0))
            )
            combined_df = messages.select(*TIME_ORDER, "payload").unionByName(
                writes, allowMissingColumns=True
            )
            yield FeedBatch(
                combined_df,
                breaks=_get_day_boundaries(combined_df) if self.daily else (),
            )


def _get_day_boundaries(df: DataFrame) -> list[int]:
    """Return the last microsecond before each day that has messages, excluding the first day in ``df``."""
    by_day = df.groupBy(F.unix_micros(floor_time("arrived_at", DAY_S)))
    days = sorted(by_day.agg(F.bool_or(F.isnull("write"))).collect())
    return [midnight - 1 for midnight, has_messages in days[1:] if has_messages]


def _require_path(spark: SparkSession, path: str, description: str) -> str:
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"the {description} {path} doesn't exist")
    return path


def _observe_message_count(stream: DataFrame) -> DataFrame:
    return stream.observe("feed", F.count("*").alias("messages"))
