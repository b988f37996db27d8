"""Parquet streaming sources: incremental directory ingestion and ordered replay of a stored table."""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.operators.sizing import (
    compute_slice_boundaries,
    estimate_input_bytes,
    slice_number,
    repartition_if_small,
)
from tillwatch.storage.files import Location
from tillwatch.storage.tables import PartitionedTable

BATCH_BYTES_PER_CORE = 256 * 2**20
MIN_SLICES = 2

# By default, Spark skips files that are more than a week older than the newest file.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class SourceFile(NamedTuple):
    """A discovered input file, with its row count and minimum and maximum position."""

    path: str
    rows: int
    first: int
    last: int


def read_file_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a single file, or all existing and new files under a directory, recursively.

    Each micro-batch reads all available files, so that rows delivered together are sorted in the same batch.
    """
    return (
        spark.readStream.schema(schema)
        .options(**ALL_FILES_OPTIONS)
        .parquet(_to_source_path(spark, path))
    )


def watch_files(
    spark: SparkSession, path: str, schema: StructType, position: str
) -> DataFrame:
    """Like :func:`read_file_stream`, but select only each row's file path and the integer column ``position``."""
    return read_file_stream(spark, path, schema).selectExpr(
        "_metadata.file_path AS file", f"{position} AS position"
    )


def list_batch_files(batch: DataFrame) -> list[SourceFile]:
    """Return the newly discovered files in a micro-batch from :func:`watch_files`."""
    position = F.coalesce("position", F.lit(0))
    file_stats = (
        batch.groupBy("file")
        .agg(F.count("*"), F.min(position), F.max(position))
        .collect()
    )
    return [SourceFile(unquote(uri), *stats) for uri, *stats in file_stats]


def read_files(
    spark: SparkSession, files: Sequence[SourceFile], schema: StructType
) -> DataFrame:
    """Read exactly the given files as a batch DataFrame."""
    return spark.read.schema(schema).parquet(
        *(_escape_glob(file.path) for file in files)
    )


def read_unordered_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream a Parquet file or directory in place, in size-limited micro-batches with no ordering guarantee."""
    reader = spark.readStream.schema(schema).options(
        **ALL_FILES_OPTIONS, maxBytesPerTrigger=batch_bytes(spark)
    )
    return reader.parquet(_to_source_path(spark, path))


class TableReplayer:
    """Replays a stored table into an inbox directory in slices, each a consecutive range of a numeric ``position``.

    The source files are unordered, so the table is staged as a copy partitioned by slice, without a shuffle.
    Reopening a replay on the same ``path`` resumes with the undelivered slices.
    """

    def __init__(
        self, rows: DataFrame, position: Column, path: str, slices: int = MIN_SLICES
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        staging_schema = rows.withColumn("slice", F.lit(0)).schema
        self._staged = PartitionedTable(
            self._spark, f"{path}/staged", staging_schema, "slice"
        )
        if not self._staged.exists():
            slices = max(
                slices,
                math.ceil(
                    estimate_input_bytes(rows, unknown=0) / batch_bytes(self._spark)
                ),
            )
            slice_id = slice_number(
                position, compute_slice_boundaries(rows, position, slices)
            )
            self._staged.publish(
                repartition_if_small(rows).withColumn("slice", slice_id)
            )
        self._inbox = Location(self._spark, f"{path}/inbox")
        self._inbox.make_folder()

    @property
    def inbox(self) -> str:
        return self._inbox.path

    def deliveries(self) -> Iterator[str]:
        """Deliver one slice per iteration and yield the inbox path. Yields once even if no slices are pending."""
        pending_slices = sorted(
            self._staged.partitions().items(), key=lambda item: int(item[0])
        )
        for slice_id, partition_dir in pending_slices:
            partition_dir.deliver_to(self._inbox / f"slice-{slice_id}")
            yield self.inbox
        if not pending_slices:
            yield self.inbox

    def run(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """After each delivery, call ``start_query`` to process the inbox and wait for the query to terminate."""
        for inbox in self.deliveries():
            start_query(
                read_file_stream(self._spark, inbox, self._schema)
            ).awaitTermination()


def batch_bytes(spark: SparkSession) -> int:
    """Return the target maximum on-disk input size per batch, in bytes."""
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


def _to_source_path(spark: SparkSession, path: str) -> str:
    """Escape ``path`` for Spark's file stream source, which accepts a single file only as a glob pattern."""
    parent, separator, name = _escape_glob(path).rpartition("/")
    return (
        f"{parent}{separator}{{{name}}}"
        if Location(spark, path).is_file()
        else _escape_glob(path)
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
