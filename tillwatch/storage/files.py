"""File system operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on a Hadoop-compatible file system (local, HDFS or object store), selected by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def modification_times(self) -> dict[str, float]:
        """Map each entry name in this directory to its modification time in epoch seconds."""
        statuses = self._fs.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create_marker(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._path, False).close()

    def deliver_to(self, target: "Location") -> None:
        """Rename this directory to ``target``, publishing all of its files at once."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not deliver {self.path} to {target.path}")


class _TemporaryPath(Location):
    """A randomly named path that is deleted on application exit, if not before.

    This package never deletes any other kind of path.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class TemporaryFolder(_TemporaryPath):
    """A temporary directory for intermediate results."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "tillwatch-scratch")
        self.make_folder()
        self._fs.deleteOnExit(self._path)


class TemporaryFile(_TemporaryPath):
    """An empty temporary file, used only for its modification time."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self.create_marker()
        self._fs.deleteOnExit(self._path)

    def touch(self) -> None:
        self._fs.create(self._path, True).close()


def write_folder(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back. Fails if the path exists."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_folders(parent: str, **outputs: DataFrame) -> list[DataFrame]:
    """Write each DataFrame to its named subdirectory of ``parent`` concurrently, using :func:`write_folder`."""
    spark = next(iter(outputs.values())).sparkSession
    return run_concurrently(
        spark,
        *(
            partial(write_folder, df, f"{parent}/{name}")
            for name, df in outputs.items()
        ),
    )


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run independent writes as concurrent Spark jobs, waiting for all of them before returning or raising."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(write))
            for write in writes
        ]
    return [future.result() for future in futures]
