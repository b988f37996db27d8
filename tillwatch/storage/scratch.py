"""Working folders under ``spark.checkpoint.dir``, which outlive any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.storage.files import TemporaryFolder, write_folder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def resolve_output_path(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new shared temporary path that is deleted on application exit."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{TemporaryFolder(spark, get_shared_root(spark)).path}/output"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage between loop iterations with a reliable checkpoint, which preserves partitioning."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_root(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, truncating their lineage.

    The table is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    scratch_dir = TemporaryFolder(rows.sparkSession, get_shared_root(rows.sparkSession))
    if scope := _scope.get():
        scope.callback(scratch_dir.remove)
    return write_folder(rows, f"{scratch_dir.path}/rows", partition_by)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and, in the same pass, count all rows or only those matching ``condition``."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so they don't accumulate in a streaming job."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lineage is preserved, so lost partitions are recomputed."""
    with cached_counting(rows) as (cached_df, _):
        yield cached_df


@contextmanager
def cached_counting(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Like :func:`cached`, but also yield the row count.

    Adaptive query execution eliminates a join against a cache whose row count is 0, and that count lags while another
    reader is populating the cache, so the cache is populated eagerly. Spark also shares a cache between identical
    plans; an always-true filter makes this plan unique, so that no other job can populate or unpersist it.
    """
    cached_df = rows.filter(f"'{uuid.uuid4().hex}' IS NOT NULL").persist()
    try:
        yield cached_df, cached_df.count()
    finally:
        cached_df.unpersist()
