"""Last-write-wins logic for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_HASH = "key_hash"


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, with their 1-based rank in ``rank_col``.

    For limits up to 1000, Spark applies the rank filter in each input task before the shuffle, so even a
    heavily skewed key shuffles only ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the latest ``count`` rows per key by the ``order`` columns."""
    return top_n_per_key(
        rows, key, [F.desc(name) for name in order], count, "_age"
    ).drop("_age")


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing whole rows. ``updates`` must have one row per key."""
    unchanged = target.join(updates.select(*key), list(key), "left_anti")
    return unchanged.unionByName(updates).select(*target.columns)


def key_hash(key: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key. Use it only where a collision adds work but can't change the result."""
    return F.xxhash64(*key).alias(KEY_HASH)


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each :func:`key_hash` that occurs more than once in ``rows``. Only the hashes are shuffled."""
    return (
        rows.groupBy(key_hash(key)).count().filter(F.col("count") > 1).select(KEY_HASH)
    )
