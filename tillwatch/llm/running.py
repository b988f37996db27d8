"""Distributed prefix sums over groups of any size, using only the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.storage.scratch import materialize

RANGE_COLUMN = "_range"


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum column for each of ``values``, grouped by ``keys`` and sorted by ``order_by``.

    Rows are range-partitioned into roughly equal partitions, so a large group (or the whole table, if there are no
    keys) is spread across many tasks. Each partition computes local sums and adds the totals of earlier partitions.
    Keys must not be null. Rows that tie on ``order_by`` are accumulated one at a time. ``df`` is scanned twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy(*keys, RANGE_COLUMN).agg(
        *(F.sum(value).alias(f"_{name}") for name, value in values.items())
    )
    totals_window = Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    offsets = totals.withColumns(
        {
            f"_{name}": exclusive_prefix_sum(F.col(f"_{name}"), totals_window)
            for name in values
        }
    )
    local_window = Window.partitionBy(*keys, RANGE_COLUMN).orderBy(*order_by)
    sums = [
        (exclusive_prefix_sum(value, local_window) + F.col(f"_{name}")).alias(name)
        for name, value in values.items()
    ]
    return partitioned.join(offsets, [*keys, RANGE_COLUMN]).select(*df.columns, *sums)


def exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
