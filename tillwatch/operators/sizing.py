"""Size-based partitioning and broadcast heuristics. They affect physical execution only, never results."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.constants import typed_literal

UNKNOWN_BYTES = 2**63 - 1

# By default, Spark creates at most one scan task per this many bytes.
SPLIT_BYTES = 4 * 2**20

MAX_BROADCAST_KEYS = 1_000_000

# A single reducer merges every task's quantile sketch, so larger inputs are sampled to compute slice boundaries.
UNSAMPLED_BYTES, SAMPLES_PER_SLICE = 2**30, 200


def estimate_input_bytes(df: DataFrame, unknown: int = UNKNOWN_BYTES) -> int:
    """Estimate the total input size of ``df`` from Spark's plan statistics, or return ``unknown`` if unavailable."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    size = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return size if size < UNKNOWN_BYTES else unknown


def repartition_if_small(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition to the default parallelism if the scan is too small to use all cores. Large inputs aren't shuffled.

    Streaming DataFrames have no size statistics, so pass a table as ``sized_like`` to use its size instead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_input_bytes(sized_like or df) < cores * SPLIT_BYTES
        else df
    )


def select_lookup_keys(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Select join keys for filtering a large table, broadcasting them if ``row_count`` (an upper bound) is small."""
    keys = df.select(key)
    return F.broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys.distinct()


def compute_slice_boundaries(
    df: DataFrame, slice_col: Column, num_slices: int
) -> list[int]:
    """Return ``num_slices - 1`` ascending boundaries on an integer column that split the rows about evenly."""
    if num_slices < 1:
        raise ValueError(f"there must be at least one slice, got {num_slices}")
    if estimate_input_bytes(df, unknown=0) > UNSAMPLED_BYTES:
        df = df.sample(
            min(1.0, SAMPLES_PER_SLICE * num_slices / max(1, df.count())), seed=0
        )
    fractions = typed_literal(
        [i / num_slices for i in range(1, num_slices + 1)], "array<double>"
    )
    (quantiles,) = df.agg(
        F.percentile_approx(slice_col, fractions, max(10_000, 10 * num_slices))
    ).first()
    return (quantiles or [0] * num_slices)[:-1]


def iter_slices(
    df: DataFrame, slice_col: Column, boundaries: list[int]
) -> Iterator[DataFrame]:
    """Yield each slice in order, using range filters that can be pushed down for data skipping."""
    for lower, upper in zip([None, *boundaries], [*boundaries, None]):
        filtered = df if lower is None else df.filter(slice_col > lower)
        yield filtered if upper is None else filtered.filter(slice_col <= upper)


def slice_number(slice_col: Column, boundaries: list[int]) -> Column:
    """Return the 0-based slice index for ``slice_col``. Boundaries are inclusive upper bounds."""
    return count_below(
        typed_literal(boundaries, "array<long>"), slice_col, len(boundaries)
    )


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of ``sorted_array`` below ``value`` using binary search.

    The array must have at most ``max_length`` elements. Null inputs return 0.
    """
    strides = typed_literal(
        [2**power for power in reversed(range(max_length.bit_length()))], "array<int>"
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: F.when(
            F.get(sorted_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc),
    )
