"""Approximate maximum inner product search using a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots and added to the posting list of each. A query
reads the posting lists of its own nearest pivots to compute its Spearman footrule distance to every vector. The
closest candidates are then reranked by exact inner product.

The index is hash-partitioned by id into segments of bounded size, each with its own posting lists, so popular
pivots and heavily duplicated vectors do not cause task skew. Queries run against every segment in blocks. Search
cost therefore scales with queries times vectors, as it does for any method on unclustered data.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.ragged import (
    lengths_to_offsets,
    from_list_array,
    get_parent_indices,
    concat_ranges,
)
from tillwatch.storage.scratch import materialize

# Dtypes of the arrays stored as raw bytes in segment and query block rows. Identical vectors share a group.
SEGMENT_DTYPES = {
    "ids": "<i8",
    "vectors": "<f8",
    "groups": "<i4",
    "file_bounds": "<i8",
    "members": "<i4",
    "nearness": "<i2",
}
QUERY_BLOCK_DTYPES = {"query_ids": "<i8", "query_vectors": "<f8", "query_pivots": "<i4"}

# Rows to sample per pivot. The first distinct directions in the sample become the pivots.
SAMPLES_PER_PIVOT = 3

# Batch sizes for comparing vectors with all pivots, and queries with a segment.
VECTORS_AT_ONCE, QUERIES_AT_ONCE = 1024, 32


@dataclass(frozen=True)
class Pivots:
    """Pivot unit vectors and the prefix length, which is the number of nearest pivots that represent a vector."""

    directions: np.ndarray
    prefix: int

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
        results = []
        for start in range(0, len(vectors), VECTORS_AT_ONCE):
            distances = -(vectors[start : start + VECTORS_AT_ONCE] @ self.directions.T)
            indices = np.argpartition(distances, self.prefix - 1, axis=1)[
                :, : self.prefix
            ]
            results.append(
                np.take_along_axis(
                    indices,
                    np.take_along_axis(distances, indices, 1).argsort(axis=1),
                    1,
                )
            )
        return np.concatenate(results)


@dataclass(frozen=True)
class PermutationIndex:
    """An index consisting of pivots and a materialized table with one row per segment."""

    pivots: Pivots
    segments: DataFrame
    segment_count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        pivots: int = 2048,
        prefix: int = 64,
        segment_rows: int = 8192,
    ) -> "PermutationIndex":
        """Build an index over ``vectors`` (``vec_id``, ``embedding``).

        Args:
            pivots: number of pivots to select from a deterministic sample of three times as many rows.
            prefix: number of nearest pivots that represent a vector, capped at half the pivots found.
            segment_rows: approximate number of vectors per segment.

        Rows with a null id are ignored, as are vectors that are null, empty, zero or have a null or non-finite
        component. Shorter vectors are zero-padded. Searching an empty index returns no rows.
        """
        if min(pivots, prefix, segment_rows) < 1 or prefix >= 2**15:
            raise ValueError(
                "pivots, prefix and segment_rows must be at least 1, and prefix below 32,768"
            )
        valid_vectors = _filter_valid_vectors(vectors)
        sample_size = SAMPLES_PER_PIVOT * pivots
        row_count, dim, min_id = valid_vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.min("id")
        ).first()
        downsampled = valid_vectors.filter(
            (F.hash("id") % max(1, row_count // (2 * sample_size)) == 0)
            | (F.col("id") == min_id)
        )
        sample = (
            downsampled.orderBy(F.xxhash64("id"), "vector").limit(sample_size).toArrow()
        )
        directions = _distinct_unit_vectors(
            _to_matrix(sample["vector"].combine_chunks(), dim or 1)
        )[:pivots]
        selected_pivots = Pivots(
            directions, min(prefix, math.ceil(len(directions) / 2))
        )
        segment_count = math.ceil(row_count / segment_rows)
        segments = _partition_and_pack(
            valid_vectors,
            segment_count,
            lambda partition: _build_segment(selected_pivots, partition),
            _schema("segment", SEGMENT_DTYPES),
        )
        return cls(selected_pivots, materialize(segments), segment_count)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        rerank_share: float = 0.1,
        rerank_least: int = 15,
        block_rows: int = 4096,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Find the approximate top ``k`` vectors by inner product for each query (``vec_id``, ``embedding``).

        Args:
            rerank_share, rerank_least: fraction of each segment to rerank exactly, and the minimum candidate count
                as a multiple of ``k``. Ties at the cutoff are also reranked. A fraction of 1 gives an exact search.
                Identical vectors count as one candidate.
            block_rows: approximate number of queries per block.
            skip_own_id: whether to exclude vectors with the same id as the query.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id. Queries
        are filtered by the same rules as indexed vectors. Duplicate ids count once, with their highest score.
        """
        if min(k, rerank_least, block_rows) < 1 or not 0 <= rerank_share <= 1:
            raise ValueError(
                "k, rerank_least and block_rows must be at least 1, and rerank_share from 0 to 1"
            )
        valid_queries = _filter_valid_vectors(queries).filter(
            F.lit(self.segment_count > 0)
        )
        pivots = self.pivots
        block_count = math.ceil(valid_queries.count() / block_rows)
        blocks = _partition_and_pack(
            valid_queries,
            block_count,
            lambda partition: _build_query_block(pivots, partition),
            _schema("block", QUERY_BLOCK_DTYPES),
        )

        # Block-segment pairs are small but compute-heavy, so repartition explicitly to keep tasks from being coalesced.
        num_partitions = max(
            1,
            min(
                self.segment_count * block_count,
                64 * queries.sparkSession.sparkContext.defaultParallelism,
            ),
        )
        join_key = F.col("block") * self.segment_count + F.col("segment")
        replicated_segments = self.segments.withColumn(
            "block", _explode_range(block_count)
        ).withColumn("visit", join_key)
        replicated_blocks = blocks.withColumn(
            "segment", _explode_range(self.segment_count)
        ).withColumn("visit", join_key)
        pairs = replicated_segments.repartition(num_partitions, "visit").join(
            replicated_blocks.repartition(num_partitions, "visit").hint("merge"),
            "visit",
        )

        search = _SegmentSearch(
            pivots.prefix, k, rerank_share, rerank_least * k, skip_own_id
        )
        candidates = pairs.select(*SEGMENT_DTYPES, *QUERY_BLOCK_DTYPES).mapInArrow(
            search.run, "query_id long, vec_id long, score double"
        )
        return _select_top_k(candidates, k)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct vectors per query. The rank filter runs before and after the single shuffle."""
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.withColumn("rank", F.dense_rank().over(score_window))
        .filter(F.col("rank") <= k)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(score_window).alias("rank"),
            "vec_id",
            "score",
        )
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).toDF("id", "vector")
    max_value = F.array_max("vector")
    min_value = F.array_min("vector")
    # Spark sorts NaN above infinity, and array_contains returns null rather than false if a component is null.
    is_finite = (max_value < math.inf) & ~F.array_contains("vector", -math.inf)
    return df.filter(
        F.col("id").isNotNull() & is_finite & ((max_value != 0) | (min_value != 0))
    )


def _partition_and_pack(
    df: DataFrame,
    num_partitions: int,
    pack_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition the rows by id and pack each partition into one row with ``pack_fn``."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        return pack_fn(partition)

    partitioned = df.withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(max(1, num_partitions)))
    )
    return partitioned.groupBy("part").applyInArrow(pack_partition, schema)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, count - 1))))


def _schema(id_column: str, dtypes: dict[str, str]) -> str:
    return ", ".join([f"{id_column} long", *(f"{name} binary" for name in dtypes)])


def _pack_arrays(
    id_column: str, partition: pa.Table, dtypes: dict[str, str], *arrays: np.ndarray
) -> pa.Table:
    packed = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(dtypes.items(), arrays, strict=True)
    }
    return pa.table({id_column: partition["part"][:1]} | packed)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dim`` columns."""
    components, offsets = from_list_array(vectors)
    rows = get_parent_indices(offsets)
    columns = np.arange(len(components)) - offsets[rows]
    matrix = np.zeros((len(vectors), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = components[in_bounds]
    return matrix


def _distinct_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize ``vectors`` to unit length and deduplicate them, preserving first-occurrence order."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    normalized = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return normalized[np.sort(np.unique(normalized, axis=0, return_index=True)[1])]


def _assign_pivots(
    pivots: Pivots, partition: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids in ascending order, with their vectors and nearest pivots."""
    partition = partition.sort_by("id")
    vectors = _to_matrix(
        partition["vector"].combine_chunks(), pivots.directions.shape[1]
    )
    return partition["id"].to_numpy(), vectors, pivots.nearest(vectors)


def _build_segment(pivots: Pivots, partition: pa.Table) -> pa.Table:
    """Build a segment's posting lists. The ``nearness`` weight runs from ``prefix`` for the nearest pivot down to 1."""
    ids, vectors, nearest_pivots = _assign_pivots(pivots, partition)
    posting_rows, ranks = np.divmod(
        np.argsort(nearest_pivots, axis=None, kind="stable"), pivots.prefix
    )
    posting_offsets = lengths_to_offsets(
        np.bincount(nearest_pivots.ravel(), minlength=len(pivots.directions))
    )
    groups = np.unique(vectors, axis=0, return_inverse=True)[1]
    return _pack_arrays(
        "segment",
        partition,
        SEGMENT_DTYPES,
        ids,
        vectors,
        groups,
        posting_offsets,
        posting_rows,
        pivots.prefix - ranks,
    )


def _build_query_block(pivots: Pivots, partition: pa.Table) -> pa.Table:
    return _pack_arrays(
        "block", partition, QUERY_BLOCK_DTYPES, *_assign_pivots(pivots, partition)
    )


def compute_footrule_distances(
    query_pivots: np.ndarray, segment: dict[str, np.ndarray]
) -> np.ndarray:
    """Compute the footrule distance from each query's pivot list to each vector, using the posting lists.

    The distance is the sum of absolute rank differences over all pivots, with missing pivots ranked ``prefix + 1``.
    Disjoint lists are ``prefix * (prefix + 1)`` apart, and each shared pivot subtracts twice its smaller weight.
    """
    (query_count, prefix), vector_count = query_pivots.shape, len(segment["ids"])
    lengths = np.diff(segment["file_bounds"])[query_pivots]
    postings = concat_ranges(
        segment["file_bounds"][query_pivots.ravel()], lengths.ravel()
    )
    query_weights = np.repeat(
        np.tile(np.arange(prefix, 0, -1, dtype=np.int16), query_count), lengths.ravel()
    )
    flat_indices = (
        np.repeat(np.arange(query_count) * vector_count, lengths.sum(axis=1))
        + segment["members"][postings]
    )
    overlap = np.bincount(
        flat_indices,
        np.minimum(query_weights, segment["nearness"][postings]),
        query_count * vector_count,
    )
    return prefix * (prefix + 1) - 2 * overlap.reshape(query_count, vector_count)


@dataclass(frozen=True)
class _SegmentSearch:
    """Runs a block of queries against one segment."""

    prefix: int
    k: int
    rerank_share: float
    rerank_least: int
    skip_own_id: bool

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment, block = (
                    {
                        name: np.frombuffer(batch[name][row].as_py(), dtype)
                        for name, dtype in dtypes.items()
                    }
                    for dtypes in (SEGMENT_DTYPES, QUERY_BLOCK_DTYPES)
                )
                yield self._visit(segment, block)

    def _visit(
        self, segment: dict[str, np.ndarray], block: dict[str, np.ndarray]
    ) -> pa.RecordBatch:
        ids = segment["ids"]
        query_ids = block["query_ids"]
        vectors = segment["vectors"].reshape(len(ids), -1)
        queries = block["query_vectors"].reshape(len(query_ids), -1)
        shortlists = self._shortlists(
            block["query_pivots"].reshape(-1, self.prefix), segment, vectors
        )
        result_ids, result_scores = [], []
        for query_id, query, shortlist in zip(query_ids, queries, shortlists):
            if self.skip_own_id:
                shortlist = shortlist[ids[shortlist] != query_id]
            # Unlike a matrix product, this sums every row in the same order, so identical vectors tie exactly.
            scores = (vectors[shortlist] * query).sum(axis=1)
            unique_ids, first_indices = np.unique(ids[shortlist], return_index=True)
            scores = np.maximum.reduceat(scores, first_indices)
            top_k = np.argsort(-scores, kind="stable")[: self.k]
            result_ids.append(unique_ids[top_k])
            result_scores.append(scores[top_k])
        result_query_ids = np.repeat(
            query_ids, [len(matches) for matches in result_ids]
        )
        columns = [
            result_query_ids,
            np.concatenate(result_ids),
            np.concatenate(result_scores),
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _shortlists(
        self,
        query_pivots: np.ndarray,
        segment: dict[str, np.ndarray],
        vectors: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the row indices to rerank for each query. Identical vectors count as one candidate.

        Permutations capture only the angle, but the inner product also scales with the vector's norm. Footrule
        similarity grows roughly as the squared cosine, so its square root is weighted by the norm.
        """
        groups = segment["groups"]
        eligible_rows = self._contenders(segment)
        distinct_rows = np.unique(groups, return_index=True)[1]
        norms = np.linalg.norm(vectors[distinct_rows], axis=1)
        num_pruned = max(
            0,
            len(distinct_rows)
            - max(self.rerank_least + 1, math.ceil(self.rerank_share * len(vectors))),
        )
        for start in range(0, len(query_pivots), QUERIES_AT_ONCE):
            distances = compute_footrule_distances(
                query_pivots[start : start + QUERIES_AT_ONCE], segment
            ).take(distinct_rows, axis=1)
            approx_scores = np.sqrt(self.prefix * (self.prefix + 2) - distances) * norms
            is_shortlisted = (
                approx_scores
                >= np.partition(approx_scores, num_pruned, axis=1)[:, [num_pruned]]
            )
            yield from (
                eligible_rows[mask]
                for mask in is_shortlisted.take(groups[eligible_rows], axis=1)
            )

    def _contenders(self, segment: dict[str, np.ndarray]) -> np.ndarray:
        """Return the row indices eligible for the top ``k``.

        Identical vectors tie, so keep each group's ``k`` smallest ids, plus one in case the query's id is excluded.
        """
        pairs, rows = np.unique(
            np.column_stack([segment["groups"], segment["ids"]]),
            axis=0,
            return_index=True,
        )
        ranks = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
        return np.sort(rows[ranks <= self.k])
