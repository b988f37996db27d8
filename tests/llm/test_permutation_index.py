"""Tests for the permutation index against exact nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_sorted_rows
from tillwatch.llm.permutation_index import (
    SEGMENT_DTYPES,
    PermutationIndex,
    compute_footrule_distances,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string"


def create_vectors_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 0.7])
def test_recall_is_high_with_few_reranked_candidates(spark, spread_of_lengths):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12_000, 48))
    vectors *= rng.lognormal(0, spread_of_lengths, (len(vectors), 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors_df = create_vectors_df(spark, vectors)
    results_df = PermutationIndex.build(vectors_df, segment_rows=4000).search(
        vectors_df.filter("vec_id < 100"), 10, block_rows=40
    )
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id, top_ids in enumerate(np.argsort(-scores)[:, :10].tolist())
        for vec_id in top_ids
    }
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results_df.collect()}
    ) >= 0.9 * len(expected)


def test_footrule_distances_from_inverted_index_match_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(60, 5))
    index = PermutationIndex.build(
        create_vectors_df(spark, vectors), pivots=20, prefix=6
    )
    segment_row = index.segments.first()
    nearest_pivots = index.pivots.nearest(vectors)
    assert (
        nearest_pivots == np.argsort(-vectors @ index.pivots.directions.T)[:, :6]
    ).all()
    ranks = np.full((60, 20), 6)
    np.put_along_axis(ranks, nearest_pivots, np.arange(6), axis=1)
    segment = {
        name: np.frombuffer(segment_row[name], dtype)
        for name, dtype in SEGMENT_DTYPES.items()
    }
    assert (
        compute_footrule_distances(nearest_pivots, segment)
        == np.abs(ranks[:, None] - ranks).sum(axis=2)
    ).all()


def test_breaks_ties_by_id_among_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 7))
    vectors[::3] = 10 * vectors[0]
    vectors_df = create_vectors_df(spark, vectors)
    results_df = PermutationIndex.build(vectors_df, segment_rows=1000).search(
        vectors_df.filter("vec_id = 6"), 4
    )
    assert [row.vec_id for row in sorted(results_df.collect())] == [0, 3, 9, 12]


def test_large_duplicate_group_does_not_displace_better_matches(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 16))
    vectors[::3] = 100 * vectors[0]
    vectors_df = create_vectors_df(spark, vectors)
    results = (
        PermutationIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id < 30"), 10)
        .collect()
    )
    scores = (vectors[:30, None] * vectors).sum(axis=2)
    np.fill_diagonal(scores, -np.inf)
    for query_id, top_ids in enumerate(
        np.argsort(-scores, kind="stable")[:, :10].tolist()
    ):
        assert (
            len(
                {row.vec_id for row in results if row.query_id == query_id}
                & set(top_ids)
            )
            >= 9
        )


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, "clash") for row in rows], VECTORS_SCHEMA
    )
    assert collect_sorted_rows(
        PermutationIndex.build(vectors_df).search(vectors_df, 5)
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]
    for subset_df in (vectors_df.filter("vec_id > 3"), vectors_df.filter("vec_id = 1")):
        assert (
            PermutationIndex.build(subset_df)
            .search(vectors_df.filter("vec_id = 1"), 5)
            .isEmpty()
        )
