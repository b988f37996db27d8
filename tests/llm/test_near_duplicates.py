"""Tests for HyperMinHash sketches and near-duplicate grouping against an all-pairs baseline."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    collect_sorted_rows,
)
from tillwatch.llm import hyperminhash, near_duplicates
from tillwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def make_sketch_pairs(
    num_pairs: int, num_shared: int, num_unique: int
) -> list[np.ndarray]:
    """Return sketches and sizes for random set pairs with ``num_shared`` common and ``num_unique`` unique items each."""
    items = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    size = num_shared + num_unique
    offsets = np.arange(num_pairs + 1) * size
    left, right = (
        hyperminhash.build_sketches(side.ravel(), offsets)
        for side in (items[:, :size], items[:, num_unique:])
    )
    return [left, np.full(num_pairs, size), right, np.full(num_pairs, size)]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int("0001" + "1010101010" + "1" * 42 + "00000111", 2)
    registers = hyperminhash.build_sketches(
        np.array([2**63 + 7, min_hash], np.uint64), np.array([0, 2])
    )[0]
    assert (
        registers[7] == (3 + 1) << 10 | 0b1010101010
        and np.count_nonzero(registers) == 1
    )


def test_collision_estimate_matches_observed_collisions_for_disjoint_sets():
    left, sizes, right, _ = make_sketch_pairs(3000, 0, 1000)
    mean_collisions = (
        np.count_nonzero((left == right) & (left != hyperminhash.EMPTY)) / 3000
    )
    assert mean_collisions == pytest.approx(
        hyperminhash.estimate_collisions(sizes, sizes)[0], rel=0.25
    )


@pytest.mark.parametrize("shared", [6, 60, 600])
def test_pairs_at_threshold_share_a_band_and_pass_similarity_filter(shared):
    sketches = make_sketch_pairs(2000, shared, shared // 6)
    band_width = hyperminhash.choose_band_width(0.75, SimilarityConfig.miss_rate)
    left_keys, right_keys = (
        hyperminhash.compute_band_keys(side, band_width) for side in sketches[::2]
    )
    assert (left_keys == right_keys).any(
        axis=1
    ).all() and hyperminhash.may_meet_threshold(0.75, *sketches).all()
    assert hyperminhash.estimate_jaccard(*sketches)[0].mean() == pytest.approx(
        0.75, abs=0.005
    )
    assert not hyperminhash.may_meet_threshold(
        0.75, *make_sketch_pairs(200, 100, 100)
    ).any()


def replace_random_words(
    words: list[str], num_changes: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(words)), num_changes)
    return [
        f"new{rng.getrandbits(30)}" if i in positions else word
        for i, word in enumerate(words)
    ]


def assert_groups_match_brute_force(
    spark, word_lists: list[list[str]], config: SimilarityConfig
) -> None:
    texts_by_id = dict(enumerate(map(" ".join, word_lists)))
    groups_df = group_near_duplicates(
        create_documents_df(spark, list(texts_by_id.items())), config
    )
    assert dict(
        groups_df.select("doc_id", "component_id").collect()
    ) == brute_force.find_connected_components(texts_by_id)


def test_groups_near_threshold_match_brute_force(strained):
    rng = random.Random(0)
    mutated = [generate_words(1, 120)]
    for _ in range(150):
        mutated.append(
            replace_random_words(rng.choice(mutated), rng.randint(1, 5), rng)
        )
    sliding_windows = [
        generate_words(2, 600)[start : start + 74] for start in range(0, 500, 10)
    ]
    boundary_cases = [
        generate_words(3, 79),
        generate_words(3, 104),
        generate_words(4, 78),
        generate_words(4, 104),
        generate_words(5, 7),
        generate_words(5, 8),
        ["a", "b"],
        ["a"],
    ]
    assert_groups_match_brute_force(
        strained,
        mutated + sliding_windows + boundary_cases,
        SimilarityConfig(tile_shingles=3000),
    )


def test_large_cluster_and_shared_boilerplate_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    comparison_counts = []
    original_fn = near_duplicates._links_across_groups
    cluster = [
        replace_random_words(generate_words(1, 150), rng.choice([0, 1, 1, 2, 7]), rng)
        for _ in range(250)
    ]
    boilerplate = [
        generate_words(2, 100) + generate_words(100 + i, rng.randint(10, 60))
        for i in range(250)
    ]

    def count_comparisons(members_df, *args):
        grouped = members_df.groupBy("leader", "group").count().groupBy("leader")
        comparison_counts.extend(
            num_pairs
            for _, num_pairs in grouped.agg(
                (F.sum("count") - F.max("count")) * F.sum("count")
            ).collect()
        )
        return original_fn(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_across_groups", count_comparisons)
    assert_groups_match_brute_force(spark, cluster + boilerplate, SimilarityConfig())
    assert sum(comparison_counts) < 4 * 500


def test_groups_and_deduplicates_edge_case_rows(spark, odd_documents):
    components = {4: 3, 11: 10}
    assert collect_sorted_rows(group_near_duplicates(odd_documents)) == sort_rows(
        (
            doc_id,
            len(brute_force.shingles(text)),
            components.get(doc_id, doc_id),
            doc_id not in components,
        )
        for doc_id, text, *_ in make_edge_case_rows()
    )
    # ID 20 has the texts of both 3 and 10, so it merges their components.
    bridge_df = create_documents_df(
        spark, [(20, "one"), (20, make_edge_case_rows()[10][1])]
    )
    deduplicated_df = drop_near_duplicates(odd_documents.union(bridge_df))
    assert deduplicated_df.columns == odd_documents.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        odd_documents.filter("doc_id IS NULL OR doc_id NOT IN (4, 10, 11)").distinct()
    )


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
