"""Tests for source mixing with Pareto order sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    collect_sorted_rows,
)
from tillwatch.llm.jobs import assign_round_robin_weights
from tillwatch.llm.mixing import DocumentSampler, plan_mix
from tillwatch.llm.running import with_exclusive_prefix_sums


def create_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_prefix_sums_span_range_partitions_for_skewed_key(strained):
    strained.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = strained.range(900).selectExpr("id", "if(id % 3 = 0, id % 7, 0) AS key")
    totals = Counter()
    for row in sorted(
        with_exclusive_prefix_sums(
            skewed_df, ["key"], ["id"], before=F.col("id")
        ).collect()
    ):
        assert row.before == totals[row.key]
        totals[row.key] += row.id


def test_redistributes_excess_from_capped_sources_regardless_of_partitioning(spark):
    counts = {"tiny": 3, "small": 60, "middle": 150, "hot": 600, "unweighed": 20}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "word " * (1 + doc_id % 17), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    weights = {"tiny": 5.0, "small": 2.0, "middle": 2.0, "hot": 1.0}
    documents_df = create_documents_df(spark, rows)
    allocation_df = plan_mix(
        documents_df, create_weights_df(spark, **weights)
    ).allocation()
    assert collect_sorted_rows(allocation_df) == collect_sorted_rows(
        plan_mix(
            documents_df.repartition(5), create_weights_df(spark, **weights)
        ).allocation()
    )

    rows_by_source = {
        source: [
            row for row in allocation_df.collect() if sources[row.doc_id] == source
        ]
        for source in counts
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in brute_force.compute_source_targets(
        sizes, weights | {"unweighed": 0}
    ).items():
        source_rows = rows_by_source[source]
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 17 / 2
        assert {row.copies - int(target / sizes[source]) for row in source_rows} <= {
            0,
            1,
        }
    assert {row.copies for row in rows_by_source["tiny"] + rows_by_source["small"]} == {
        3
    }


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    documents_df = spark.range(8000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    sampler = DocumentSampler(
        F.lit([1.0, 3.0, 100.0, float("nan")])[(F.col("doc_id") % 4).cast("int")],
        seed=7,
    )
    mix = plan_mix(
        documents_df,
        create_weights_df(spark, web=1.0),
        share=0.45,
        fixed="documents",
        lottery=sampler,
    )
    rows = mix.allocation().collect()
    assert sum(row.copies for row in rows) == 3600
    for group, probability in enumerate([0.2, 0.6, 1, 0]):
        group_rows = [row for row in rows if row.doc_id % 4 == group]
        assert group_rows[0].inclusion == pytest.approx(probability)
        tolerance = 0.1 * probability * (1 - probability)
        assert sum(row.copies for row in group_rows) / 2000 == pytest.approx(
            probability, abs=tolerance
        )


def test_mix_preserves_edge_case_rows_and_matches_planned_copy_counts(odd_documents):
    weights = assign_round_robin_weights(odd_documents)
    assert dict(weights.collect()) == {
        "": 1,
        "source 0": 2,
        "source 1": 3,
        "x": 1,
        None: 2,
    }
    mix = plan_mix(odd_documents, weights, share=2)
    allocation = mix.allocation().collect()
    mixed_df = mix.apply(odd_documents)
    expected_sizes = Counter(
        (doc_id, len(brute_force.words(text)))
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in allocation) == expected_sizes
    assert not any(row.copies for row in allocation if row.size == 0)
    assert mixed_df.columns == odd_documents.columns and set(mixed_df.collect()) <= set(
        odd_documents.collect()
    )
    expected_copies = Counter(
        row.doc_id for row in allocation for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_empty_input_returns_empty_mix(no_documents):
    mix = plan_mix(no_documents, assign_round_robin_weights(no_documents))
    assert mix.allocation().isEmpty() and mix.apply(no_documents).isEmpty()
