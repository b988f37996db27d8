"""Tests for k-d tree sharding."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import sort_rows, make_edge_case_rows
from tillwatch.llm.sharding import shard_by_kd_tree


def test_partitions_grid_into_square_shards_of_target_size(spark):
    grid_df = spark.range(1600).selectExpr(
        "id AS doc_id", "lpad(id, 4) AS text", "id % 40 AS x", "id div 40 * 1e6 AS y"
    )
    sharding = shard_by_kd_tree(
        grid_df, target_bytes=2000, dimensions=[F.lit(1), F.col("x"), F.col("y")]
    )
    shard_cells = {
        (row.shard, row.doc_id % 40 // 10, row.doc_id // 400)
        for row in sharding.assignment.collect()
    }
    assert sorted(shard for shard, *_ in shard_cells) == list(range(16))
    assert [node.dimension for node in sharding.tree[:3]] == [1, 2, 2]


def test_balances_shards_despite_ties_and_splits_only_oversized_duplicate_groups(spark):
    documents_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, repeat('copy', 50), concat(id % 1000, repeat('x', int(id % 1000 % 400)))) AS text",
        "'en' AS lang",
        "if(id % 2 = 0, 'hot', string(id % 7)) AS source",
    )
    rows = shard_by_kd_tree(documents_df, shards=7).assignment.collect()
    shard_bytes = Counter()
    shards_by_checksum = defaultdict(set)
    for row in rows:
        shard_bytes[row.shard] += row.size
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert [shard_bytes[shard] for shard in range(7)] == pytest.approx(
        [shard_bytes.total() / 7] * 7, rel=0.01
    )
    assert [
        checksum for checksum, shards in shards_by_checksum.items() if len(shards) > 1
    ] == [zlib.crc32(b"copy" * 50)]
    assert sorted(rows) == sorted(
        shard_by_kd_tree(documents_df.repartition(3), shards=7).assignment.collect()
    )


def test_assigns_unique_slot_to_each_edge_case_row(odd_documents, no_documents):
    rows = shard_by_kd_tree(odd_documents, shards=20).assignment.collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]
    assert sort_rows(row[:3] for row in rows) == sort_rows(expected)
    counts = Counter(row.shard for row in rows)
    assert sorted(row[3:] for row in rows) == [
        (shard, slot) for shard in range(20) for slot in range(counts[shard])
    ]
    assert shard_by_kd_tree(no_documents, shards=3).assignment.collect() == []


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shards": 0},
        {"shards": 2, "target_bytes": 9},
        {"shards": 2, "row_overhead": 0},
    ],
)
def test_invalid_options_raise_value_error(no_documents, options):
    with pytest.raises(ValueError):
        shard_by_kd_tree(no_documents, **options)
