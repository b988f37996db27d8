"""Tests for each corpus job on the full test dataset, checked against brute-force reference implementations."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tillwatch.llm import jobs
from tillwatch.llm.__main__ import main
from tillwatch.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="module")
def documents(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


@pytest.fixture(scope="module")
def texts(documents) -> dict[int, str]:
    return {doc_id: row["text"] or "" for doc_id, row in documents.items()}


def collect_document_rows(result_df, texts) -> list:
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == list(texts)
    return rows


def test_nearest_neighbours_have_exact_scores_and_high_recall(spark, data_dir):
    table = pq.read_table(
        f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    ).drop_null()
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    result_df = jobs.nearest_neighbours(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert rows_by_query.keys() == {vec_id for vec_id in ids if vec_id % 20 == 0}
    for query_id, rows in rows_by_query.items():
        scores = dict(zip(ids, vectors @ vectors[ids.index(query_id)]))
        del scores[query_id]
        assert [row.rank for row in rows] == list(range(1, 21))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(sorted(scores, key=scores.get)[-20:])
        )
    assert hits >= 0.9 * 20 * len(rows_by_query)


def test_source_mix_meets_every_target(spark, data_dir, documents, texts):
    rows_by_source = defaultdict(list)
    for row in collect_document_rows(jobs.source_mix(spark, data_dir), texts):
        assert row.size == len(brute_force.words(texts[row.doc_id]))
        assert row.taken == row.copies * row.size <= 3 * row.size
        rows_by_source[documents[row.doc_id]["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.compute_source_targets(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    )
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )


def test_near_duplicate_groups_match_brute_force(spark, data_dir, texts):
    expected = brute_force.find_connected_components(texts)
    assert len(set(expected.values())) < len(set(texts.values()))
    for row in collect_document_rows(
        jobs.near_duplicate_groups(spark, data_dir), texts
    ):
        num_shingles = len(brute_force.shingles(texts[row.doc_id]))
        component = expected[row.doc_id]
        assert row == (row.doc_id, num_shingles, component, component == row.doc_id)


def test_shards_are_balanced_by_byte_size(spark, data_dir, texts):
    rows = collect_document_rows(jobs.balanced_shards(spark, data_dir), texts)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        text = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 16,
            zlib.crc32(text),
            "bytes",
            None,
        )
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(shard_sizes) == list(range(40))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(
        abs(size - shard_sizes.total() / 40) <= max(row.size for row in rows)
        for size in shard_sizes.values()
    )


def test_license_findings_count_every_key_phrase(spark, data_dir, texts):
    phrase_texts = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    phrases = {
        label: phrase_text.split() for label, phrase_text in phrase_texts.items()
    }
    rows = collect_document_rows(jobs.license_findings(spark, data_dir), texts)
    for row in rows:
        words = brute_force.license_words(texts[row.doc_id])
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        labels = sorted(set(matches.values()))
        match_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (len(words), len(matches), *match_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)
    assert any(row.labels != row.base_labels for row in rows)


def test_bpe_round_trip_matches_reference_tokenizer(spark, data_dir, texts):
    reference = TokenizerFile.read(jobs.WORD_TOKENIZER).load()
    for row in collect_document_rows(jobs.bpe_round_trip(spark, data_dir), texts):
        ids = reference.encode(texts[row.doc_id], add_special_tokens=False).ids
        payloads = (
            brute_force.pack_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, data_dir, texts
):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    rows = collect_document_rows(jobs.language_model_scores(spark, data_dir), texts)
    for row, (*counts, base_score) in zip(
        rows, brute_force.compute_unigram_scores(train_texts, list(texts.values()))
    ):
        assert row[1:6] == (
            row.doc_id in held_out_ids,
            *counts,
            pytest.approx(base_score, rel=1e-9),
        )
    assert sum(row.base_score for row in rows if row.held_out) < 1.05 * sum(
        row.score for row in rows if row.held_out
    )


def test_token_files_match_reference_tokenizer(spark, data_dir, texts):
    reference = TokenizerFile.read(jobs.BYTE_TOKENIZER).load()
    offset = 0
    for row in collect_document_rows(jobs.token_files(spark, data_dir), texts):
        ids = [*reference.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert row[1:] == (offset, len(ids), zlib.crc32(brute_force.pack_ids(ids)))
        offset += len(ids)


def test_quality_scores_are_accurate_on_held_out_labels(
    spark, data_dir, texts, tmp_path
):
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    pq.write_table(labels[::2], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    predictions = {
        row.doc_id: row.keep
        for row in collect_document_rows(
            jobs.quality_scores(spark, str(tmp_path)), texts
        )
    }
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]]) for row in labels[1::2].to_pylist()
    )
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.85 * (
        confusion_matrix[0, False] + confusion_matrix[0, True]
    )


def test_cli_writes_job_output(spark, data_dir, texts, tmp_path):
    main(["document_fingerprints", "--data", data_dir, "--out", str(tmp_path)], spark)
    assert sorted(pq.read_table(tmp_path / "result")["doc_id"].to_pylist()) == list(
        texts
    )
