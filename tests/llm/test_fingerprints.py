"""Tests for Lempel-Ziv (LZ78) phrase fingerprints."""

import pytest

from tests.llm.corpora import make_edge_case_rows, generate_words
from tillwatch.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    extract_lz78_phrases,
    phrase_fingerprint,
)


def test_lz78_extracts_shortest_unseen_phrases():
    assert extract_lz78_phrases("aababcabcdab") == {"a", "ab", "abc", "abcd"}
    assert extract_lz78_phrases("éé🙂é") == {"é", "é🙂"}


def test_fingerprint_similarity_approximates_phrase_jaccard(spark):
    text = " ".join(generate_words(0, 2000))
    variants = [
        " ".join(generate_words(0, num_shared) + generate_words(1, 2000 - num_shared))
        for num_shared in (2000, 1800, 1000, 0)
    ]
    variants += ["0123456789" * 9, ""]
    pairs = [(text, right) for right in variants] + [(text[:60], text[:40]), ("", None)]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    estimates = pairs_df.select(
        fingerprint_similarity(phrase_fingerprint("one"), phrase_fingerprint("other"))
    ).collect()
    for (left, right), (estimate,) in zip(pairs, estimates):
        left_phrases = extract_lz78_phrases(left)
        right_phrases = extract_lz78_phrases(right or "")
        jaccard = (
            len(left_phrases & right_phrases) / len(left_phrases | right_phrases)
            if left_phrases
            else 1
        )
        assert estimate == pytest.approx(jaccard, abs=0.12 if 0 < jaccard < 1 else 0)
    null_fingerprint_df = pairs_df.selectExpr("binary(null) AS gap", "one")
    assert null_fingerprint_df.select(
        fingerprint_similarity("gap", phrase_fingerprint("one"))
    ).first() == (None,)


def test_edge_case_rows_get_one_unique_fingerprint_per_distinct_text(
    odd_documents, no_documents
):
    rows = fingerprint_documents(odd_documents).collect()
    texts = {row[0]: row[1] or "" for row in make_edge_case_rows()}
    assert len(rows) == len(make_edge_case_rows())
    pairs = {(texts[row.doc_id], bytes(row.fingerprint)) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert ("", bytes(256)) in pairs
    assert fingerprint_documents(no_documents).collect() == []
