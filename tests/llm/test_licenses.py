"""Tests for the suffix automaton and the license spans built by chaining its matches."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    collect_sorted_rows,
)
from tillwatch.llm.license_templates import NOTICES, Template
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.suffix_automaton import SuffixAutomaton


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_return_longest_match_lengths(sequences, query):
    automaton = SuffixAutomaton(sequences)
    expected_lengths = [
        max(
            size
            for size in range(end + 1)
            if any(query[end - size : end] in sequence for sequence in ["", *sequences])
        )
        for end in range(1, len(query) + 1)
    ]
    assert automaton.matching_statistics(query)[1] == expected_lengths
    assert len(automaton.lengths) <= 2 * sum(map(len, sequences)) + 1


def collect_license_spans(spark, texts, **options) -> list[list[tuple]]:
    rows = sorted(
        scan_licenses(
            create_documents_df(spark, list(enumerate(texts))), **options
        ).collect()
    )
    return [
        [
            (span.label, span.first_word, span.last_word, span.coverage)
            for span in row.spans
        ]
        for row in rows
    ]


def test_finds_all_phrase_matches_respecting_word_and_document_boundaries(spark):
    texts = [
        "CC-BY, cc_by cc",
        "by acc by cc é by",
        "GNU Lesser General\nPublic LICENSE",
        "GNU General Public License",
    ]
    assert collect_license_spans(spark, texts) == [
        [("cc-by", 0, 1, 1), ("cc-by", 2, 3, 1)],
        [],
        [("lgpl", 0, 4, 1), ("gpl", 2, 4, 1)],
        [("gpl", 1, 3, 1)],
    ]


def test_chains_matches_only_across_small_edits(spark):
    words, filler = generate_words(0, 40), ["0"] * 26
    texts = [
        filler + words[:15] + ["changed", "here"] + words[16:30] + words[33:],
        words + words,
        words[:18] + filler + words[22:],
        words[25:] + words[12:25] + words[:12],
    ]
    actual = collect_license_spans(
        spark,
        map(" ".join, texts),
        templates=[Template("own terms", "own", " ".join(words))],
    )
    assert actual == [
        [("own", 26, 63, 0.9)],
        [("own", 0, 39, 1), ("own", 40, 79, 1)],
        [],
        [],
    ]


def test_detects_each_notice_at_end_of_long_text(spark):
    texts = [
        " ".join(generate_words(0, 20_000))
        + "\n# "
        + notice.text.upper().replace("\n", "\n#")
        for notice in NOTICES
    ]
    for notice, spans in zip(NOTICES, collect_license_spans(spark, texts)):
        assert (
            notice.label,
            20_000,
            19_999 + len(brute_force.license_words(notice.text)),
            1,
        ) in spans


def test_edge_case_rows_have_word_counts_and_no_spans(odd_documents, no_documents):
    expected = (
        (doc_id, len(brute_force.license_words(text)), [])
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert collect_sorted_rows(scan_licenses(odd_documents)) == sort_rows(expected)
    assert scan_licenses(no_documents).collect() == []
