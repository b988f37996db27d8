"""Detect license text in documents, even when it is truncated, reflowed or partly reworded.

All templates are tokenized and indexed in one suffix automaton. Streaming a document through it gives the longest
template match ending at each word. Sufficiently long matches that appear in the same order in the document and
a template are chained into a span, which is reported with the fraction of the template it covers.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.license_templates import TEMPLATES, Template
from tillwatch.llm.suffix_automaton import SuffixAutomaton
from tillwatch.llm.texts import (
    ALPHANUMERIC_MASK,
    TokenizedTexts,
    select_id_and_text,
    split_words,
    iter_text_blocks,
)

SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "template": pa.string(),
        "label": pa.string(),
        "template_first": pa.int32(),
        "template_last": pa.int32(),
        "coverage": pa.float64(),
    }
)
FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "spans": pa.list_(SPAN_TYPE)}
)

# Templates of up to this many words are treated as names: every word matters, so they must match in full.
NAME_WORDS = 8

UNKNOWN_WORD = -1


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_match: int = 4,
    max_gap: int = 25,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` that match a template for each (``doc_id``, ``text``) row.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Positions are 0-based.
    Each span holds its ``first_word`` and ``last_word``, the ``template`` and its ``label``, the first and last
    matched positions in the template, and ``coverage``, the fraction of the template's words that it matches.

    Args:
        min_match: minimum consecutive words in a match, for templates longer than ``NAME_WORDS``.
        max_gap: maximum number of document words between consecutive matches in a span.
        min_coverage: minimum coverage for a span to be reported.

    Spans are sorted by position, and spans from different templates may overlap. A null or empty text has no words
    and no spans. Returns one row per input row, including duplicates and null ids, without a shuffle.
    """
    scanner = _Scanner(templates, min_match, max_gap, min_coverage)
    return select_id_and_text(documents).mapInArrow(
        scanner.scan, from_arrow_schema(FINDINGS_SCHEMA)
    )


class _Match(NamedTuple):
    """An exact match of ``length`` words, ending at ``end`` in the document and ``template_end`` in the template."""

    end: int
    template_end: int
    length: int


class _Chain(NamedTuple):
    """An ordered chain of matches from ``first`` to ``last``; ``covered`` counts the template words matched."""

    covered: int
    first: _Match
    last: _Match


class _Scanner:
    """Template matcher backed by a suffix automaton, built once and sent to every task."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC_MASK,
        )
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        if not all(sequences) or min_match < 1:
            raise ValueError(
                "there must be templates, each with words, and min_match must be at least 1"
            )
        self.templates = list(templates)
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.vocabulary = words.distinct
        self.sizes = [len(sequence) for sequence in sequences]
        self.shortest = [
            size if size <= NAME_WORDS else min(size, min_match) for size in self.sizes
        ]
        self.automaton = automaton = SuffixAutomaton(sequences)

        # (template index, end position) pairs for each state that meets the template's minimum match length.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in automaton.lengths]
        for template_idx, sequence in enumerate(sequences):
            for end, current_state in enumerate(
                automaton.matching_statistics(sequence)[0]
            ):
                for state in automaton.suffixes(current_state):
                    if automaton.lengths[state] >= self.shortest[template_idx]:
                        self.ends[state].append((template_idx, end))
        states = range(len(self.ends))
        self.notable = np.array(
            [
                any(self.ends[suffix] for suffix in automaton.suffixes(state))
                for state in states
            ]
        )

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = split_words(block["text"], ALPHANUMERIC_MASK)
            spans = [[] for _ in range(block.num_rows)]
            for (row, template_idx), matches in self._matches(words).items():
                spans[row] += self._spans(template_idx, sorted(matches.values()))
            columns = [
                block["doc_id"],
                np.diff(words.bounds),
                [sorted(row_spans) for row_spans in spans],
            ]
            yield pa.record_batch(columns, schema=FINDINGS_SCHEMA)

    def _statistics(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Return (row, word index, state, match length) for each position where a match may end.

        A run of out-of-vocabulary words only resets the automaton, so it is collapsed into one unknown word.
        """
        tokens = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(UNKNOWN_WORD)
            .to_numpy()[words.codes]
        )
        known_indices = np.flatnonzero(tokens != UNKNOWN_WORD)
        rows = words.owners()[known_indices]
        stream_indices = np.arange(len(known_indices)) + np.cumsum(
            np.diff(known_indices + rows, prepend=-1) > 1
        )
        stream = np.full(stream_indices.max(initial=-1) + 1, UNKNOWN_WORD)
        stream[stream_indices] = tokens[known_indices]
        statistics = self.automaton.matching_statistics(stream.tolist())
        states, lengths = (
            np.array(column, int)[stream_indices] for column in statistics
        )
        is_candidate = self.notable[states]
        return zip(
            *(
                column[is_candidate].tolist()
                for column in (
                    rows,
                    known_indices - words.bounds[rows],
                    states,
                    lengths,
                )
            )
        )

    def _matches(
        self, words: TokenizedTexts
    ) -> dict[tuple[int, int], dict[tuple[int, int], _Match]]:
        """Find the maximal matches per (row, template), keyed by where they start in the document and template."""
        matches = defaultdict(dict)
        for row, end, current_state, match_length in self._statistics(words):
            max_lengths = {}
            for state in self.automaton.suffixes(current_state):
                for occurrence in self.ends[state]:
                    max_lengths.setdefault(
                        occurrence, min(match_length, self.automaton.lengths[state])
                    )
            for (template_idx, template_end), length in max_lengths.items():
                if length >= self.shortest[template_idx]:
                    matches[row, template_idx][end - length, template_end - length] = (
                        _Match(end, template_end, length)
                    )
        return matches

    def _spans(self, template_idx: int, matches: list[_Match]) -> Iterator[tuple]:
        """Extend the best active chain with each match, then yield the best qualifying span per starting match."""
        template = self.templates[template_idx]
        size = self.sizes[template_idx]
        active_chains, best_by_start = [], {}
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if match.end - chain.last.end <= size + self.max_gap
            ]
            best = _Chain(match.length, match, match)
            for chain in active_chains:
                distance = match.end - chain.last.end
                gain = min(
                    match.length, distance, match.template_end - chain.last.template_end
                )
                if (
                    gain > 0
                    and distance - match.length <= self.max_gap
                    and chain.covered + gain > best.covered
                ):
                    best = _Chain(chain.covered + gain, chain.first, match)
            active_chains.append(best)
            if best.covered > best_by_start.setdefault(best.first, best).covered:
                best_by_start[best.first] = best
        for covered, first, last in best_by_start.values():
            if covered >= self.min_coverage * size:
                start = first.end - first.length + 1
                template_start = first.template_end - first.length + 1
                yield start, last.end, template.name, template.label, template_start, last.template_end, covered / size
