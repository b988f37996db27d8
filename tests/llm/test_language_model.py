"""Tests for exchange clustering and the class-based bigram model."""

import math
import random
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, make_edge_case_rows
from tillwatch.llm.language_model import train_class_model
from tillwatch.llm.word_classes import END, WordClasses, move_to_best_class

GRAMMAR = [
    [f"{pos_tag}{index}" for index in range(8)]
    for pos_tag in ("article", "noun", "verb")
]


@pytest.fixture(scope="module")
def sentences() -> list[str]:
    rng = random.Random(0)
    return [
        " ".join(rng.choice(pos_words) for pos_words in GRAMMAR * rng.randint(1, 4))
        for _ in range(300)
    ] + ["rare RARE once"]


@pytest.fixture(scope="module")
def model(spark, sentences):
    return train_class_model(
        create_documents_df(spark, list(enumerate(sentences))), classes=6
    )


def get_word_class(model, word: str | None) -> int:
    return (
        END
        if word is None
        else model.classes.of_unit[
            model.lexicon.look_up(pa.array([word.encode()]))[0][0]
        ]
    )


def test_class_move_maximises_likelihood_and_updates_bigram_counts():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 12, 500) ** 2 % 11
    counts = np.zeros((11, 11))
    np.add.at(counts, (np.roll(tokens, 1), tokens), 1)

    def build_classes(assignments: np.ndarray) -> WordClasses:
        return WordClasses(
            assignments, np.eye(4)[assignments].T @ counts @ np.eye(4)[assignments]
        )

    state = build_classes(np.append(END, rng.integers(1, 4, 10)))
    for unit in range(1, 11):
        candidates = [
            build_classes(np.where(np.arange(11) == unit, target, state.of_unit))
            for target in (1, 2, 3)
        ]
        move_to_best_class(
            state, unit, np.arange(22), np.append(counts[unit], counts[:, unit])
        )
        assert state.likelihood() == pytest.approx(
            max(candidate.likelihood() for candidate in candidates)
        )
        assert (state.bigrams == build_classes(state.of_unit).bigrams).all()


def test_batched_class_moves_match_independent_moves():
    rng = np.random.default_rng(1)
    tokens = rng.integers(0, 30, 200)
    counts = np.zeros((30, 30))
    np.add.at(counts, (np.roll(tokens, 1), tokens), 1)
    assignments = np.append(END, rng.integers(1, 8, 29))
    context_counts = np.hstack([counts, counts.T])

    def build_classes(assignments: np.ndarray) -> WordClasses:
        return WordClasses(
            assignments, np.eye(8)[assignments].T @ counts @ np.eye(8)[assignments]
        )

    state, (units, neighbours) = build_classes(assignments.copy()), np.nonzero(
        context_counts[1:]
    )
    move_to_best_class(
        state, units + 1, neighbours, context_counts[units + 1, neighbours]
    )
    for unit in range(1, 30):
        likelihoods = [
            build_classes(
                np.where(np.arange(30) == unit, target, assignments)
            ).likelihood()
            for target in range(8)
        ]
        assert likelihoods[state.of_unit[unit]] == pytest.approx(max(likelihoods[1:]))


def test_reuses_logarithms_for_units_with_equal_counts():
    rng = np.random.default_rng(2)
    assignments = rng.integers(1, 64, 5000)
    bigrams = rng.integers(10**4, 10**6, (64, 64)).astype(float)
    units = np.arange(1, 1001).repeat(40)
    neighbours = rng.integers(0, 10_000, 40_000)
    with patch.object(np, "log", wraps=np.log) as log_spy:
        move_to_best_class(
            WordClasses(assignments, bigrams), units, neighbours, np.ones(40_000, int)
        )
    assert sum(call.args[0].size for call in log_spy.call_args_list) < 20 * len(
        neighbours
    )


def test_vocabulary_lookup_uses_shuffled_hash_join_without_sort(strained, sentences):
    documents_df = create_documents_df(strained, list(enumerate(sentences)))
    scores_df = train_class_model(
        documents_df, classes=6, sweeps=0, carried_words=5
    ).score(documents_df)
    plan = scores_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [word" in plan and "Sort [word" not in plan


def test_clusters_frequent_words_individually_in_large_vocabulary(spark):
    # The synthetic words share a suffix, so only context distinguishes nouns from verbs.
    nouns, verbs = (
        [f"{pos_tag}{index}ing" for index in range(3000)]
        for pos_tag in ("noun", "verb")
    )
    texts = [f"the {noun} is {verb}" for noun, verb in zip(nouns, verbs)]
    model = train_class_model(
        create_documents_df(spark, list(enumerate(texts * 10))), classes=8
    )
    assert not {get_word_class(model, noun) for noun in nouns} & {
        get_word_class(model, verb) for verb in verbs
    }
    assert len(set(model.lexicon.look_up(pa.array(nouns + verbs))[0])) == 6000


def test_words_looked_up_by_join_are_counted_and_scored_by_assigned_class(
    spark, strained, sentences
):
    long_word = "noun" * 30
    texts = [text.replace("noun1", long_word) for text in sentences]
    document_dfs = [
        create_documents_df(session, list(enumerate(texts)))
        for session in (spark, strained)
    ]
    in_memory_model, join_model = (
        train_class_model(df, classes=6, carried_words=n)
        for df, n in zip(document_dfs, (100, 5))
    )
    units = {
        bytes(row.word).decode(): row.unit
        for row in join_model.vocabulary.filter("count >= 10").collect()
    }
    assert long_word in units and sorted(units.values()) == list(range(1, 25))

    bigrams = np.zeros((6, 6))
    for text in texts:
        tokens = [None, *brute_force.words(text), None]
        classes = [
            (
                join_model.classes.of_unit[units[word]]
                if word in units
                else get_word_class(join_model, word)
            )
            for word in tokens
        ]
        np.add.at(bigrams, (classes[:-1], classes[1:]), 1)
    assert (join_model.classes.bigrams == bigrams).all()
    expected, actual = (
        np.array(sorted(model.score(df).collect()))
        for model, df in zip((in_memory_model, join_model), document_dfs)
    )
    assert actual == pytest.approx(expected)


def test_word_classes_separate_parts_of_speech(model):
    classes = [
        {get_word_class(model, word) for word in pos_words} for pos_words in GRAMMAR
    ]
    assert sum(map(len, classes)) == len(set().union(*classes))


def test_conditional_probabilities_sum_to_one_for_each_class(model, sentences):
    weights = np.append(0, np.ones(5))
    for token, count in Counter(
        token for text in sentences for token in [*brute_force.words(text), None]
    ).items():
        weights[get_word_class(model, token)] += count + 1
    assert 10 ** model.step_scores() @ weights == pytest.approx(np.ones(6))


def test_score_sums_token_log_probabilities_and_prefers_grammatical_order(
    spark, model, sentences
):
    counts = Counter(
        token for text in sentences for token in [*brute_force.words(text), None]
    )
    texts = [
        "article1 noun2 verb3",
        "verb3 noun2 article1",
        "rare once unseen noun1 rare",
        None,
    ]
    rows = sorted(
        model.score(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    for row, text in zip(rows, texts):
        bigrams = list(pairwise([None, *brute_force.words(text), None]))
        score = sum(
            model.step_scores()[
                get_word_class(model, prev_token), get_word_class(model, token)
            ]
            for prev_token, token in bigrams
        )
        score += sum(math.log10(counts[token] + 1) for _, token in bigrams)
        assert (row.score, row.perplexity) == pytest.approx(
            (score, 10 ** (-score / len(bigrams)))
        )
    assert rows[0].perplexity < 10 and rows[1].perplexity > 100


@pytest.mark.parametrize(
    "trained", [True, False], ids=["trained on them", "trained on nothing"]
)
def test_scores_edge_case_rows_independently(odd_documents, no_documents, trained):
    ids, texts, *_ = zip(*make_edge_case_rows())
    expected = dict(
        zip(ids, brute_force.compute_unigram_scores(texts if trained else [], texts))
    )
    rows = (
        train_class_model(odd_documents if trained else no_documents, sweeps=1)
        .score(odd_documents)
        .collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    for row in rows:
        num_tokens, num_known, _, base_score = expected[row.doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == (
            num_tokens,
            num_known,
            pytest.approx(base_score),
        )
        assert -math.inf < row.score < 0
