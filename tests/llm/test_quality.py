"""Tests for the co-trained quality classifier, using synthetic high- and low-quality documents."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    collect_sorted_rows,
)
from tillwatch.llm.logistic import LinearModel, fit_logistic, probability
from tillwatch.llm.quality import CoTrainingConfig, co_train, extract_features

LABELS_SCHEMA = "doc_id long, quality int"


def test_logistic_fit_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_model = LinearModel(np.array([2.0, -1.0]), 0.5)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < probability(true_model(features))
    fitted_model = fit_logistic(
        features, labels, np.ones(20_000), LinearModel(np.zeros(2)), ridge=0.1
    )
    assert [*fitted_model.weights, fitted_model.intercept] == pytest.approx(
        [2, -1, 0.5], abs=0.1
    )


def test_co_training_generalises_to_unlabelled_spam(spark):
    """Labels cover one spam type from one source. An unlabelled type occurs there too and makes up a second source."""
    rng = random.Random(0)
    letters, symbols, digits = "abcdefgh", "$%&*#@!?", "01234567"
    doc_types = [
        (letters, "news"),
        (letters, "blog"),
        (symbols, "spam"),
        (digits, "spam"),
        (digits, "farm"),
    ]
    rows = []
    for doc_id in range(1000):
        alphabet, source = doc_types[doc_id % 5]
        rows.append(
            (
                doc_id,
                " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(80)),
                "en",
                source,
            )
        )
    features_df = extract_features(create_documents_df(spark, rows))
    seed_labels = [(doc_id, 1) for doc_id in range(300) if doc_id % 5 < 2] + [
        (doc_id, 0) for doc_id in range(2, 150, 5)
    ]

    def count_misclassified(model) -> int:
        return model.score(features_df).filter("keep != (doc_id % 5 < 2)").count()

    labels_df = spark.createDataFrame(seed_labels, LABELS_SCHEMA)
    co_trained = co_train(features_df, labels_df, CoTrainingConfig(per_round=200))
    assert (
        count_misclassified(co_trained) == 0
        and count_misclassified(
            co_train(features_df, labels_df, CoTrainingConfig(rounds=0))
        )
        >= 150
    )
    assert {step.teacher for step in co_trained.lessons if step.good and step.bad} == {
        "content",
        "metadata",
    }


def test_score_and_filter_agree_on_edge_case_rows_and_labels(spark, odd_documents):
    rows = [
        (100 + i, (" $$$ " if i % 2 else " ").join(generate_words(i, 50)))
        for i in range(20)
    ]
    documents_df = odd_documents.union(create_documents_df(spark, rows))
    edge_case_labels = [
        (None, 1),
        (0, 1),
        (10, None),
        (11, 7),
        (3, 0),
        (3, 1),
        (100, 1),
        (999, 0),
    ]
    labels_df = spark.createDataFrame(
        [(100 + i, 1 - i % 2) for i in range(12)] + edge_case_labels, LABELS_SCHEMA
    )
    features_df = extract_features(documents_df)
    model = co_train(features_df, labels_df, CoTrainingConfig(rounds=1))
    scores = model.score(features_df).collect()
    assert len(scores) == len(make_edge_case_rows()) + 20 and all(
        0 <= row.score <= 1 for row in scores
    )
    retained_ids = [row.doc_id for row in scores if row.keep]
    assert {9, 10, 11, *range(100, 120, 2)} <= set(retained_ids) and not {
        0,
        1,
        2,
        *range(101, 120, 2),
    } & set(retained_ids)
    assert collect_sorted_rows(model.filter(documents_df)) == [
        row for row in collect_sorted_rows(documents_df) if row[0] in retained_ids
    ]


def test_single_class_labels_retain_all_non_blank_documents(
    spark, odd_documents, no_documents
):
    labels_df = spark.createDataFrame([(10, 0)], LABELS_SCHEMA)
    assert (
        co_train(extract_features(odd_documents), labels_df)
        .filter(odd_documents)
        .count()
        == len(make_edge_case_rows()) - 3
    )
    features_df = extract_features(no_documents)
    assert co_train(features_df, labels_df).score(features_df).collect() == []
