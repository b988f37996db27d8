"""Test that trained models are accurate on holdout data and produce a result for every edge-case row."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.compare import assert_rows_equal, run_sql
from tillwatch.learning.features import aggregate_by_bins, with_all_features
from tillwatch.learning.rule_mining import evaluate_rules, mine_rules
from tillwatch.learning.scorecard import Scorecard
from tillwatch.learning.segments import SEGMENT_FEATURES, segment_cards
from tillwatch.plans import models
from tillwatch.sources.dataset import Dataset

HOLDOUT_PAYMENTS_SQL = "SELECT seq, card_id, seq IN @disputed AS charged_back FROM @payments WHERE arrived_at >= '2024-03-15'"


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_fraud_probability_meets_auc_threshold_on_holdout(spark, data_dir):
    scored_df = models.learn_fraud_probability(spark, data_dir)
    assert_rows_equal(
        scored_df.drop("fraud_probability"), run_sql(data_dir, HOLDOUT_PAYMENTS_SQL)
    )
    scored_pdf = scored_df.toArrow().to_pandas()
    assert scored_pdf.fraud_probability.between(0, 1).all()
    assert (
        compute_roc_auc(scored_pdf.charged_back, scored_pdf.fraud_probability) >= 0.85
    )


def test_holdout_labels_do_not_leak_into_probabilities(
    spark, strained, odd_dir, tmp_path
):
    tables = odd_tables.build(seed=1)
    holdout_rows = [
        row
        for row in tables["card_txns"]
        if row["arrived_at"] >= models.TRAIN_UNTIL.replace(tzinfo=None)
    ]
    for report_id, row in enumerate(holdout_rows, start=9000):
        tables["chargebacks"].append(
            {
                "report_id": report_id,
                "txn_seq": row["seq"],
                "reported_at": row["arrived_at"],
            }
        )
    relabelled_df = models.learn_fraud_probability(
        spark, odd_tables.write_tables(tmp_path, tables)
    )
    assert relabelled_df.where(
        "fraud_probability IS NULL OR NOT charged_back"
    ).isEmpty()
    original_df = models.learn_fraud_probability(strained, odd_dir)
    assert_rows_equal(
        relabelled_df.drop("charged_back"), original_df.drop("charged_back")
    )


def test_features_do_not_depend_on_future_payments(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    full_df = with_all_features(dataset.payments, dataset.profiles, dataset.postcodes)
    truncated_df = with_all_features(
        dataset.payments.where("seq < 0"), dataset.profiles, dataset.postcodes
    )
    assert_rows_equal(full_df.where("seq < 0"), truncated_df)


@pytest.mark.parametrize("label", [True, False])
def test_single_class_scorecard_predicts_constant_probability(spark, label):
    df = spark.range(50)
    (probability,) = (
        df.select(Scorecard.fit(df, {"id": (10, 20)}, F.lit(label)).probability())
        .distinct()
        .collect()
    )
    assert 0 < probability[0] < 1 and (probability[0] > 0.5) == label


def test_persisted_model_predicts_live_verdicts(spark, data_dir, tmp_path):
    risks_df = models.stream_model_scoring(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        risks_df.drop("risk"), run_sql(data_dir, "SELECT seq, card_id FROM @decoded")
    )
    labelled_pdf = (
        risks_df.toArrow()
        .to_pandas()
        .merge(run_sql(data_dir, "SELECT * FROM @live_verdicts").to_pandas())
    )
    assert labelled_pdf.risk.between(0, 1).all()
    assert (
        labelled_pdf.groupby(["ledger_key", "card_id", "pos_id", "postcode"])
        .risk.nunique()
        .max()
        == 1
    )
    scored_pdf = labelled_pdf[labelled_pdf.status != "UNSCORED"]
    assert compute_roc_auc(scored_pdf.status == "FRAUD", scored_pdf.risk) >= 0.75
    assert_rows_equal(
        models.stream_model_scoring(spark, data_dir, str(tmp_path)), risks_df
    )


def test_anomaly_scores_meet_auc_threshold_on_chargebacks(spark, data_dir):
    labels_pdf = run_sql(
        data_dir, "SELECT seq, seq IN @disputed AS charged_back FROM @payments"
    ).to_pandas()
    scored_pdf = (
        models.learn_anomaly_scores(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(labels_pdf)
    )
    assert compute_roc_auc(scored_pdf.charged_back, scored_pdf.anomaly_score) >= 0.75


def test_anomaly_scores_are_finite_for_all_edge_case_payments(strained, odd_dir):
    scored_df = models.learn_anomaly_scores(strained, odd_dir).where(
        "anomaly_score BETWEEN 0 AND 1000"
    )
    assert_rows_equal(
        scored_df.drop("anomaly_score"),
        run_sql(odd_dir, "SELECT seq, card_id FROM @payments"),
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_segments_cluster_tightly_around_centroids(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    segments_df = models.learn_card_segments(spark, input_dir)
    features_sql = """
        SELECT card_id,
               avg(ln(1.0 + greatest(amount, 0))) AS mean_log_amount,
               avg((hour(event_ts) < 6)::INT) AS night_share,
               1 - max(visits) / count(*) AS away_share
        FROM (SELECT *, count(*) OVER (PARTITION BY card_id, postcode) AS visits FROM @payments) GROUP BY card_id"""
    assert_rows_equal(segments_df.drop("segment"), run_sql(input_dir, features_sql))
    segments_pdf = segments_df.toArrow().to_pandas()
    scaled = segments_pdf[list(SEGMENT_FEATURES)].apply(
        lambda col: (col - col.mean()) / col.std(ddof=0)
    )
    centroids = scaled.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.6 * (scaled**2).to_numpy().sum()
    )


def test_cards_with_identical_features_share_a_segment(spark):
    columns = [
        "id % 7 AS card_id",
        "5 AS amount",
        "1 AS postcode",
        "timestamp(0) AS event_ts",
    ]
    payments_df = spark.range(60).selectExpr(*columns)
    assert segment_cards(payments_df).select("segment").distinct().count() == 1


def test_rule_mining_recovers_known_rule_as_valid_sql(spark):
    columns = [
        "nullif(id % 101, 0) AS a",
        "id % 89 AS b",
        "id % 7 AS noise",
        "id > 15000 AS held_out",
    ]
    df = spark.range(20_000).selectExpr(*columns)
    bin_edges = {"a": (10, 30, 60), "b": (20, 50, 80), "noise": (2, 4)}
    known_rule = F.expr("a < 10 AND b >= 80")
    binned_df = aggregate_by_bins(df, bin_edges, known_rule, "held_out")
    (mined,) = evaluate_rules(
        binned_df, mine_rules(binned_df.where("NOT held_out"), bin_edges)
    ).collect()
    assert (mined.test_precision, mined.test_recall) == (1, 1)
    assert_rows_equal(df.where(mined.rule), df.where(known_rule))


def test_learned_rules_detect_holdout_fraud_missed_by_screening(spark, data_dir):
    rules_pdf = models.learn_screening_rules(spark, data_dir).toArrow().to_pandas()
    assert 1 <= len(rules_pdf) <= 4
    assert rules_pdf.test_recall.sum() >= 0.25
    assert rules_pdf.test_caught.sum() / rules_pdf.test_matched.sum() >= 0.1


@pytest.mark.parametrize(
    "job",
    [
        models.learn_fraud_probability,
        models.learn_screening_rules,
        models.stream_model_scoring,
        models.learn_card_segments,
        models.learn_anomaly_scores,
    ],
)
def test_model_job_returns_no_rows_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
