"""Machine learning jobs for fraud scoring, rule mining, segmentation and anomaly detection."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import Limits
from tillwatch.learning.anomalies import compute_anomaly_scores
from tillwatch.learning.features import (
    HISTORY_FEATURE_BINS,
    BASE_FEATURE_BINS,
    aggregate_by_bins,
    with_all_features,
    with_base_features,
)
from tillwatch.learning.rule_mining import evaluate_rules, mine_rules
from tillwatch.learning.scorecard import Scorecard
from tillwatch.learning.segments import segment_cards
from tillwatch.operators.payments import filter_valid_dates, with_charged_back
from tillwatch.operators.rules import filter_genuine_or_fraud, is_fraud
from tillwatch.plans.backlog import compute_backlog_verdicts
from tillwatch.sources.dataset import Dataset
from tillwatch.storage.scratch import materialize, resolve_output_path
from tillwatch.storage.tables import Table
from tillwatch.streaming.risk import RISK_SCORES_SCHEMA, start_risk_scoring
from tillwatch.streaming.sinks import AVAILABLE_NOW

ALL_BANDS = {**BASE_FEATURE_BINS, **HISTORY_FEATURE_BINS}
TRAIN_UNTIL = datetime(2024, 3, 15, tzinfo=UTC)


def learn_fraud_probability(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on chargeback labels for payments that arrived before ``train_until``, then score the holdout set."""
    data = Dataset(spark, data_dir)
    examples = materialize(_build_labeled_examples(data, train_until))
    model = Scorecard.fit(
        examples.filter(~F.col("held_out")), ALL_BANDS, F.col("charged_back")
    )
    probability = model.probability().alias("fraud_probability")
    return examples.filter("held_out").select(
        "seq", "card_id", "charged_back", probability
    )


def learn_screening_rules(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = Limits(),
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Mine a small set of interpretable rules for reported fraud that the fixed rules miss.

    Each rule is evaluated on a holdout set of payments that arrived at or after ``train_until``, which are
    excluded from training.
    """
    data = Dataset(spark, data_dir)
    declined = compute_backlog_verdicts(data, limits).filter(is_fraud()).select("seq")
    unflagged = _build_labeled_examples(data, train_until).join(
        declined, "seq", "left_anti"
    )
    bin_counts = materialize(
        aggregate_by_bins(unflagged, ALL_BANDS, F.col("charged_back"), "held_out")
    )
    return evaluate_rules(
        bin_counts, mine_rules(bin_counts.filter(~F.col("held_out")), ALL_BANDS)
    )


def stream_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a scorecard on ledger verdicts, save it to ``model``, and compute risk scores for the payment stream.

    Rerunning with the same ``out_dir`` reuses the saved model and resumes the stream.
    """
    data = Dataset(spark, data_dir)
    output_path = resolve_output_path(spark, out_dir)
    if not Scorecard.is_stored(spark, f"{output_path}/model"):
        entries = filter_valid_dates(filter_genuine_or_fraud(data.ledger)).withColumn(
            "seq", F.xxhash64("ledger_key")
        )
        examples = with_base_features(entries, data.profiles, data.postcodes)
        Scorecard.fit(examples, BASE_FEATURE_BINS, is_fraud()).save(
            spark, f"{output_path}/model"
        )

    model = Scorecard.load(spark, f"{output_path}/model")
    risk_table = Table(spark, f"{output_path}/risks", RISK_SCORES_SCHEMA)
    start_risk_scoring(
        data.payment_stream(),
        model,
        data.profiles,
        data.postcodes,
        risk_table,
        AVAILABLE_NOW,
    ).awaitTermination()
    return risk_table.read()


def learn_card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into four segments by spending behaviour, so that limits can be set per segment."""
    return segment_cards(Dataset(spark, data_dir).payments)


def learn_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised anomaly scores from each payment's amount, location and hour."""
    data = Dataset(spark, data_dir)
    return compute_anomaly_scores(data.payments, data.postcodes)


def _build_labeled_examples(data: Dataset, train_until: datetime) -> DataFrame:
    """Return each valid payment with its features, chargeback label and holdout flag."""
    held_out = (F.col("arrived_at") >= F.lit(train_until)).alias("held_out")
    features = with_all_features(data.payments, data.profiles, data.postcodes)
    return with_charged_back(features, data.chargebacks).select(
        "seq", "card_id", "charged_back", held_out, *ALL_BANDS
    )
