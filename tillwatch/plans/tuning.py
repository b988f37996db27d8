"""Jobs that evaluate the screening rules and tune their thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics import tuning
from tillwatch.analytics.verdicts import is_late, compute_rule_accuracy
from tillwatch.config import ControlChart, Limits
from tillwatch.operators.clipping import compute_clipped_limits
from tillwatch.operators.control_limits import compute_moving_limits
from tillwatch.operators.scoring import EVENT_ORDER, SCORING_COLUMNS, score_history
from tillwatch.operators.skew import salted_lookup_join
from tillwatch.plans.backlog import (
    compute_backlog_verdicts,
    compute_verdicts_with_stats,
)
from tillwatch.sources.dataset import Dataset
from tillwatch.storage.scratch import materialize


def threshold_sweep(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Score the backlog with nine combinations of score and speed thresholds and compare each to the baseline."""
    data = Dataset(spark, data_dir)
    return tuning.sweep_limits(
        data.payments, data.profiles, data.postcodes, baseline=limits
    )


def event_order_verdict_changes(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Rescore the backlog in event-time order and return the verdicts that differ from arrival order."""
    data = Dataset(spark, data_dir)
    arrival_verdicts = compute_verdicts_with_stats(data, limits).withColumnsRenamed(
        {"status": "arrival_status", "reason": "arrival_reason"}
    )
    arrival_verdicts = materialize(
        arrival_verdicts.select(
            *SCORING_COLUMNS,
            "arrival_status",
            "arrival_reason",
            is_late().alias("late")
        )
    )

    # The orders differ only for cards with late payments. Rescore those, keeping their arrival verdicts to compare.
    to_rescore = salted_lookup_join(
        arrival_verdicts,
        materialize(arrival_verdicts.filter("late").select("card_id").distinct()),
        "card_id",
        "left_semi",
    )
    event_verdicts = score_history(
        to_rescore, data.profiles, data.postcodes, limits, EVENT_ORDER
    )
    return event_verdicts.filter(F.col("reason") != F.col("arrival_reason")).selectExpr(
        "seq",
        "card_id",
        "arrival_status",
        "arrival_reason",
        "status AS event_status",
        "reason AS event_reason",
    )


def rule_precision_recall(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute each rule's precision and recall against chargebacks, including undetected fraud."""
    data = Dataset(spark, data_dir)
    return compute_rule_accuracy(
        compute_backlog_verdicts(data, limits), data.chargebacks
    )


def moving_control_limits(
    spark: SparkSession, data_dir: str, chart: ControlChart = ControlChart()
) -> DataFrame:
    """Compute each card's moving average, standard deviation and control limit over its genuine payments."""
    return compute_moving_limits(Dataset(spark, data_dir).ledger, chart)


def control_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine control charts, comparing the genuine and fraudulent ledger entries each would have declined."""
    return tuning.backtest_charts(Dataset(spark, data_dir).ledger)


def clipped_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust control limits by iteratively dropping amounts above the limit until convergence."""
    return compute_clipped_limits(Dataset(spark, data_dir).ledger)


def amount_drift_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift per state between backlog amounts and the ledger history that the limits are based on."""
    data = Dataset(spark, data_dir)
    return tuning.compute_amount_drift(data.ledger, data.backlog, data.postcodes)
