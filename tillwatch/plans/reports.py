"""Reports on backlog verdicts, card behaviour and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import behaviour, exposure, verdicts
from tillwatch.config import Limits
from tillwatch.plans.backlog import (
    compute_backlog_verdicts,
    compute_verdicts_with_stats,
)
from tillwatch.sources.dataset import Dataset
from tillwatch.storage.scratch import materialize


def daily_verdict_summary(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Aggregate payment counts, card counts and amounts by event date and verdict reason."""
    return verdicts.build_daily_summary(
        compute_backlog_verdicts(Dataset(spark, data_dir), limits)
    )


def late_arrival_verdicts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """List payments that arrived after a newer payment on the same card, and their effect on card state."""
    return verdicts.find_late_arrivals(
        compute_verdicts_with_stats(Dataset(spark, data_dir), limits)
    )


def card_state_history(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """List every version of each card's last genuine location and time, with its validity interval."""
    return verdicts.build_state_history(
        compute_verdicts_with_stats(Dataset(spark, data_dir), limits)
    )


def fraud_streaks(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find three or more consecutive declines on a card, which suggest an attack or a stale profile."""
    return verdicts.find_fraud_streaks(
        compute_verdicts_with_stats(Dataset(spark, data_dir), limits)
    )


def review_sample(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Draw a deterministic stratified sample of 100 verdicts per reason for manual review."""
    scored = compute_backlog_verdicts(Dataset(spark, data_dir), limits)
    return verdicts.sample_per_reason(
        materialize(scored.select("seq", "card_id", "amount", "status", "reason"))
    )


def new_card_lockouts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Report unchecked spending on new cards and subsequent declines caused by a missing score."""
    return verdicts.summarize_lockouts(
        compute_backlog_verdicts(Dataset(spark, data_dir), limits)
    )


def too_fast_corridors(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Aggregate speed rule violations by the pair of states travelled between."""
    data = Dataset(spark, data_dir)
    return verdicts.summarize_speed_violations(
        compute_backlog_verdicts(data, limits), data.postcodes
    )


def ledger_key_collisions(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find collisions on the ledger key, which omits the card ID, where one verdict overwrites another."""
    data = Dataset(spark, data_dir)
    return verdicts.find_key_collisions(
        compute_backlog_verdicts(data, limits, "member_id", "transaction_dt"),
        data.ledger,
    )


def travel_legs(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute distance, elapsed time and speed between each card's consecutive payments, regardless of verdict."""
    data = Dataset(spark, data_dir)
    return behaviour.compute_travel_legs(data.payments, data.postcodes, limits)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card activity over trailing one-hour and one-day windows for each payment."""
    return behaviour.compute_velocity(Dataset(spark, data_dir).payments)


def fraud_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the ledger's fraud rate at city, state and overall level."""
    data = Dataset(spark, data_dir)
    return exposure.rollup_fraud_by_region(data.ledger, data.postcodes)


def riskiest_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terminals in each state, ranked by fraud rate in the ledger."""
    data = Dataset(spark, data_dir)
    return exposure.rank_terminals_by_fraud_rate(data.ledger, data.postcodes)


def member_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each member's genuine and fraudulent spending across all their cards."""
    return exposure.compute_member_totals(Dataset(spark, data_dir).ledger)
