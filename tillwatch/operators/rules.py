"""Fraud screening rules and their order of precedence.

The rules read a payment's ``amount``, the card profile as of that payment (``has_profile``, ``score``, ``ucl``,
``last_postcode`` and ``last_ts``), and the ``distance_km`` and ``elapsed_s`` since the card's last use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import Limits
from tillwatch.schemas import FRAUD, GENUINE, UNSCORED

GENUINE_REASONS = ("new_card", "passed")
UNSCORED_REASONS = ("bad_profile", "unknown_postcode")


def rule_unknown_card() -> Column:
    """Check whether the card has no profile."""
    return ~F.col("has_profile").eqNullSafe(True)


def rule_new_card() -> Column:
    """Check whether the card is enrolled but unused: its score, control limit and last postcode are all 0."""
    return (
        F.col("score").eqNullSafe(0)
        & F.col("ucl").eqNullSafe(0)
        & F.col("last_postcode").eqNullSafe(0)
    )


def rule_bad_profile() -> Column:
    """Check whether any profile cell is missing or unparseable."""
    return (
        F.isnull("score")
        | F.isnull("ucl")
        | F.isnull("last_postcode")
        | F.isnull("last_ts")
    )


def rule_low_score(min_score: int) -> Column:
    """Check whether the cardholder's score is below ``min_score``."""
    return F.col("score") < min_score


def rule_over_ucl() -> Column:
    """Check whether the amount exceeds the card's upper control limit."""
    return F.col("amount") > F.col("ucl")


def rule_too_fast(max_speed: float) -> Column:
    """Check for impossible travel: the implied speed since the last genuine use exceeds ``max_speed``.

    Multiplying avoids division by zero when no time has elapsed. In that case any positive distance
    triggers the rule, and zero distance does not.
    """
    return F.col("distance_km") > F.col("elapsed_s") * max_speed


def first_matching_reason(limits: Limits) -> Column:
    """Return the name of the first matching rule, or ``passed`` if none match."""
    return (
        F.when(rule_unknown_card(), "unknown_card")
        .when(rule_new_card(), "new_card")
        .when(rule_bad_profile(), "bad_profile")
        .when(rule_low_score(limits.min_score), "low_score")
        .when(rule_over_ucl(), "over_ucl")
        .when(F.isnull("distance_km"), "unknown_postcode")
        .when(rule_too_fast(limits.max_speed), "too_fast")
        .otherwise("passed")
    )


def reason_to_status(reason: Column) -> Column:
    """Map a reason to its status. UNSCORED means that data required by the rules was missing."""
    return (
        F.when(reason.isin(*GENUINE_REASONS), GENUINE)
        .when(reason.isin(*UNSCORED_REASONS), UNSCORED)
        .otherwise(FRAUD)
    )


def classify(payments: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add ``status`` and ``reason`` to payments enriched with their point-in-time card profile."""
    classified = payments.withColumn("reason", first_matching_reason(limits))
    return classified.select(
        *payments.columns, reason_to_status(F.col("reason")).alias("status"), "reason"
    )


def with_rule_flags(payments: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add individual rule results as boolean columns named after the rules; null where a rule's inputs are missing."""
    return payments.withColumns(
        {
            "unknown_card": rule_unknown_card(),
            "new_card": rule_new_card(),
            "low_score": rule_low_score(limits.min_score),
            "over_ucl": rule_over_ucl(),
            "too_fast": rule_too_fast(limits.max_speed),
        }
    )


def is_genuine() -> Column:
    return F.col("status") == GENUINE


def is_fraud() -> Column:
    return F.col("status") == FRAUD


def filter_genuine(verdicts: DataFrame) -> DataFrame:
    """Return the GENUINE verdicts or ledger entries. Only these can update a card's state and control limit."""
    return verdicts.filter(is_genuine())


def filter_genuine_or_fraud(verdicts: DataFrame) -> DataFrame:
    """Return the verdicts or ledger entries whose status is exactly GENUINE or FRAUD."""
    return verdicts.filter(F.col("status").isin(GENUINE, FRAUD))
