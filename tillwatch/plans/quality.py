"""Jobs that look for faults in the card table, the postcode file and the terminals' data."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import quality
from tillwatch.config import Limits
from tillwatch.plans.backlog import compute_backlog_verdicts
from tillwatch.sources.dataset import Dataset


def unknown_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cards that have payments but no profile, so that they can be enrolled or blocked."""
    data = Dataset(spark, data_dir)
    return quality.find_cards_without_profile(data.backlog, data.cards)


def unknown_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the postcodes in use that the postcode file lacks, and on which the speed rule is blind."""
    data = Dataset(spark, data_dir)
    return quality.find_unmatched_postcodes(data.backlog, data.profiles, data.postcodes)


def reconcile_card_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards whose stored last location and date do not match the ledger."""
    data = Dataset(spark, data_dir)
    return quality.find_state_discrepancies(data.profiles, data.ledger)


def terminal_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals that report multiple postcodes, which makes the speed rule unreliable."""
    data = Dataset(spark, data_dir)
    return quality.find_location_conflicts(data.backlog, data.postcodes)


def terminal_clock_faults(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find terminals whose clocks run ahead or were reset, which lets any distance pass the speed rule."""
    return quality.detect_clock_skew(
        compute_backlog_verdicts(
            Dataset(spark, data_dir), limits, "pos_id", "arrived_at"
        )
    )


def card_member_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose member ID does not match the cardholder, which no screening rule checks."""
    data = Dataset(spark, data_dir)
    return quality.find_member_mismatches(data.backlog, data.ledger)
