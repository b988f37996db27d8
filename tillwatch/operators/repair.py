"""Repair of invalid card profiles that leave payments unscored.

Only a genuine payment updates a profile, and a card with an unparseable cell or an unknown last postcode
never gets a GENUINE verdict. Such a card stays unscreened until its profile is repaired externally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import ControlChart
from tillwatch.functions.text import parse_integer
from tillwatch.operators.cards import (
    PROFILE_CELLS,
    PUT_ORDER,
    profile_writes,
    parse_profiles,
)
from tillwatch.operators.control_limits import compute_control_limits
from tillwatch.operators.enrich import geocode
from tillwatch.operators.keyed import latest_per_key
from tillwatch.operators.ledger import get_latest_genuine_entries
from tillwatch.operators.rules import rule_bad_profile, rule_new_card


def build_repair_writes(
    cards: DataFrame,
    ledger: DataFrame,
    puts: DataFrame,
    postcodes: DataFrame,
    chart: ControlChart = ControlChart(),
) -> DataFrame:
    """Build the writes (``card_id``, ``cell``, ``cell_value``) that backfill missing or invalid profile cells.

    The score comes from the card's latest parseable put, and the control limit from its genuine history. Postcode
    and date are replaced together, from its latest genuine entry with a known postcode. Valid cells, new
    cards and cells with no available replacement are left unchanged.
    """
    profiles = geocode(parse_profiles(cards), postcodes, "last_")
    invalid_profiles = profiles.filter(
        ~rule_new_card() & (rule_bad_profile() | F.isnull("last_lat"))
    )

    score_puts = profile_writes(puts).filter(F.col("cell") == "score")
    valid_puts = score_puts.withColumn(
        "new_score", parse_integer(F.col("cell_value"))
    ).filter(F.isnotnull("new_score"))
    scores = latest_per_key(valid_puts, ["card_id"], PUT_ORDER).select(
        "card_id", "new_score"
    )
    limits = compute_control_limits(ledger, chart).select(
        "card_id", F.col("ucl").alias("new_ucl")
    )
    latest_entries = get_latest_genuine_entries(
        ledger.join(postcodes, "postcode", "left_semi")
    )

    def build_replacement(needs_repair: Column, source_col: str, cell: str) -> Column:
        return F.when(needs_repair, F.col(source_col).cast("string")).alias(cell)

    is_last_use_invalid = F.isnull("last_lat") | F.isnull("last_ts")
    return (
        invalid_profiles.join(scores, "card_id", "left")
        .join(limits, "card_id", "left")
        .join(latest_entries, "card_id", "left")
        .select(
            "card_id",
            build_replacement(F.isnull("score"), "new_score", "score"),
            build_replacement(F.isnull("ucl"), "new_ucl", "ucl"),
            build_replacement(is_last_use_invalid, "postcode", "postcode"),
            build_replacement(is_last_use_invalid, "transaction_dt", "transaction_dt"),
        )
        .unpivot("card_id", list(PROFILE_CELLS), "cell", "cell_value")
        .filter(F.isnotnull("cell_value"))
    )
