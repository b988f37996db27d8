"""Reversal of charged-back payments in the ledger and the card table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.config import ControlChart
from tillwatch.operators.bloom import bloom_prefilter, split_by_bloom_filter
from tillwatch.operators.cards import parse_profiles
from tillwatch.operators.control_limits import refresh_limits
from tillwatch.operators.ledger import get_latest_genuine_entries
from tillwatch.operators.payments import filter_charged_back, with_event_time
from tillwatch.operators.rules import filter_genuine
from tillwatch.operators.skew import salted_lookup_join
from tillwatch.schemas import CARDS_SCHEMA, FRAUD, LEDGER_SCHEMA, PAYMENT_FIELDS
from tillwatch.storage.scratch import materialize


def build_reversal_entries(
    ledger: DataFrame, payments: DataFrame, chargebacks: DataFrame
) -> DataFrame:
    """Return the GENUINE entries that match a charged-back payment on all six fields, with status set to FRAUD."""
    join_keys = list(PAYMENT_FIELDS)
    disputed = materialize(
        filter_charged_back(payments, chargebacks).select(*join_keys).distinct()
    )
    entries = bloom_prefilter(filter_genuine(ledger), disputed, join_keys).join(
        disputed, join_keys, "left_semi"
    )
    return entries.withColumn("status", F.lit(FRAUD)).select(*LEDGER_SCHEMA.names)


def build_corrected_cards(
    cards: DataFrame,
    ledger: DataFrame,
    reversals: DataFrame,
    initial_cards: DataFrame,
    chart: ControlChart,
) -> DataFrame:
    """Build the corrected row for each card in ``reversals``, given the pre-reversal ``ledger``.

    The control limit is recomputed from the remaining genuine entries. If the card's last postcode and time match a
    reversed entry, they are ``rolled_back`` to its latest remaining entry, falling back to ``initial_cards``. The
    result also includes ``n_reversed``, ``reversed_amount`` and ``is_stored`` (whether the card is in ``cards``).
    """
    joined = salted_lookup_join(
        with_event_time(reversals),
        parse_profiles(cards),
        "card_id",
        row_id="ledger_key",
    )
    matches_last_use = (F.col("postcode") == F.col("last_postcode")) & (
        F.col("event_ts") == F.col("last_ts")
    )
    affected = materialize(
        joined.groupBy("card_id").agg(
            F.count("*").alias("n_reversed"),
            F.sum("amount").alias("reversed_amount"),
            F.bool_or(matches_last_use.eqNullSafe(True)).alias("rolled_back"),
        )
    )
    # Bloom filter false positives (entries of unaffected cards) are dropped by the joins below.
    history = materialize(
        bloom_prefilter(filter_genuine(ledger), affected, ["card_id"]).drop(
            "member_id", "pos_id"
        )
    )
    candidates, unmatched = split_by_bloom_filter(history, reversals, ["ledger_key"])
    remaining = unmatched.unionByName(
        candidates.join(reversals, "ledger_key", "left_anti")
    )

    card_use = F.struct(
        F.col("postcode").cast("string").alias("postcode"), "transaction_dt"
    )
    refreshed_cards = (
        refresh_limits(
            affected.join(
                cards.withColumn("is_stored", F.lit(True)), "card_id", "left"
            ),
            remaining,
            chart,
        )
        .join(
            get_latest_genuine_entries(remaining).select(
                "card_id", card_use.alias("remaining_use")
            ),
            "card_id",
            "left",
        )
        .join(
            initial_cards.select("card_id", card_use.alias("first_use")),
            "card_id",
            "left",
        )
    )
    last_use = F.when(
        F.col("rolled_back"), F.coalesce("remaining_use", "first_use")
    ).otherwise(card_use)
    last_use_cols = {name: last_use[name] for name in ("postcode", "transaction_dt")}
    return refreshed_cards.withColumns(last_use_cols).select(
        *CARDS_SCHEMA.names, *affected.columns[1:], "is_stored"
    )
