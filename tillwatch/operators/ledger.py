"""Operators for the ledger, a last-write-wins table with one entry per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_date
from tillwatch.operators.keyed import latest_per_key
from tillwatch.operators.payments import filter_valid_dates, with_event_time
from tillwatch.operators.rules import filter_genuine_or_fraud, filter_genuine
from tillwatch.schemas import LEDGER_SCHEMA, SEQ_ORDER

# Separates the member ID, date string and amount in a ledger key.
KEY_SEPARATOR = "\u0002"

LEDGER_ORDER = ("event_ts", "ledger_key")


def with_ledger_key(payments: DataFrame) -> DataFrame:
    """Add ``ledger_key``. It excludes the card ID, so two cards of the same member can share a key."""
    separator = F.lit(KEY_SEPARATOR)
    member_id = F.col("member_id").cast("string")
    amount = F.col("amount").cast("string")
    return payments.withColumn(
        "ledger_key",
        F.concat(member_id, separator, "transaction_dt", separator, amount),
    )


def verdicts_to_ledger_entries(
    verdicts: DataFrame, order: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Convert each GENUINE or FRAUD verdict to a ledger entry, keeping the ``order`` columns."""
    return with_ledger_key(filter_genuine_or_fraud(verdicts)).select(
        *order, *LEDGER_SCHEMA.names
    )


def get_genuine_history(ledger: DataFrame) -> DataFrame:
    """Return the GENUINE entries that have a card ID and a valid date, with ``event_ts`` added."""
    return filter_valid_dates(filter_genuine(ledger).filter(F.isnotnull("card_id")))


def get_latest_genuine_entries(ledger: DataFrame) -> DataFrame:
    """Return each card's latest genuine entry by event time, ignoring entries without a postcode."""
    history = get_genuine_history(ledger.filter(F.isnotnull("postcode")))
    entries = history.select("card_id", "postcode", "transaction_dt", *LEDGER_ORDER)
    return latest_per_key(entries, ["card_id"], LEDGER_ORDER).drop("ledger_key")


def with_month(ledger: DataFrame) -> DataFrame:
    """Add ``event_ts`` and ``txn_month`` (yyyy-MM, or "unknown" for an invalid date)."""
    month = utc_date("event_ts").cast("string").substr(1, 7)
    return with_event_time(ledger).withColumn(
        "txn_month", F.coalesce(month, F.lit("unknown"))
    )
