"""Optional rule that rejects every payment from a card with a history of fraud."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.ordered import max_before, sum_before, with_running_aggregates
from tillwatch.operators.payments import with_event_time
from tillwatch.operators.rules import is_fraud
from tillwatch.operators.skew import salted_lookup_join
from tillwatch.schemas import FRAUD, SEQ_ORDER

REASON = "fraud_history"


def get_defrauded_cards(entries: DataFrame) -> DataFrame:
    """Return the distinct card IDs that have a FRAUD ledger entry or verdict."""
    return (
        entries.filter(is_fraud() & F.isnotnull("card_id")).select("card_id").distinct()
    )


def apply_fraud_history_rule(
    verdicts: DataFrame, defrauded_cards: DataFrame, order: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Mark as FRAUD all verdicts for ``defrauded_cards``, and those after a card's first FRAUD in ``verdicts``.

    A card is evaluated normally up to its first FRAUD, and no later payment can be genuine. This rule can
    therefore run after the others even though it takes precedence. ``verdicts`` is read twice.
    """
    fraud_records = defrauded_cards.withColumn("known_before", F.lit(True)).unionByName(
        verdicts.filter(is_fraud()).select("card_id", F.struct(*order).alias("since")),
        allowMissingColumns=True,
    )
    history = fraud_records.groupBy("card_id").agg(
        F.max("known_before").alias("known_before"), F.min("since").alias("since")
    )
    has_prior_fraud = F.col("known_before") | (F.struct(*order) > F.col("since"))
    column_updates = {
        "status": F.when(has_prior_fraud, FRAUD).otherwise(F.col("status")),
        "reason": F.when(has_prior_fraud, REASON).otherwise(F.col("reason")),
    }
    return (
        salted_lookup_join(verdicts, history, "card_id")
        .withColumns(column_updates)
        .select(*verdicts.columns)
    )


def compute_prior_fraud(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each payment, flag whether its card has any fraud in the ledger and count the strictly earlier frauds.

    Frauds and payments are unioned into one timeline per card, with payments sorted first within a second.
    Each defrauded card's timeline starts with a null-timestamp sentinel row, so that ``has_history`` also
    reflects later and undated frauds.
    """
    frauds = with_event_time(ledger.filter(is_fraud() & F.isnotnull("card_id")))
    fraud_timestamps = frauds.select(
        "card_id", F.explode(F.array("event_ts", F.lit(None))).alias("event_ts")
    )
    fraud_counts = fraud_timestamps.groupBy("card_id", "event_ts").agg(
        F.count("event_ts").alias("frauds")
    )
    timeline = with_running_aggregates(
        payments.select(
            "seq", "card_id", "event_ts", F.lit(False).alias("is_mark")
        ).unionByName(
            fraud_counts.withColumns(
                {"is_mark": F.lit(True), "seq": F.unix_seconds("event_ts")}
            ),
            allowMissingColumns=True,
        ),
        "card_id",
        ["event_ts", "is_mark", "seq"],
        has_history=max_before(F.col("is_mark")),
        prior_frauds=sum_before(F.col("frauds")),
        last_fraud_ts=max_before(F.when(F.col("is_mark"), F.col("event_ts"))),
    )
    return timeline.filter(~F.col("is_mark")).select(
        "seq",
        "card_id",
        F.col("has_history").eqNullSafe(True).alias("has_history"),
        "prior_frauds",
        "last_fraud_ts",
    )
