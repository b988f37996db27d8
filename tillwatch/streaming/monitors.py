"""Stateful streaming transformations. ``payments`` are decoded messages.

Terminals send payments months late or with clocks set decades ahead, so an event-time watermark would drop
valid rows. These aggregations have no watermark: they run in update mode, and each batch emits the changed rows.
All use map-side partial aggregation, so a hot card reaches the state store as only a few rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.analytics.estimates import QUANTILE_ACCURACY
from tillwatch.functions.times import floor_time, seconds_between, utc_date
from tillwatch.schemas import PAYMENT_FIELDS

SESSION_GAP_S = 1800
ALERT_PAYMENTS = 4
ALERT_WINDOW_S = 600
ALERT_SLIDE_S = 300


def counts_per_second(messages: DataFrame) -> DataFrame:
    """Count raw messages, including malformed ones, per second of arrival. Seconds with no messages are omitted."""
    return messages.groupBy(floor_time("arrived_at", 1).alias("interval_start")).agg(
        F.count("*").alias("n_messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Emit each payment once, in the first batch that contains it, with its smallest ``seq`` in that batch.

    ``dropDuplicates`` would keep an arbitrary duplicate, and shuffle all the duplicates to one task. In a stream,
    ``current_timestamp`` is the batch timestamp, which is stable across retries.
    """
    first_seen = (
        payments.withColumn("batch_time", F.current_timestamp())
        .groupBy(*PAYMENT_FIELDS)
        .agg(F.min("seq").alias("seq"), F.min("batch_time").alias("first_batch_time"))
    )
    return first_seen.filter(F.col("first_batch_time") == F.current_timestamp()).select(
        "seq", *PAYMENT_FIELDS
    )


def detect_velocity_alerts(
    payments: DataFrame,
    min_payments: int = ALERT_PAYMENTS,
    window_s: int = ALERT_WINDOW_S,
    slide_s: int = ALERT_SLIDE_S,
) -> DataFrame:
    """Return the sliding event-time windows in which a card made at least ``min_payments`` payments.

    The state per window is two totals and the set of distinct postcodes, regardless of the number of payments.
    """
    return (
        payments.groupBy(
            "card_id", F.window("event_ts", f"{window_s} seconds", f"{slide_s} seconds")
        )
        .agg(
            F.count("*").alias("n_txns"),
            F.sum("amount").alias("total_amount"),
            F.size(F.collect_set("postcode")).cast("long").alias("n_postcodes"),
        )
        .filter(F.col("n_txns") >= min_payments)
        .select(
            "card_id",
            F.col("window.start").alias("window_start"),
            "n_txns",
            "total_amount",
            "n_postcodes",
        )
    )


def aggregate_session_fragments(
    payments: DataFrame, gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Aggregate each card's payments into tumbling slots of ``gap_s`` seconds, too short to span two sessions.

    Spark's session windows need either a watermark or a rewrite of all sessions in every batch.
    Fragments only ever grow, so they can be upserted; :func:`merge_session_fragments` merges them into sessions.
    """
    return payments.groupBy("card_id", floor_time("event_ts", gap_s).alias("slot")).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count("*").alias("n_txns"),
        F.sum("amount").alias("total_amount"),
    )


def merge_session_fragments(
    fragments: DataFrame, gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Merge stored fragments into sessions. Even a hot card has only one fragment per slot."""
    card_window = Window.partitionBy("card_id").orderBy("slot")
    inactivity_s = seconds_between(F.lag("last_ts").over(card_window), "first_ts")
    return (
        fragments.withColumn("starts_session", inactivity_s > gap_s)
        .withColumn("session", F.count_if("starts_session").over(card_window))
        .groupBy("card_id", "session")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("n_txns").alias("n_txns"),
            F.sum("total_amount").alias("total_amount"),
        )
        .drop("session")
    )


def compute_daily_arrival_delays(payments: DataFrame) -> DataFrame:
    """Compute the maximum and the approximate p50 and p99 of the event-to-arrival delay, per arrival date."""
    delay = seconds_between("event_ts", "arrived_at")
    quantiles = F.percentile_approx(delay, [0.5, 0.99], QUANTILE_ACCURACY)
    return payments.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        F.count("*").alias("n_messages"),
        F.max(delay).alias("max_delay_s"),
        quantiles[0].alias("p50_delay_s"),
        quantiles[1].alias("p99_delay_s"),
    )


def with_arrival_date(messages: DataFrame) -> DataFrame:
    """Project raw messages to the archive schema, adding the UTC arrival date and leaving the payload unchanged."""
    return messages.select(
        "seq", "arrived_at", utc_date("arrived_at").alias("arrival_date"), "payload"
    )
