"""Jobs that run the streaming monitors over stored input tables and return the persisted results.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import ControlChart
from tillwatch.operators.decode import decode_payments
from tillwatch.schemas import LONG, PAYMENT_FIELDS, build_schema
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.feeds import MIN_SLICES, TableReplayer
from tillwatch.sources.messages import FileFeed
from tillwatch.storage.scratch import resolve_output_path
from tillwatch.storage.tables import KeyedTable, Table
from tillwatch.streaming import monitors
from tillwatch.streaming.disputes import DisputeStore
from tillwatch.streaming.expiring import ExpiringMonitor
from tillwatch.streaming.rollups import LiveLimits
from tillwatch.streaming.sinks import (
    AVAILABLE_NOW,
    start_append_sink,
    start_parquet_sink,
    start_upsert_sink,
)


def archive_raw_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write raw messages to ``archive`` exactly once, partitioned by arrival date."""
    messages = monitors.with_arrival_date(
        Dataset(spark, data_dir).stream("pos_messages")
    )
    output_path = resolve_output_path(spark, out_dir)
    start_parquet_sink(
        messages,
        f"{output_path}/archive",
        f"{output_path}/checkpoint",
        AVAILABLE_NOW,
        "arrival_date",
    ).awaitTermination()
    return (
        spark.read.schema(messages.schema)
        .parquet(f"{output_path}/archive")
        .select(*messages.columns)
    )


def message_counts_per_second(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count raw messages per second, before decoding, to monitor feed volume."""
    counts = monitors.counts_per_second(Dataset(spark, data_dir).stream("pos_messages"))
    return _run_totals_stream(counts, ["interval_start"], out_dir, "message_counts")


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slices: int = MIN_SLICES,
) -> DataFrame:
    """Deduplicate the payment stream, keeping the first ``seq`` for each payment."""
    output_path = resolve_output_path(spark, out_dir)
    table = Table(
        spark, f"{output_path}/first_copies", build_schema(seq=LONG, **PAYMENT_FIELDS)
    )
    TableReplayer(
        Dataset(spark, data_dir).messages, F.col("seq"), f"{output_path}/feed", slices
    ).run(
        lambda feed: start_append_sink(
            monitors.deduplicate_payments(decode_payments(feed)), table, AVAILABLE_NOW
        )
    )
    return table.read()


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each ten-minute window in which a card has four or more payments."""
    alerts = monitors.detect_velocity_alerts(Dataset(spark, data_dir).payment_stream())
    return _run_totals_stream(
        alerts, ["card_id", "window_start"], out_dir, "velocity_alerts"
    )


def stream_card_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the payment stream by card, ending a session after more than 30 minutes of inactivity."""
    fragments = monitors.aggregate_session_fragments(
        Dataset(spark, data_dir).payment_stream()
    )
    return monitors.merge_session_fragments(
        _run_totals_stream(fragments, ["card_id", "slot"], out_dir, "session_fragments")
    )


def stream_alerts_with_expiry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slices: int = MIN_SLICES,
) -> DataFrame:
    """Compute alerts and sessions with state expiry, quarantining payments with over an hour of event-time skew."""
    monitor = ExpiringMonitor(
        spark, f"{resolve_output_path(spark, out_dir)}/expiring_alerts"
    )
    monitor.start(
        FileFeed(spark, Dataset(spark, data_dir).path("pos_messages")),
        AVAILABLE_NOW,
        slices,
    ).awaitTermination()
    return monitor.read()


def approx_arrival_delay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the delay between event time and arrival time for each arrival date."""
    delays = monitors.compute_daily_arrival_delays(
        Dataset(spark, data_dir).payment_stream()
    )
    return _run_totals_stream(delays, ["arrival_date"], out_dir, "arrival_delays")


def stream_match_chargebacks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the chargeback stream to the payment stream within the 30-day dispute period."""
    data = Dataset(spark, data_dir)
    disputes = DisputeStore(spark, f"{resolve_output_path(spark, out_dir)}/disputes")
    disputes.start(
        data.stream("card_txns"), data.stream("chargebacks"), AVAILABLE_NOW
    ).awaitTermination()
    return disputes.matches.read()


def stream_control_limits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chart: ControlChart = ControlChart(),
) -> DataFrame:
    """Incrementally update each card's control limit from ledger entries, which may arrive out of order."""
    limits = LiveLimits(
        spark, f"{resolve_output_path(spark, out_dir)}/live_limits", chart
    )
    limits.start(
        Dataset(spark, data_dir).stream("txn_ledger"), AVAILABLE_NOW
    ).awaitTermination()
    return limits.read()


def _run_totals_stream(
    aggregates: DataFrame, key: list[str], out_dir: str | None, name: str
) -> DataFrame:
    spark = aggregates.sparkSession
    table = KeyedTable(
        spark, f"{resolve_output_path(spark, out_dir)}/{name}", aggregates.schema, key
    )
    start_upsert_sink(aggregates, table, AVAILABLE_NOW).awaitTermination()
    return table.read()
