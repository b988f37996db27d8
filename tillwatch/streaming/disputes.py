"""Match a stream of cardholder reports to a stream of payments, regardless of which arrives first.

A stream-stream join would keep every payment in state to match the few that are reported. Instead, payments are
written to a table, each micro-batch looks up only the reported ones, and only unmatched reports are buffered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import DAY_S, seconds_between
from tillwatch.operators.sizing import select_lookup_keys
from tillwatch.operators.skew import salted_lookup_join
from tillwatch.schemas import INT, LONG, TIME, build_schema
from tillwatch.storage.scratch import (
    cached,
    materialize,
    materialize_and_count,
    scratch_scope,
)
from tillwatch.storage.tables import KeyedTable
from tillwatch.streaming.sinks import EVERY_SECOND, create_stream_writer

PAYMENTS_SCHEMA = build_schema(txn_seq=LONG, arrived_at=TIME, card_id=LONG, amount=INT)
REPORTS_SCHEMA = build_schema(report_id=LONG, txn_seq=LONG, reported_at=TIME)
MATCHES_SCHEMA = build_schema(
    report_id=LONG, txn_seq=LONG, card_id=LONG, amount=INT, delay_s=LONG
)


class DisputeStore:
    """The dispute-matching tables under one root directory.

    Attributes:
        matches: one row per report filed within ``dispute_days`` of the payment it references.
        pending: the reports whose payment hasn't arrived yet.
        payments: all payments seen so far, with only the columns needed for matching.
    """

    def __init__(self, spark: SparkSession, path: str, dispute_days: int = 30):
        self.matches = KeyedTable(
            spark, f"{path}/matches", MATCHES_SCHEMA, ["report_id"]
        )
        self.pending = KeyedTable(
            spark, f"{path}/pending", REPORTS_SCHEMA, ["report_id"]
        )
        self.payments = KeyedTable(
            spark, f"{path}/payments", PAYMENTS_SCHEMA, ["txn_seq"]
        )
        self.dispute_days = dispute_days

    def start(
        self,
        backlog: DataFrame,
        reports: DataFrame,
        interval: str | None = EVERY_SECOND,
    ) -> StreamingQuery:
        payments = backlog.withColumnRenamed("seq", "txn_seq").select(
            *PAYMENTS_SCHEMA.names
        )
        combined_df = payments.unionByName(
            reports.select(*REPORTS_SCHEMA.names), allowMissingColumns=True
        )
        writer = create_stream_writer(
            combined_df.filter(F.isnotnull("txn_seq")),
            self.matches.checkpoint(),
            interval,
        )
        return writer.foreachBatch(
            lambda batch_df, batch_id: self._add(batch_df, f"batch.{batch_id}")
        ).start()

    def _add(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch. ``pending`` is written last, so a retry sees the same state as the first attempt."""
        with scratch_scope(), cached(batch_df) as cached_df:
            self.payments.upsert(cached_df.filter(F.isnull("report_id")), label)
            new_reports = cached_df.filter(F.isnotnull("report_id")).select(
                *REPORTS_SCHEMA.names
            )
            reports, report_count = materialize_and_count(
                self.pending.read().union(new_reports).distinct()
            )
            reported_payments = self.payments.lookup(
                select_lookup_keys(reports, "txn_seq", report_count)
            )
            joined_df = materialize(
                salted_lookup_join(
                    reports, reported_payments, "txn_seq", row_id="report_id"
                )
            )

            delay_us = F.unix_micros("reported_at") - F.unix_micros("arrived_at")
            in_window_df = joined_df.filter(
                delay_us.between(0, self.dispute_days * DAY_S * 1_000_000)
            )
            self.matches.upsert(
                in_window_df.withColumn(
                    "delay_s", seconds_between("arrived_at", "reported_at")
                ),
                label,
            )
            self.pending.replace(joined_df.filter(F.isnull("arrived_at")), label)
        self.payments.tidy()
        self.matches.tidy()
