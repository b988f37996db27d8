"""Incremental rollup tables. Each batch merges its rows with the stored rows that have the same keys.

Updates are written under the batch's label, so a retried batch is never counted twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tillwatch.config import ControlChart
from tillwatch.functions.aggregates import sum_if
from tillwatch.functions.times import HOUR_S, floor_time
from tillwatch.operators.control_limits import (
    recent_entries,
    collect_window_entries,
    window_limit,
)
from tillwatch.operators.enrich import with_region
from tillwatch.operators.ledger import get_genuine_history
from tillwatch.operators.rules import is_fraud
from tillwatch.operators.sizing import select_lookup_keys
from tillwatch.schemas import INT, LONG, REJECTED, TEXT, TIME, UNSCORED, build_schema
from tillwatch.storage.scratch import cached
from tillwatch.storage.tables import KeyedTable, Table
from tillwatch.streaming.sinks import EVERY_SECOND, create_stream_writer

HOURLY_MEASURES = ("n_txns", "n_fraud", "n_unscored", "fraud_amount")
HOURLY_TOTALS_SCHEMA = build_schema(
    hour_start=TIME, state_name=TEXT, **dict.fromkeys(HOURLY_MEASURES, LONG)
)

WINDOW_ENTRY_SCHEMA = build_schema(event_ts=TIME, ledger_key=TEXT, amount=INT)
LIVE_LIMITS_SCHEMA = build_schema(
    card_id=LONG,
    n_used=INT,
    last_ts=TIME,
    ucl=INT,
    entries=ArrayType(WINDOW_ENTRY_SCHEMA),
)


class HourlyTotals:
    """Verdict totals by event-time hour and state. Pass :meth:`add` as one of live screening's ``followers``."""

    def __init__(self, spark: SparkSession, path: str, postcodes: DataFrame):
        self.table = KeyedTable(
            spark, path, HOURLY_TOTALS_SCHEMA, ["hour_start", "state_name"]
        )
        self.postcodes = postcodes

    def add(self, verdicts: DataFrame, label: str) -> None:
        enriched = with_region(
            verdicts.filter(F.col("status") != REJECTED), self.postcodes, "state_name"
        )
        batch_totals = enriched.groupBy(
            floor_time("event_ts", HOUR_S).alias("hour_start"), "state_name"
        ).agg(
            F.count("*").alias("n_txns"),
            F.count_if(is_fraud()).alias("n_fraud"),
            F.count_if(F.col("status") == UNSCORED).alias("n_unscored"),
            sum_if(is_fraud(), "amount").alias("fraud_amount"),
        )
        combined = batch_totals.unionByName(
            self.table.lookup(batch_totals.select(*self.table.key))
        )
        totals = combined.groupBy(*self.table.key).agg(
            *(F.sum(name).alias(name) for name in HOURLY_MEASURES)
        )
        self.table.upsert(totals, label)
        self.table.tidy()

    def catch_up(self, verdicts: Table) -> None:
        """Backfill the batches in a consumer's journal that are missing from these totals."""
        for label in verdicts.labels():
            if not self.table.has(label):
                self.add(verdicts.read_batch(label), label)


class LiveLimits:
    """Maintains each card's control limit from ledger entries that may arrive out of order.

    The table stores the few entries in each card's window, so that a late entry can be inserted in order.
    """

    def __init__(
        self, spark: SparkSession, path: str, chart: ControlChart = ControlChart()
    ):
        self.table = KeyedTable(spark, path, LIVE_LIMITS_SCHEMA, ["card_id"])
        self.chart = chart

    def start(
        self, ledger: DataFrame, interval: str | None = EVERY_SECOND
    ) -> StreamingQuery:
        writer = create_stream_writer(ledger, self.table.checkpoint(), interval)
        return writer.foreachBatch(
            lambda entries, batch_id: self.add(entries, f"batch.{batch_id}")
        ).start()

    def add(self, entries: DataFrame, label: str) -> None:
        with cached(
            recent_entries(get_genuine_history(entries), self.chart)
        ) as new_entries:
            stored_limits = self.table.lookup(
                select_lookup_keys(new_entries, "card_id", new_entries.count())
            )
            windows = recent_entries(
                new_entries.unionByName(
                    stored_limits.select("card_id", F.inline("entries"))
                ),
                self.chart,
            )
            limits = windows.groupBy("card_id").agg(
                F.count("*").cast("int").alias("n_used"),
                F.max("event_ts").alias("last_ts"),
                window_limit(self.chart).alias("ucl"),
                collect_window_entries().alias("entries"),
            )
            self.table.upsert(limits, label)
        self.table.tidy()

    def read(self) -> DataFrame:
        return self.table.read().drop("entries")
