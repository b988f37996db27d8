"""Jobs that put the recorded feed through live screening, where it lies, in order and in several batches.

``out_dir`` becomes a store. A job that is called again with the same one resumes where it stopped.
``slices`` is the least number of batches in which the feed is judged; it affects no result.
"""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics.verdicts import (
    build_audit_trail,
    find_changed_verdicts,
    compare_deduplicated_verdicts,
)
from tillwatch.config import ControlChart, Limits
from tillwatch.operators.control_limits import refresh_limits
from tillwatch.operators.skew import salted_lookup_join
from tillwatch.plans.backlog import process_backlog
from tillwatch.schemas import REJECTED
from tillwatch.sources.broker import record_offset
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.feeds import MIN_SLICES, TableReplayer
from tillwatch.sources.messages import Feed, TopicLogFeed
from tillwatch.storage.files import run_concurrently
from tillwatch.storage.store import Store, writing_to
from tillwatch.streaming.extensions import DeduplicationExtension, payment_key
from tillwatch.streaming.rollups import HourlyTotals
from tillwatch.streaming.screening import start_screening
from tillwatch.streaming.sinks import AVAILABLE_NOW

log = logging.getLogger(__name__)

CONSUMER = "screening"


class DrillFailure(RuntimeError):
    """The failure that a recovery drill causes on purpose."""


class RecordedScreening:
    """A store into which the recorded feed is screened. Every run knows only what is in storage."""

    def __init__(
        self,
        data: Dataset,
        out_dir: str | None,
        limits: Limits,
        slices: int,
        with_ledger: bool = True,
    ):
        self.data = data
        self.options = {"limits": limits, "slices": slices, "interval": AVAILABLE_NOW}
        with writing_to(data.spark, out_dir) as store:
            self.path = store.initialise(
                data.cards, data.ledger if with_ledger else None
            ).path

    def store(self) -> Store:
        return Store(self.data.spark, self.path)

    def verdicts(self, consumer: str = CONSUMER) -> DataFrame:
        return self.store().journal(consumer).verdicts.read()

    def run(
        self, consumer: str = CONSUMER, source: str | Feed | None = None, **options
    ) -> "RecordedScreening":
        """Screen all that ``consumer`` hasn't seen of ``source``, by default the table of messages."""
        places = (
            source or self.data.path("pos_messages"),
            self.data.path("postcode_lines"),
            self.path,
        )
        start_screening(
            self.data.spark, *places, consumer, **self.options, **options
        ).awaitTermination()
        return self


def screen_message_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    slices: int = MIN_SLICES,
) -> DataFrame:
    """Judge every message as it arrives, keeping ledger and card table current; return one verdict each."""
    screening = RecordedScreening(
        Dataset(spark, data_dir), out_dir, limits, slices
    ).run()
    return screening.verdicts().select(
        "seq", "card_id", "amount", "event_ts", "status", "reason"
    )


def stream_upsert_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    slices: int = MIN_SLICES,
) -> DataFrame:
    """Screen the feed and return the stored ledger, into which each batch has upserted its verdicts."""
    return (
        RecordedScreening(Dataset(spark, data_dir), out_dir, limits, slices)
        .run()
        .store()
        .ledger.read()
    )


def stream_upsert_card_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    slices: int = MIN_SLICES,
) -> DataFrame:
    """Screen the feed and return the stored card table, with each card's last genuine place and date."""
    screening = RecordedScreening(
        Dataset(spark, data_dir), out_dir, limits, slices, with_ledger=False
    )
    return screening.run().store().cards.read()


def screen_with_fraud_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    slices: int = MIN_SLICES,
) -> DataFrame:
    """Screen the feed, refusing every payment of a card that has had a FRAUD verdict before."""
    consumer = "fraud-history"
    screening = RecordedScreening(
        Dataset(spark, data_dir), out_dir, limits, slices
    ).run(consumer, fraud_history=True)
    return _exclude_rejected(screening.verdicts(consumer)).select(
        "seq", "card_id", "status", "reason"
    )


def screen_with_live_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    slices: int = MIN_SLICES,
) -> DataFrame:
    """Screen the feed while other systems change profiles; return the score and limit that each payment met."""
    data = Dataset(spark, data_dir)
    consumer = "live-profiles"
    screening = RecordedScreening(data, out_dir, limits, slices, with_ledger=False)
    screening.run(consumer, profile_writes=data.path("lookup_puts"))
    return _exclude_rejected(screening.verdicts(consumer)).select(
        "seq", "card_id", "score", "ucl", "status", "reason"
    )


def screen_with_nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    chart: ControlChart = ControlChart(),
) -> DataFrame:
    """Screen the feed while other systems change profiles and the limits are recomputed from the ledger every night."""
    data = Dataset(spark, data_dir)
    consumer = "nightly-refresh"
    screening = RecordedScreening(data, out_dir, limits, slices=1)
    screening.run(
        consumer, profile_writes=data.path("lookup_puts"), nightly_refresh=chart
    )
    return _exclude_rejected(screening.verdicts(consumer)).select(
        "seq", "card_id", "amount", "score", "ucl", "status", "reason"
    )


def screen_without_resends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    slices: int = MIN_SLICES,
) -> DataFrame:
    """Screen the feed with resent messages dropped, and show which verdicts and ledger entries that changes.

    Plain screening, for comparison, runs beside it into a second store in the folder ``plain``.
    """
    data = Dataset(spark, data_dir)
    consumer = "without-resends"
    screening = RecordedScreening(data, out_dir, limits, slices)
    _, plain = run_concurrently(
        spark,
        lambda: screening.run(consumer, drop_resends=True),
        lambda: RecordedScreening(
            data, f"{screening.path}/plain", limits, slices
        ).run(),
    )
    first_seqs = DeduplicationExtension(screening.store(), consumer).seen.read()
    verdicts = salted_lookup_join(
        _exclude_rejected(screening.verdicts(consumer)).select("*", payment_key()),
        first_seqs,
        "payment_key",
    )
    return compare_deduplicated_verdicts(
        verdicts,
        plain.verdicts(),
        screening.store().ledger.read(),
        plain.store().ledger.read(),
    )


def screen_broker_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    slices: int = MIN_SLICES,
    topic: str = "payments",
    group: str = "topic-screening",
) -> DataFrame:
    """Screen a topic of the broker's log in order of arrival, from a group's saved offsets or else the earliest.

    The log is read from its export, ``topic_records``. For a live broker, give ``start_screening`` its address.
    """
    data = Dataset(spark, data_dir)
    screening = RecordedScreening(data, out_dir, limits, slices)
    consumer = f"{group}-{topic}"
    offsets = f"{screening.store().journal(consumer).path}/offsets"
    feed = TopicLogFeed(spark, data.path("topic_records"), topic, offsets)
    verdicts = screening.run(consumer, feed).verdicts(consumer)
    record = F.col("lane").alias("partition_no"), record_offset().alias("msg_offset")
    return verdicts.select(*record, "card_id", "amount", "event_ts", "status", "reason")


def stream_hourly_fraud_by_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    slices: int = MIN_SLICES,
) -> DataFrame:
    """Screen the feed and keep ``hourly_totals`` of its verdicts per state, late payments in their own hour."""
    data = Dataset(spark, data_dir)
    screening = RecordedScreening(data, out_dir, limits, slices, with_ledger=False)
    totals = HourlyTotals(spark, f"{screening.path}/hourly_totals", data.postcodes)
    totals.catch_up(screening.store().journal(CONSUMER).verdicts)
    screening.run(followers=[totals.add])
    return totals.table.read()


def resume_screening_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    slices: int = 3,
) -> DataFrame:
    """Recovery drill: screen the feed through a clean stop and a crash, and return the stored verdicts.

    The crash comes at the worst moment: after the second batch's writes and before its progress is saved.
    Each verdict shows the last place and time that it met, which would differ if any state were lost.
    """

    def crash(verdicts: DataFrame, label: str) -> None:
        raise DrillFailure(f"failing on purpose after the writes of batch {label}")

    data = Dataset(spark, data_dir)
    screening = RecordedScreening(data, out_dir, limits, slices=1)
    replay = TableReplayer(
        data.messages, F.col("seq"), f"{screening.path}/feed", slices
    )
    for delivery, inbox in enumerate(replay.deliveries()):
        try:
            screening.run("drill", inbox, followers=[crash] if delivery == 1 else [])
        except StreamingQueryException as error:
            if DrillFailure.__name__ not in str(error):
                raise
            log.info("the drill's crash has stopped the stream; restarting it")
            screening.run("drill", inbox)
    return build_audit_trail(screening.verdicts("drill"), limits).drop(
        "observed", "threshold"
    )


def replay_verdict_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    slices: int = MIN_SLICES,
) -> DataFrame:
    """Screen the feed, then again under a new consumer name; return the verdicts that the replay changes.

    A new name starts from the earliest message but meets the card table as the first pass left it.
    """
    screening = RecordedScreening(
        Dataset(spark, data_dir), out_dir, limits, slices, with_ledger=False
    ).run()
    screening.run("replay")
    return find_changed_verdicts(
        screening.verdicts(), screening.verdicts("replay"), ("first", "replay")
    )


def catch_up_refresh_and_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    chart: ControlChart = ControlChart(),
    slices: int = MIN_SLICES,
) -> DataFrame:
    """Come back from an outage: clear the backlog, refresh the limits from the new ledger, screen the feed.

    Each stage starts from what the one before stored, and finished stages are skipped on a restart.
    """
    data = Dataset(spark, data_dir)
    screening = RecordedScreening(data, out_dir, limits, slices)
    with writing_to(spark, screening.path) as store:
        process_backlog(data, store, limits)
        store.cards.replace(
            refresh_limits(store.cards.read(), store.ledger.read(), chart), "refresh"
        )
    return _exclude_rejected(screening.run().verdicts()).select(
        "seq", "card_id", "amount", "ucl", "status", "reason"
    )


def _exclude_rejected(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("status") != REJECTED)
