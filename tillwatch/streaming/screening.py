"""The live screening job.

Each batch is scored against the stored card table by the same code as a backlog. Hot cards are therefore
spread over many tasks here too, and the job can take over from a backlog run or a limit refresh.

A batch persists its verdicts first, and derives every other write from the stored verdicts. All writes
carry the batch's label. A batch that is retried after a crash therefore isn't rescored against
state that it has already updated; it only performs the writes that are still missing.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.config import ControlChart, Limits
from tillwatch.operators.cards import (
    merge_writes,
    parse_profiles,
    parse_profile_writes,
    upsert_card_state,
    verdicts_to_profile_writes,
)
from tillwatch.operators.decode import (
    select_valid_payments,
    validate_messages,
    select_rejected_messages,
)
from tillwatch.operators.scoring import score_with_profile_writes, score_history
from tillwatch.operators.sizing import select_lookup_keys
from tillwatch.schemas import REJECTED
from tillwatch.sources.broker import Topic
from tillwatch.sources.messages import Feed, TimeOrderedFeed, read_messages
from tillwatch.sources.postcodes import read_postcodes
from tillwatch.storage.files import Location, run_concurrently
from tillwatch.storage.scratch import cached, cached_counting
from tillwatch.storage.store import Store
from tillwatch.streaming.extensions import (
    Batch,
    DeduplicationExtension,
    Extension,
    FraudHistoryExtension,
    NightlyRefreshExtension,
)
from tillwatch.streaming.ordered import start_ordered_query
from tillwatch.streaming.sinks import EVERY_SECOND

log = logging.getLogger(__name__)

# Called with each batch's stored verdicts and label, and again with the same arguments if the batch is retried.
BatchCallback = Callable[[DataFrame, str], None]


def start_screening(
    spark: SparkSession,
    source: str | Topic | Feed,
    postcode_file: str,
    store_dir: str,
    consumer: str,
    *,
    limits: Limits = Limits(),
    profile_writes: str | None = None,
    nightly_refresh: ControlChart | None = None,
    fraud_history: bool = False,
    drop_resends: bool = False,
    followers: Sequence[BatchCallback] = (),
    interval: str | None = EVERY_SECOND,
    slices: int = 1,
) -> StreamingQuery:
    """Check the arguments and start screening; a consumer name that was used before resumes where it stopped.

    The job is the store's only writer until its query ends. Each batch's raw count is logged, and each
    micro-batch's is in the query's progress as ``feed.messages``.

    Args:
        source: a broker topic, its ``kafka://`` address, a folder of message files, or any other feed.
        postcode_file: the headerless text file, or a Parquet table of its numbered lines.
        store_dir: a store that has been initialised with a card table.
        consumer: names the saved progress, the verdicts and the quarantine within the store.
        profile_writes: a folder in which other systems' puts appear. Each applies to its card's next message.
            A consumer has such a folder from its first start or never.
        nightly_refresh: recompute the limits by this chart before each day's first message.
        fraud_history: refuse every payment of a card that has ever had a FRAUD verdict.
        drop_resends: judge a payment only the first time that it arrives.
        followers: further consumers of each batch's verdicts.
        interval: time between micro-batches, or ``DRAIN`` to stop once all that has arrived is judged.
        slices: the least number of batches into which a micro-batch is divided. It affects no verdict.
    """
    if not Location(spark, postcode_file).exists():
        raise FileNotFoundError(f"the postcode file {postcode_file} doesn't exist")
    store = Store(spark, store_dir)
    if not store.cards.is_loaded():
        raise FileNotFoundError(
            f"the store {store_dir} has no card table; initialise it first"
        )
    feed = read_messages(spark, source, consumer)
    if profile_writes or nightly_refresh:
        feed = TimeOrderedFeed(spark, feed, profile_writes, daily=bool(nightly_refresh))

    lease = store.lease()
    try:
        extensions = [
            *(
                [NightlyRefreshExtension(store, consumer, nightly_refresh)]
                if nightly_refresh
                else []
            ),
            *([FraudHistoryExtension(store)] if fraud_history else []),
            *([DeduplicationExtension(store, consumer)] if drop_resends else []),
        ]
        postcodes = read_postcodes(spark, postcode_file, load_now=True)
        screener = Screener(
            store, postcodes, consumer, feed.order, limits, extensions, followers
        )
        query = start_ordered_query(
            feed, screener.screen, screener.journal.verdicts, consumer, interval, slices
        )
    except BaseException:
        lease.release()
        raise
    lease.hold_while(lambda: query.isActive)
    return query


class Screener:
    """Scores batches of raw messages sequentially, and keeps a store up to date.

    Each of the ``extensions`` wraps the scoring of those before it.
    """

    def __init__(
        self,
        store: Store,
        postcodes: DataFrame,
        consumer: str,
        order: Sequence[str],
        limits: Limits = Limits(),
        extensions: Sequence[Extension] = (),
        followers: Sequence[BatchCallback] = (),
    ):
        self.store = store
        self.postcodes = postcodes
        self.order = order
        self.limits = limits
        self.extensions = extensions
        self.followers = followers
        self.journal = store.journal(consumer)

    def screen(self, batch_df: DataFrame, label: str) -> None:
        """Score the messages in ``batch_df``, and apply their verdicts and any profile writes."""
        with cached_counting(self._checked(batch_df)) as (events, event_count):
            batch = self._batch(events, event_count, label)
            for extension in self.extensions:
                extension.before(batch)
            with cached(self.store.cards.lookup(batch.card_ids)) as cards:
                verdicts, _ = run_concurrently(
                    self.store.spark,
                    lambda: self._stored_verdicts(batch, cards),
                    lambda: self.journal.quarantine.append(
                        select_rejected_messages(batch.checked), label
                    ),
                )
                self.store.apply(
                    verdicts,
                    label,
                    self._changed_cards(batch, cards, verdicts),
                    self.order,
                )
            for extension in self.extensions:
                extension.after(batch, verdicts)
        for table in (*self.store.tables, *self.journal.tables):
            table.tidy()
        for callback in self.followers:
            callback(verdicts, label)

    def _checked(self, batch_df: DataFrame) -> DataFrame:
        """Decode the messages, keeping the payload only for rejected ones. Populate ``card_id`` for profile writes."""
        validated = validate_messages(
            batch_df.select(
                *self.order, "payload", *({"write"} & set(batch_df.columns))
            )
        )
        pruned = validated.withColumn(
            "payload", F.when(F.isnotnull("reject_reason"), F.col("payload"))
        )
        return (
            pruned.withColumn("card_id", F.coalesce("write.card_id", "card_id"))
            if "write" in batch_df.columns
            else pruned
        )

    def _batch(self, events: DataFrame, event_count: int, label: str) -> Batch:
        messages = events
        writes = None
        message_count = event_count
        if "write" in events.columns:
            messages = events.filter(F.isnull("write")).drop("write")
            writes = (
                events.filter(F.isnotnull("write"))
                .select(*self.order, "write.*")
                .distinct()
            )
            message_count = messages.count()
        log.info("batch %s: %d messages", label, message_count)
        return Batch(
            label,
            self.order,
            event_count,
            messages,
            writes,
            select_lookup_keys(events, "card_id", event_count),
        )

    def _stored_verdicts(self, batch: Batch, cards: DataFrame) -> DataFrame:
        """Return the batch's verdicts from the journal, first computing and storing them if they are missing."""
        if self.journal.verdicts.has(batch.label):
            return self.journal.verdicts.read_batch(batch.label)
        score_fn = partial(self._score, batch, parse_profiles(cards))
        for extension in self.extensions:
            score_fn = partial(extension.judge, batch, score_fn)
        rejections = batch.checked.filter(F.isnotnull("reject_reason")).select(
            *self.order,
            F.lit(REJECTED).alias("status"),
            F.col("reject_reason").alias("reason"),
        )
        verdicts = score_fn(select_valid_payments(batch.checked)).unionByName(
            rejections, allowMissingColumns=True
        )
        return self.journal.record(verdicts, batch.label)

    def _score(
        self, batch: Batch, profiles: DataFrame, payments: DataFrame
    ) -> DataFrame:
        if batch.writes is None:
            return score_history(
                payments, profiles, self.postcodes, self.limits, self.order
            )
        writes = parse_profile_writes(batch.writes)
        return score_with_profile_writes(
            payments, writes, profiles, self.postcodes, self.order, self.limits
        )

    def _changed_cards(
        self, batch: Batch, cards: DataFrame, verdicts: DataFrame
    ) -> DataFrame:
        if batch.writes is None:
            return upsert_card_state(
                cards, verdicts, changed_only=True, order=self.order
            )
        return merge_writes(
            cards,
            batch.writes.unionByName(verdicts_to_profile_writes(verdicts, self.order)),
            self.order,
        )
