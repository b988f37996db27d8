"""Optional extensions to live screening, which can be used in any combination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import ControlChart
from tillwatch.functions.times import utc_date
from tillwatch.operators.fraud_history import (
    get_defrauded_cards,
    apply_fraud_history_rule,
)
from tillwatch.operators.sizing import select_lookup_keys
from tillwatch.schemas import DROPPED, LONG, PAYMENT_FIELDS, TEXT, TIME, build_schema
from tillwatch.storage.scratch import materialize
from tillwatch.storage.store import Store
from tillwatch.storage.tables import KeyedTable
from tillwatch.streaming.limits import LimitRefresher

# Takes payments and returns their verdicts.
ScoringFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Batch:
    """One batch of a feed.

    Attributes:
        label: the idempotency key for all of the batch's writes.
        order: the columns that order its messages and profile writes.
        size: the total number of messages and profile writes.
        checked: the decoded messages, both accepted and rejected.
        writes: the profile writes, if the feed has any.
        card_ids: lookup keys for the cards referenced in the batch.
    """

    label: str
    order: Sequence[str]
    size: int
    checked: DataFrame
    writes: DataFrame | None
    card_ids: DataFrame


class Extension:
    """Base class with three screening hooks. Hooks rerun on a retry, so writes use labels to stay idempotent.

    A new instance is created for every run, after the store lease is acquired.
    """

    def before(self, batch: Batch) -> None:
        """Called before the batch's cards are fetched."""

    def judge(
        self, batch: Batch, score_fn: ScoringFn, payments: DataFrame
    ) -> DataFrame:
        """Return the verdicts for ``payments``. ``score_fn`` scores them without this extension."""
        return score_fn(payments)

    def after(self, batch: Batch, verdicts: DataFrame) -> None:
        """Called once the stored verdicts have been applied to the card table and the ledger."""


class FraudHistoryExtension(Extension):
    """Declines every payment from a card with fraud in the ledger or in an earlier verdict.

    These cards are tracked in a separate table, because ledger entries can be overwritten but fraud history never
    expires. Each run starts with an incremental load of what any job has written to the ledger since the last load.
    """

    def __init__(self, store: Store):
        self.ledger = store.ledger
        self.defrauded = store.defrauded
        prefix = "ledger-version-"
        loaded_versions = [
            label.removeprefix(prefix)
            for label in self.defrauded.labels()
            if label.startswith(prefix)
        ]
        new_entries = self.ledger.written_since(
            max(map(int, filter(str.isdecimal, loaded_versions)), default=0)
        )
        self.defrauded.upsert(
            get_defrauded_cards(new_entries), f"{prefix}{self.ledger.version()}"
        )

    def judge(
        self, batch: Batch, score_fn: ScoringFn, payments: DataFrame
    ) -> DataFrame:
        return apply_fraud_history_rule(
            materialize(score_fn(payments)),
            self.defrauded.lookup(batch.card_ids),
            batch.order,
        )

    def after(self, batch: Batch, verdicts: DataFrame) -> None:
        self.defrauded.upsert(get_defrauded_cards(verdicts), batch.label)


class DeduplicationExtension(Extension):
    """Scores each payment once. Duplicates, however late they arrive, are marked DROPPED and change no state.

    The ``seen`` table stores the ``first_seq`` of every :func:`payment_key` that the consumer has processed.
    """

    def __init__(self, store: Store, consumer: str):
        path = f"{store.journal(consumer).path}/seen"
        self.seen = KeyedTable(
            store.spark,
            path,
            build_schema(payment_key=TEXT, first_seq=LONG),
            ["payment_key"],
        )

    def judge(
        self, batch: Batch, score_fn: ScoringFn, payments: DataFrame
    ) -> DataFrame:
        first_occurrences = payments.groupBy(payment_key()).agg(
            F.min_by("seq", F.struct(*batch.order)).alias("first_seq")
        )
        seen_keys = self.seen.lookup(
            select_lookup_keys(first_occurrences, "payment_key", batch.size)
        )
        self.seen.upsert(
            first_occurrences.join(seen_keys, "payment_key", "left_anti"), batch.label
        )
        first_seqs = self.seen.read_batch(batch.label).select(
            F.col("first_seq").alias("seq")
        )
        verdict_cols = {"status": F.lit(DROPPED), "reason": F.lit("resend")}
        duplicates = payments.join(first_seqs, "seq", "left_anti").withColumns(
            verdict_cols
        )
        return score_fn(payments.join(first_seqs, "seq", "left_semi")).unionByName(
            duplicates, allowMissingColumns=True
        )

    def after(self, batch: Batch, verdicts: DataFrame) -> None:
        self.seen.tidy()


def payment_key() -> Column:
    """Concatenate the six fields of a valid payment into a deduplication key."""
    return F.concat_ws("|", *PAYMENT_FIELDS).alias("payment_key")


class NightlyRefreshExtension(Extension):
    """Recomputes the limits from the stored ledger as of the midnight before each day's first message.

    Requires a feed that is split at midnight. A day is only known to have messages once the first one arrives, and
    profile writes may precede it. The refresh must not overwrite those, so the ``shielded`` table records when
    such a write last set each card's limit or created the card.
    """

    def __init__(self, store: Store, consumer: str, chart: ControlChart):
        self.store, self.consumer = store, consumer
        self.refresher = LimitRefresher(
            store, f"{store.journal(consumer).path}/windows", chart
        )
        path = f"{store.journal(consumer).path}/shielded"
        self.shielded = KeyedTable(
            store.spark, path, build_schema(card_id=LONG, written_at=TIME), ["card_id"]
        )

    def before(self, batch: Batch) -> None:
        message_day = _get_last_arrival_date(batch.checked)
        if message_day > date.min:
            self._refresh(message_day)
        if (
            batch.writes is not None
            and _get_last_arrival_date(batch.writes) > message_day
        ):
            self._shield(batch)

    def _refresh(self, day: date) -> None:
        label = f"{self.consumer}.refresh.{day}"
        if not self.store.cards.has(label):
            self.refresher.refresh(
                label, spared=self.shielded.read().filter(utc_date("written_at") >= day)
            )

    def _shield(self, batch: Batch) -> None:
        write_times = batch.writes.groupBy("card_id").agg(
            F.min("arrived_at").alias("first_write"),
            F.max(F.when(F.col("cell") == "ucl", F.col("arrived_at"))).alias(
                "last_limit"
            ),
        )
        existing_cards = self.store.cards.lookup(batch.card_ids).select(
            "card_id", F.lit(True).alias("is_known")
        )
        written_at = F.greatest(
            "last_limit", F.when(F.isnull("is_known"), F.col("first_write"))
        ).alias("written_at")
        self.shielded.upsert(
            write_times.join(existing_cards, "card_id", "left")
            .select("card_id", written_at)
            .dropna(),
            batch.label,
        )
        self.shielded.tidy()


def _get_last_arrival_date(df: DataFrame) -> date:
    return df.agg(F.max(utc_date("arrived_at"))).first()[0] or date.min
