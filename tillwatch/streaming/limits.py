"""Incremental refresh of a store's limits, shuffling only data that may have changed since the last refresh.

The first refresh reads all cards and the full ledger, and records where each card's window starts. Later refreshes
read only the cards whose row or history has been written since, and their ledger entries from that start onward. New
entries can only move the start forward. If an entry within the window was replaced, the card's full history is reread.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.config import ControlChart
from tillwatch.operators.bloom import bloom_prefilter
from tillwatch.operators.control_limits import (
    filter_entries_since,
    refresh_limits,
    window_start,
)
from tillwatch.operators.keyed import KEY_HASH, key_hash, repeated_keys
from tillwatch.operators.ledger import get_genuine_history
from tillwatch.operators.rules import filter_genuine
from tillwatch.operators.sizing import select_lookup_keys
from tillwatch.schemas import LONG, build_schema
from tillwatch.storage.files import run_concurrently
from tillwatch.storage.scratch import materialize, materialize_and_count, scratch_scope
from tillwatch.storage.store import Store
from tillwatch.storage.tables import KeyedTable


class _RefreshCheckpoint(NamedTuple):
    """A snapshot of the store after a refresh. Includes the ledger's ``entries`` because a merge drops replaced ones."""

    cards_version: int
    ledger_version: int
    entries: DataFrame
    spared: DataFrame


class LimitRefresher:
    """Refreshes limits, with state under ``path``. Valid for one lease, during which all writes go through ``store``."""

    def __init__(self, store: Store, path: str, chart: ControlChart):
        self.spark = store.spark
        self.cards = store.cards
        self.ledger = store.ledger
        self.chart = chart
        self.starts = KeyedTable(
            self.spark,
            f"{path}/starts",
            build_schema(card_id=LONG, window_start=LONG),
            ["card_id"],
        )
        self.repeated = KeyedTable(
            self.spark, f"{path}/repeated", build_schema(**{KEY_HASH: LONG}), [KEY_HASH]
        )
        self._last: _RefreshCheckpoint | None = None

    def refresh(self, label: str, spared: DataFrame) -> None:
        """Update the limit of every stored card from the current ledger, excluding the cards in ``spared``."""
        checkpoint, self._last = self._last, None
        with scratch_scope():
            cards, entries = (
                self._touched_since(checkpoint) if checkpoint else self._everything()
            )
            stored_cards = cards.withColumn("stored_ucl", F.col("ucl"))
            refreshed = materialize(
                refresh_limits(
                    stored_cards, entries, self.chart, window_start(self.chart)
                )
            )
            changed = refreshed.filter("NOT ucl <=> stored_ucl").join(
                spared, "card_id", "left_anti"
            )
            write_window_starts = (
                self.starts.upsert if checkpoint else self.starts.replace
            )
            run_concurrently(
                self.spark,
                lambda: self.cards.upsert(changed, label),
                lambda: write_window_starts(refreshed),
            )
        self.starts.tidy()
        self.repeated.tidy()
        self._last = _RefreshCheckpoint(
            self.cards.version(),
            self.ledger.version(),
            self.ledger.all_versions(),
            spared,
        )

    def _everything(self) -> tuple[DataFrame, DataFrame]:
        return self.cards.read(), self.ledger.read_in_place(
            self.repeated.replace(self.ledger.repeated_keys())
        )

    def _touched_since(
        self, checkpoint: _RefreshCheckpoint
    ) -> tuple[DataFrame, DataFrame]:
        """Return the cards whose limit may be stale, and the ledger entries covering their windows."""
        new_entries = self.ledger.upserted_since(checkpoint.ledger_version)
        changes = get_genuine_history(
            self._replaced(checkpoint.entries, new_entries)
        ).select("card_id", "event_ts")
        for df in (
            filter_genuine(new_entries),
            self.cards.upserted_since(checkpoint.cards_version),
            checkpoint.spared,
        ):
            changes = changes.unionByName(
                df.select("card_id"), allowMissingColumns=True
            )
        affected_cards, card_count = materialize_and_count(
            changes.groupBy("card_id").agg(
                F.max(F.unix_seconds("event_ts")).alias("latest_loss")
            )
        )
        card_ids = select_lookup_keys(affected_cards, "card_id", card_count)
        is_start_valid = F.isnull("latest_loss") | (
            F.col("latest_loss") < F.col("window_start")
        )
        window_starts = affected_cards.join(
            self.starts.lookup(card_ids), "card_id", "left"
        ).select(
            "card_id",
            F.when(is_start_valid, F.col("window_start")).alias("window_start"),
        )
        ledger = self.ledger.read_in_place(self.repeated.all_versions())
        return self.cards.lookup(card_ids), filter_entries_since(ledger, window_starts)

    def _replaced(self, old_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
        """Record the ledger keys duplicated by ``new_entries``, and return the ``old_entries`` with those keys."""
        key = self.ledger.key
        candidates = materialize(bloom_prefilter(old_entries, new_entries, key))
        previous_version = self.repeated.version()
        self.repeated.upsert(repeated_keys(candidates.unionByName(new_entries), key))
        return candidates.select("*", key_hash(key)).join(
            self.repeated.upserted_since(previous_version), KEY_HASH, "left_semi"
        )
