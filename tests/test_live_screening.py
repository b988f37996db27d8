"""Test live screening on a shared store across restarts and external writes. All payments and writes are synthetic."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.compare import assert_matches_sql, run_sql
from tests.odd_tables import HOT_CARD, START, payload
from tillwatch import ControlChart, schemas
from tillwatch.plans import live, upkeep
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.feeds import read_file_stream
from tillwatch.sources.messages import TopicFeed, TopicLogFeed
from tillwatch.storage.lease import StoreInUseError
from tillwatch.storage.store import Store
from tillwatch.streaming.screening import start_screening
from tillwatch.streaming.sinks import AVAILABLE_NOW


class ScreeningHarness:
    """A store seeded from the edge-case tables, plus the streaming input directories that tests write to."""

    def __init__(self, spark, odd_dir, base_dir):
        self.spark = spark
        self.data = Dataset(spark, odd_dir)
        self.folder = base_dir
        self.numbers = count()
        # Directory names may contain characters that are special in glob patterns and URIs.
        self.messages = str(base_dir / "messages [1] 100%")
        self.puts = str(base_dir / "puts")
        for input_dir in (self.messages, self.puts):
            (base_dir / input_dir).mkdir()
        self.store().initialise(self.data.cards, self.data.ledger)

    def store(self) -> Store:
        return Store(self.spark, str(self.folder / "store"))

    def deliver(self, input_dir, schema, *rows) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        )
        pq.write_table(table, self.folder / "unfinished")
        (self.folder / "unfinished").rename(f"{input_dir}/{next(self.numbers)}.parquet")

    def pay(self, seq, amount, timestamp=START, card_id=HOT_CARD) -> None:
        self.deliver(
            self.messages,
            schemas.MESSAGES_SCHEMA,
            (seq, timestamp, payload(card_id, amount, 1, timestamp)),
        )

    def start(self, source=None, **options):
        locations = (
            source or self.messages,
            self.data.path("postcode_lines"),
            self.store().path,
        )
        return start_screening(self.spark, *locations, "tills", **options)

    def drain(self, source=None, **options) -> None:
        self.start(source, interval=AVAILABLE_NOW, **options).awaitTermination()

    def verdicts(self, *columns) -> list:
        return (
            self.store()
            .journal("tills")
            .verdicts.read()
            .orderBy(*schemas.TIME_ORDER)
            .select(*columns)
            .collect()
        )


@pytest.fixture
def site(spark, odd_dir, tmp_path) -> ScreeningHarness:
    return ScreeningHarness(spark, odd_dir, tmp_path)


def test_restart_picks_up_fraud_history_written_by_another_job(site):
    site.pay(1, 10)
    site.drain(fraud_history=True)
    upkeep.upsert_ledger(site.spark, site.data.folder, site.store().path)
    site.pay(2, 11, START + timedelta(hours=1))
    site.drain(fraud_history=True)
    assert site.verdicts("reason") == [("passed",), ("fraud_history",)]
    store = site.store()
    assert (
        store.cards.read().where(f"card_id = {HOT_CARD}").first().transaction_dt
        == "09-03-2024 00:00:00"
    )
    assert (
        store.ledger.read()
        .where("ledger_key = '1\x0209-03-2024 01:00:00\x0211'")
        .first()
        .status
        == "FRAUD"
    )


def test_updated_limit_applies_to_next_message_and_concurrent_writer_is_rejected(site):
    query = site.start(profile_writes=site.puts)
    try:
        site.pay(1, 100)
        query.processAllAvailable()
        with pytest.raises(StoreInUseError):
            upkeep.refresh_control_limits(
                site.spark, site.data.folder, site.store().path
            )
        site.deliver(
            site.puts, schemas.PUTS_SCHEMA, (1, HOT_CARD, "cf1", "ucl", "99", START)
        )
        query.processAllAvailable()
        site.deliver(
            site.messages,
            schemas.MESSAGES_SCHEMA,
            (2, START, payload(HOT_CARD, 100, 1, START)),
            (3, START, "{"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert site.verdicts("ucl", "reason") == [
        (5000, "passed"),
        (99, "over_ucl"),
        (None, "bad_json"),
    ]
    assert site.store().journal("tills").quarantine.read().collect() == [
        (3, "bad_json", "{")
    ]
    site.store().lease().release()


def test_new_consumer_replays_a_long_feed_in_bounded_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    feed_bytes = (tmp_path / odd_dir / "pos_messages.parquet").stat().st_size
    monkeypatch.setattr(
        "tillwatch.streaming.ordered.batch_bytes", lambda _: math.ceil(feed_bytes / 4)
    )
    changes_df = live.replay_verdict_changes(spark, odd_dir, str(tmp_path), slices=1)
    assert_matches_sql(changes_df, odd_dir, "replay_verdict_changes")
    labels = Store(spark, str(tmp_path)).journal("replay").verdicts.labels()
    assert labels == ["replay.0", "replay.0_1", "replay.0_2", "replay.0_3"]


def record(partition: int, offset: int, second: int, postcode: int) -> tuple:
    """Build a topic record for a fixed payment. The test postcodes are too far apart for more than one to pass."""
    value = payload(HOT_CARD, 10, postcode, START).encode()
    return "payments", partition, offset, START + timedelta(seconds=second), value


def test_card_in_two_partitions_is_scored_and_stored_in_arrival_order(site):
    # The postcode order would be 1, 2, 3 by offset and 2, 3, 1 by timestamp.
    site.deliver(
        site.messages,
        schemas.TOPIC_LOG_SCHEMA,
        record(1, 900, 1, 3),
        record(0, 5, 2, 1),
        record(0, 6, 0, 2),
    )
    records_df = read_file_stream(site.spark, site.messages, schemas.TOPIC_LOG_SCHEMA)
    site.drain(
        TopicFeed(records_df.toDF("topic", "partition", "offset", "timestamp", "value"))
    )
    assert site.verdicts("postcode", "reason") == [
        (3, "passed"),
        (1, "too_fast"),
        (2, "too_fast"),
    ]
    entry = (
        site.store()
        .ledger.read()
        .where("ledger_key = '1\x0209-03-2024 00:00:00\x0210'")
        .first()
    )
    assert (entry.postcode, entry.status) == (2, "FRAUD")


def test_overlapping_log_exports_resume_from_saved_offsets(site):
    for export in (
        [record(0, 5, 9, 1)],
        [record(0, 5, 9, 1), record(0, 6, 0, 2), record(1, 0, 3, 3)],
    ):
        site.deliver(site.messages, schemas.TOPIC_LOG_SCHEMA, *export)
        site.drain(
            TopicLogFeed(
                site.spark, site.messages, "payments", str(site.folder / "offsets")
            )
        )
    assert site.verdicts("postcode") == [(3,), (1,), (2,)]


def test_refresh_preserves_same_day_writes_from_earlier_batch(site):
    cells = [("cf1", "score", "500"), ("cf1", "ucl", "7")]
    site.deliver(
        site.puts,
        schemas.PUTS_SCHEMA,
        *((1, card_id, *cell, START) for card_id, cell in zip((12, HOT_CARD), cells)),
    )
    site.drain(profile_writes=site.puts, nightly_refresh=ControlChart())
    for seq, card_id in enumerate((12, HOT_CARD, 10)):
        site.pay(seq, 10, START + timedelta(hours=5), card_id)
    site.drain(profile_writes=site.puts, nightly_refresh=ControlChart())
    (refreshed_ucl,) = run_sql(
        site.data.folder, "SELECT ucl FROM @limits WHERE card_id = 10"
    )["ucl"].to_pylist()
    assert site.verdicts("ucl") == [(None,), (7,), (refreshed_ucl,)]


def test_each_payment_uses_limit_from_latest_refresh_or_write(spark, odd_dir):
    """Replay the job's verdicts into a ledger one event at a time and derive each expected limit from it."""
    verdicts = {
        row.seq: row
        for row in live.screen_with_nightly_refresh(spark, odd_dir).collect()
    }
    limits = {
        row["card_id"]: row["ucl"]
        for row in run_sql(odd_dir, "FROM @profiles").to_pylist()
    }
    ledger = {
        row["ledger_key"]: row for row in run_sql(odd_dir, "FROM @entries").to_pylist()
    }
    events_sql = """
        SELECT DISTINCT date_trunc('day', arrived_at)::TIMESTAMP AS arrived_at, 0 AS kind FROM pos_messages
        UNION ALL BY NAME
        SELECT written_at AS arrived_at, 1 AS kind, put_id AS seq, card_id, qualifier,
               try_cast(regexp_extract(cell_value, '^[+-]?[0-9]+$') AS INT) AS number
        FROM lookup_puts WHERE col_family || qualifier IN ('cf1score', 'cf1ucl', 'cf2postcode', 'cf2transactiondt')
        UNION ALL BY NAME
        SELECT *, 2 AS kind, concat_ws(chr(2), member_id, transaction_dt, amount) AS ledger_key FROM @decoded
        ORDER BY arrived_at, kind, seq"""
    for event in run_sql(odd_dir, events_sql).to_pylist():
        card_id = event["card_id"]
        if event["kind"] == 0:
            limits |= {
                card_id: limit
                for card_id, limit in compute_expected_limits(ledger.values()).items()
                if card_id in limits
            }
        elif event["kind"] == 1:
            limits[card_id] = (
                event["number"] if event["qualifier"] == "ucl" else limits.get(card_id)
            )
        else:
            verdict = verdicts.pop(event["seq"])
            assert verdict.ucl == limits.get(card_id)
            if verdict.status != "UNSCORED":
                ledger[event["ledger_key"]] = event | {"status": verdict.status}
    assert not verdicts


def compute_expected_limits(entries) -> dict[int, int]:
    amounts_by_card, limits = defaultdict(list), {}
    for entry in sorted(
        entries,
        key=lambda entry: (entry["event_ts"] or datetime.min, entry["ledger_key"]),
    ):
        if entry["status"] == "GENUINE" and entry["event_ts"]:
            amounts_by_card[entry["card_id"]] = [
                *amounts_by_card[entry["card_id"]][-9:],
                entry["amount"],
            ]
    for card_id, window in amounts_by_card.items():
        scaled_variance = (
            len(window) * sum(amount**2 for amount in window) - sum(window) ** 2
        )
        limits[card_id] = min(
            (sum(window) + math.isqrt(9 * scaled_variance)) // len(window),
            schemas.MAX_AMOUNT,
        )
    return limits
