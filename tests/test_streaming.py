"""Tests that streaming results are independent of micro-batch boundaries."""

import logging
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tillwatch.operators.decode import decode_payments
from tillwatch.plans import monitoring
from tillwatch.schemas import BACKLOG_SCHEMA, CHARGEBACKS_SCHEMA
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.feeds import TableReplayer, read_file_stream
from tillwatch.sources.messages import FileFeed
from tillwatch.storage.store import Store
from tillwatch.storage.tables import KeyedTable
from tillwatch.streaming import monitors, screening
from tillwatch.streaming.disputes import DisputeStore
from tillwatch.streaming.expiring import ExpiringMonitor
from tillwatch.streaming.rollups import LiveLimits
from tillwatch.streaming.sinks import AVAILABLE_NOW, start_upsert_sink

MONITORS = {
    "message_counts_per_second": (monitors.counts_per_second, ["interval_start"]),
    "stream_velocity_alerts": (
        lambda stream: monitors.detect_velocity_alerts(decode_payments(stream)),
        ["card_id", "window_start"],
    ),
    "stream_card_sessions": (
        lambda stream: monitors.aggregate_session_fragments(decode_payments(stream)),
        ["card_id", "slot"],
    ),
}


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.mark.parametrize("job", MONITORS)
def test_monitor_handles_out_of_order_messages_across_restarts(
    spark, data, tmp_path, job
):
    monitor, key_cols = MONITORS[job]
    table = KeyedTable(
        spark, str(tmp_path / "table"), monitor(data.messages).schema, key_cols
    )
    replayer = TableReplayer(
        data.messages, F.hash("seq"), str(tmp_path / "feed"), slices=3
    )
    replayer.run(
        lambda stream: start_upsert_sink(monitor(stream), table, AVAILABLE_NOW)
    )
    assert table.has("batch.2")
    result = (
        monitors.merge_session_fragments(table.read())
        if job == "stream_card_sessions"
        else table.read()
    )
    assert_matches_sql(result, data.folder, job)


@pytest.mark.parametrize(
    "job", [monitoring.archive_raw_messages, monitoring.message_counts_per_second]
)
def test_resumed_job_processes_new_files_exactly_once_regardless_of_mtime(
    spark, data, tmp_path, job
):
    source_dir = tmp_path / "pos_messages.parquet"
    output_dir = str(tmp_path / "out")
    data.messages.filter("seq > 0").write.parquet(str(source_dir))
    job(spark, str(tmp_path), output_dir)
    processed_files = set(source_dir.iterdir())
    data.messages.filter("seq <= 0").write.mode("append").parquet(str(source_dir))
    for file in set(source_dir.iterdir()) - processed_files:
        month_ago = file.stat().st_mtime - timedelta(days=30).total_seconds()
        os.utime(file, (month_ago, month_ago))
    assert_matches_sql(job(spark, str(tmp_path), output_dir), data.folder, job.__name__)


def test_live_limits_handle_out_of_order_ledger_entries(spark, data, tmp_path):
    limits = LiveLimits(spark, str(tmp_path / "limits"))
    replayer = TableReplayer(
        data.ledger, F.hash("ledger_key"), str(tmp_path / "feed"), slices=3
    )
    replayer.run(lambda entries: limits.start(entries, AVAILABLE_NOW))
    assert_matches_sql(limits.read(), data.folder, "stream_control_limits")


@pytest.mark.parametrize("first", ["reports", "payments"])
def test_dispute_matching_is_independent_of_stream_arrival_order(
    spark, data, tmp_path, first
):
    tables = {"payments": data.backlog, "reports": data.chargebacks}
    for name in tables:
        (tmp_path / name).mkdir()
    streams = [
        read_file_stream(spark, str(tmp_path / name), schema)
        for name, schema in zip(tables, (BACKLOG_SCHEMA, CHARGEBACKS_SCHEMA))
    ]
    for name in sorted(tables, key=lambda name: name != first):
        tables[name].write.parquet(str(tmp_path / name / "delivery"))
        disputes = DisputeStore(spark, str(tmp_path / "disputes"))
        disputes.start(*streams, AVAILABLE_NOW).awaitTermination()
    assert_matches_sql(disputes.matches.read(), data.folder, "stream_match_chargebacks")
    unmatched_sql = "SELECT DISTINCT report_id FROM chargebacks WHERE txn_seq NOT IN (SELECT seq FROM card_txns)"
    assert_rows_equal(
        disputes.pending.read().select("report_id"), run_sql(data.folder, unmatched_sql)
    )


def test_expiring_monitor_emits_final_results_and_evicts_expired_state(spark, tmp_path):
    # Each event is (card ID, arrival minute, event time minus arrival time in seconds).
    events = [
        *[(1, minute, 0) for minute in range(4)],
        (2, 4, 3601),
        (3, 30, 0),
        (2, 120, -3601),
        (2, 100, 0),
    ]
    events += [(3, 120, -3600), (4, 121, 3600), (2, 200, 0), (2, 201, 0)]
    messages = []
    for seq, (card_id, minute, offset_s) in enumerate(events):
        arrived_at = odd_tables.START + timedelta(minutes=minute)
        payload = odd_tables.payload(
            card_id, 10, 1, arrived_at + timedelta(seconds=offset_s)
        )
        messages.append({"seq": seq, "arrived_at": arrived_at, "payload": payload})
    data_dir = odd_tables.write_tables(tmp_path, {"pos_messages": messages})
    monitor = ExpiringMonitor(spark, str(tmp_path / "monitor"))
    monitor.start(
        FileFeed(spark, f"{data_dir}/pos_messages.parquet"), AVAILABLE_NOW, slices=3
    ).awaitTermination()

    assert_matches_sql(monitor.read(), data_dir, "stream_alerts_with_expiry")
    assert sorted(
        monitor.finished.read().select("row_kind", "card_id", "n_txns").collect()
    ) == [
        ("ahead", 2, 1),
        ("alert", 1, 4),
        ("alert", 1, 4),
        ("late", 2, 1),
        ("session", 1, 4),
        ("session", 2, 1),
        ("session", 3, 2),
    ]
    assert {row.first_seq for row in monitor.state.read().dropna().collect()} == {9, 10}


@pytest.mark.parametrize(
    ("argument", "value", "message"),
    [
        ("source", "/no/such/folder", "message folder"),
        ("source", "kafka://host-without-topic", "host:port/topic"),
        ("postcode_file", "/no/such/file.csv", "postcode file"),
        ("store_dir", "/no/such/store", "no card table"),
        ("consumer", "../other", "consumer name"),
    ],
)
def test_screening_validates_arguments_before_starting(
    spark, data, tmp_path, argument, value, message
):
    Store(spark, str(tmp_path)).initialise(data.cards)
    valid_kwargs = {
        "source": data.folder,
        "postcode_file": data.path("postcode_lines"),
        "store_dir": str(tmp_path),
        "consumer": "tills",
    }
    with pytest.raises((FileNotFoundError, ValueError), match=message):
        screening.start_screening(spark, **(valid_kwargs | {argument: value}))
    assert not spark.streams.active
