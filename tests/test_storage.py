"""Tests for table storage, including failure recovery and idempotent writes."""

import os
import time
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tillwatch.operators.cards import parse_profiles
from tillwatch.plans import backlog, ingest, monitoring, upkeep
from tillwatch.schemas import LONG, TEXT, build_schema
from tillwatch.sources.dataset import Dataset
from tillwatch.storage.lease import LAPSE_S, StoreInUseError
from tillwatch.storage.scratch import materialize, scratch_scope
from tillwatch.storage.store import Store
from tillwatch.storage.tables import KeyedTable, PartitionedTable, Table

SCHEMA = build_schema(key=LONG, value=TEXT)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def content(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_keeps_latest_value_and_ignores_duplicate_label(open_table, frame):
    assert content(open_table().read()) == []
    open_table().replace(frame((1, "a"), (2, "b"), (4, "kept")))
    open_table().upsert(frame((2, "c"), (3, "d")), "first")
    open_table().upsert(frame((3, None)), "second")
    open_table().upsert(frame((3, "again")), "first")
    assert content(open_table().read()) == [(1, "a"), (2, "c"), (3, None), (4, "kept")]
    keys = frame((1, ""), (1, ""), (3, ""), (9, "")).select("key")
    assert content(open_table().lookup(keys)) == [(1, "a"), (3, None)]


def test_order_column_applies_only_within_single_upsert(spark, open_table):
    table = open_table()
    schema = "key long, value string, seq long"
    table.upsert(
        spark.createDataFrame(
            [(1, "late", 9), (1, "early", -1), (2, "old", 9)], schema
        ),
        "first",
        order="seq",
    )
    table.upsert(spark.createDataFrame([(2, "new", 0)], schema), "second", order="seq")
    assert content(table.read()) == [(1, "late"), (2, "new")]


def test_failed_write_preserves_table_and_can_be_retried(open_table, frame):
    open_table().replace(frame((1, "a")))
    with pytest.raises(PySparkException, match="disk full"):
        open_table().replace(
            frame((2, "b")).withColumn(
                "value", F.raise_error("disk full").cast("string")
            ),
            "next",
        )
    assert content(open_table().read()) == [(1, "a")]
    open_table().replace(frame((2, "b")), "next")
    assert content(open_table().read()) == [(2, "b")]


def test_concurrent_writer_fails_to_prevent_lost_update(open_table, frame):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.upsert(frame((1, "a")), "first")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        second_writer.upsert(frame((1, "b")), "second")


def test_superseded_directories_are_not_read_after_compaction(open_table, frame):
    table = open_table()
    table.replace(frame((1, "a")))
    table.upsert(frame((2, "b")), "change")
    table.compact(min_upserts=2)
    assert table.superseded() == []
    table.compact()
    assert len(table.superseded()) == 2
    assert not [
        file
        for file in table.read().inputFiles()
        for directory in table.superseded()
        if directory in file
    ]
    assert content(open_table().read()) == [(1, "a"), (2, "b")]
    assert open_table().has("change")


def test_stream_cannot_resume_when_checkpoint_is_missing(open_table, frame):
    assert open_table().checkpoint()
    open_table().upsert(frame((1, "a")), "batch.0")
    with pytest.raises(FileNotFoundError, match="saved progress"):
        open_table().checkpoint()


def test_append_rejects_path_traversal_in_label(spark, tmp_path, frame):
    with pytest.raises(ValueError):
        Table(spark, str(tmp_path), SCHEMA).append(frame((1, "a")), "../elsewhere")


def test_republishing_partition_preserves_other_partitions(spark, tmp_path, frame):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "value")
    table.publish(frame((1, "2024-01"), (2, "2024-02"), (3, "2024-02")))
    january_path = table.partitions()["2024-01"].path
    table.publish(frame((4, "2024-02")))
    assert content(table.read()) == [(1, "2024-01"), (4, "2024-02")]
    assert table.partitions()["2024-01"].path == january_path


def test_scratch_tables_are_removed_from_checkpoint_dir_on_scope_exit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_df = materialize(session.range(3))
    with scratch_scope():
        assert materialize(unscoped_df).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert unscoped_df.count() == 3


def test_refresh_updates_only_control_limits(spark, odd_dir, tmp_path):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        report = upkeep.refresh_control_limits(spark, odd_dir, str(tmp_path))
    assert write_spy.call_count == 1
    before = Dataset(spark, odd_dir).cards
    after = Store(spark, str(tmp_path)).cards.read()
    assert_rows_equal(after.drop("ucl"), before.drop("ucl"))
    assert_rows_equal(
        parse_profiles(after).select("card_id", "ucl"), report.select("card_id", "ucl")
    )
    unused_cards = report.filter("n_used = 0").select("card_id")
    assert_rows_equal(
        after.join(unused_cards, "card_id"), before.join(unused_cards, "card_id")
    )


def test_every_backlog_row_is_scored_or_quarantined(spark, odd_dir, tmp_path):
    verdicts = backlog.score_backlog(spark, odd_dir, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert {
        row.reject_reason for row in quarantine.select("reject_reason").collect()
    } == {"missing_field", "bad_date"}
    output_seqs = verdicts.select("seq").union(quarantine.select("seq"))
    assert_rows_equal(output_seqs, Dataset(spark, odd_dir).backlog.select("seq"))


def test_job_fails_if_output_already_exists(spark, odd_dir, tmp_path):
    ingest.quarantine_messages(spark, odd_dir, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest.quarantine_messages(spark, odd_dir, str(tmp_path))


def test_initial_load_does_not_override_compacted_upserts(open_table, frame):
    table = open_table()
    initial_df = frame((1, "start"), (2, "start"))
    table.upsert(frame((1, "a")), "first")
    table.upsert(frame((3, "b")), "second")
    table.compact()
    assert not open_table().is_loaded()
    assert content(open_table().read(initial_df)) == [(1, "a"), (2, "start"), (3, "b")]
    open_table().load(initial_df)
    open_table().load(frame((9, "too late")))
    assert content(open_table().read()) == [(1, "a"), (2, "start"), (3, "b")]


def test_lookup_prunes_buckets_by_key(spark, open_table, frame, monkeypatch):
    monkeypatch.setattr("tillwatch.storage.tables.BUCKET_BYTES", 4000)
    table = open_table()
    table.load(
        materialize(spark.range(20_000).selectExpr("id AS key", "string(id) AS value"))
    )
    table.upsert(frame((3, "changed")), "change")
    result = open_table().lookup(spark.range(10).selectExpr("int(id) AS key"))
    assert content(result) == [
        (key, "changed" if key == 3 else str(key)) for key in range(10)
    ]
    assert len(result.inputFiles()) <= 11 and len(table.read().inputFiles()) > 60


def test_compaction_limits_directories_read_across_many_batches(
    spark, open_table, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillwatch.storage.tables.PARTS_PER_MERGE", 3)
    keyed_table = open_table()
    append_table = Table(spark, str(tmp_path / "journal"), SCHEMA)
    for batch_id in range(14):
        batch_df = spark.range(1, numPartitions=1).selectExpr(
            f"{batch_id % 2}L AS key", f"'{batch_id}' AS value"
        )
        for table, write in (
            (keyed_table, keyed_table.upsert),
            (append_table, append_table.append),
        ):
            write(batch_df, f"batch.{batch_id}")
            if batch_id != 2:
                table.tidy()
    append_table.reload()
    assert content(open_table().read()) == [(0, "12"), (1, "13")]
    assert sorted(int(row.value) for row in append_table.read().collect()) == list(
        range(14)
    )
    for table in (open_table(), append_table):
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3


def test_lease_of_killed_writer_expires(spark, tmp_path):
    orphaned_lease = tmp_path / "_writers" / "writer-killed"
    orphaned_lease.parent.mkdir()
    orphaned_lease.touch()
    with pytest.raises(StoreInUseError):
        Store(spark, str(tmp_path)).lease()
    os.utime(orphaned_lease, (0, time.time() - LAPSE_S - 5))
    with Store(spark, str(tmp_path)).lease():
        assert len(list(orphaned_lease.parent.glob("writer-*"))) == 2
    assert list(orphaned_lease.parent.glob("writer-*")) == [orphaned_lease]


def test_republishes_only_selected_months(spark, odd_dir, tmp_path):
    upkeep.publish_ledger_by_month(spark, odd_dir, str(tmp_path))
    totals = upkeep.publish_ledger_by_month(
        spark, odd_dir, str(tmp_path), months=["2024-03"]
    )
    assert_matches_sql(totals, odd_dir, "publish_ledger_by_month")
    assert [
        path.name for path in tmp_path.glob("ledger_by_month/00000002/txn_month=*")
    ] == ["txn_month=2024-03"]


def test_bad_postcode_lines_are_quarantined_and_archive_is_partitioned_by_date(
    spark, odd_dir, tmp_path
):
    ingest.load_postcodes(spark, odd_dir, str(tmp_path))
    assert {
        row.line_no for row in spark.read.parquet(str(tmp_path / "bad_lines")).collect()
    } == {0, *range(33, 57, 3)}
    monitoring.archive_raw_messages(spark, odd_dir, str(tmp_path))
    expected = run_sql(
        odd_dir, "SELECT DISTINCT 'arrival_date=' || arrived_at::DATE FROM pos_messages"
    )[0].to_pylist()
    assert {path.name for path in tmp_path.glob("archive/arrival_date=*")} == set(
        expected
    )
