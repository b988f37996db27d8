"""Test that jobs resumed after a failure produce the same tables as uninterrupted runs."""

import logging
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tillwatch.operators.cards import parse_profiles
from tillwatch.plans import backlog, live, sql, upkeep
from tillwatch.storage.files import Location
from tillwatch.storage.store import Store


@contextmanager
def power_cut_before(table: str, label: str):
    """Simulate a crash after a write's data is on disk but before its commit marker is created."""
    original_create_marker = Location.create_marker

    def create_marker_or_fail(location):
        if f"/{table}/" in location.path and location.path.endswith(label):
            raise OSError("power cut")
        original_create_marker(location)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="power cut"
    ):
        patch.setattr(Location, "create_marker", create_marker_or_fail)
        yield


def test_backlog_scoring_resumes_from_first_uncommitted_slice(spark, odd_dir, tmp_path):
    with power_cut_before("cards", "slice-2"):
        backlog.score_backlog_in_slices(spark, odd_dir, str(tmp_path), slices=4)
    verdicts_df = backlog.score_backlog_in_slices(spark, odd_dir, str(tmp_path))

    assert_rows_equal(
        verdicts_df.drop("slice_no"),
        run_sql(odd_dir, "SELECT seq, card_id, status, reason FROM @verdicts"),
    )
    assert_matches_sql(
        Store(spark, str(tmp_path)).cards.read(), odd_dir, "upsert_card_state"
    )
    slice_numbers = [row.slice_no for row in verdicts_df.orderBy("seq").collect()]
    assert slice_numbers == sorted(slice_numbers) and set(slice_numbers) == {1, 2, 3, 4}
    assert len(list((tmp_path / "journals/slices/verdicts").glob("0*"))) == 4


def test_catch_up_skips_completed_stages(spark, odd_dir, tmp_path):
    for table, label in [("ledger", "backlog"), ("cards", "screening.0_1")]:
        with power_cut_before(table, label):
            live.catch_up_refresh_and_screen(spark, odd_dir, str(tmp_path))
    verdicts_df = live.catch_up_refresh_and_screen(spark, odd_dir, str(tmp_path))
    assert_matches_sql(verdicts_df, odd_dir, "catch_up_refresh_and_screen")
    labels = [
        marker.name.split(".", 2)[2]
        for marker in sorted((tmp_path / "cards").glob("_0*"))
    ]
    assert labels == ["initial", "backlog", "refresh", "screening.0", "screening.0_1"]


def test_recovery_drill_crashes_and_retries_failed_batch(spark, odd_dir, caplog):
    caplog.set_level(logging.INFO, "tillwatch")
    live.resume_screening_after_stop(spark, odd_dir)
    log_messages = [
        message
        for name, _, message in caplog.record_tuples
        if name.startswith("tillwatch")
    ]
    steps = [message.partition(":")[0].partition(" has")[0] for message in log_messages]
    assert steps == [
        "batch drill.0",
        "batch drill.1",
        "the drill's crash",
        "batch drill.1",
        "batch drill.2",
    ]


def test_resends_are_deduplicated_across_a_crash(spark, odd_dir, tmp_path):
    with power_cut_before("verdicts", "without-resends.0_1"):
        live.screen_without_resends(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        live.screen_without_resends(spark, odd_dir, str(tmp_path)),
        odd_dir,
        "screen_without_resends",
    )


def test_apply_chargebacks_is_idempotent_across_reruns_and_crashes(
    spark, odd_dir, tmp_path
):
    with power_cut_before("ledger", ".00000003"):
        upkeep.apply_chargebacks(spark, odd_dir, str(tmp_path))
    corrected_df = upkeep.apply_chargebacks(spark, odd_dir, str(tmp_path)).drop(
        "rolled_back"
    )
    expected = run_sql(odd_dir, sql.load_statement("apply_chargebacks")).drop_columns(
        "rolled_back"
    )
    assert_rows_equal(corrected_df, expected)

    store = Store(spark, str(tmp_path))
    stored_df = (
        parse_profiles(store.cards.read())
        .join(corrected_df, "card_id", "left_semi")
        .drop("score")
    )
    assert_rows_equal(stored_df, expected.select(stored_df.columns))
    fraud_count = run_sql(
        odd_dir,
        "WITH judged AS @verdicts SELECT * FROM @ledger_after WHERE status = 'FRAUD'",
    ).num_rows
    reversal_count = sum(expected["n_reversed"].to_pylist())
    assert (
        reversal_count
        and store.ledger.read().filter("status = 'FRAUD'").count()
        == fraud_count + reversal_count
    )
    assert upkeep.apply_chargebacks(spark, odd_dir, str(tmp_path)).isEmpty()
    for before, after in zip(store.tables, Store(spark, str(tmp_path)).tables):
        assert before.labels() == after.labels()
