"""Test that physical plans use operators that scale to large inputs."""

import re

import pytest

from tillwatch import Limits
from tillwatch.operators.decode import decode_payments
from tillwatch.plans import backlog, quality, reports, tuning
from tillwatch.sources import postcodes
from tillwatch.sources.dataset import Dataset


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled and untruncated plan output."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scoring_shuffles_payments_once_and_broadcasts_only_postcodes(
    large, data_dir, plan
):
    plan_text = plan(
        backlog.compute_backlog_verdicts(Dataset(large, data_dir), Limits())
    )
    assert (
        plan_text.count("Exchange hashpartitioning(card_id")
        == plan_text.count("MapInArrow")
        == 1
    )
    joins = sorted(re.findall(r"(\w+Join) \[([a-z_]+)", plan_text))
    assert joins == [
        ("BroadcastHashJoin", "last_postcode"),
        ("BroadcastHashJoin", "postcode"),
    ]


def test_large_postcode_file_is_not_broadcast(large, data_dir, plan, monkeypatch):
    monkeypatch.setattr(postcodes, "MAX_BROADCAST_BYTES", 1000)
    assert "Broadcast" not in plan(
        backlog.compute_backlog_verdicts(Dataset(large, data_dir), Limits())
    )


def test_decoding_parses_each_message_once_without_a_shuffle(large, data_dir, plan):
    plan_text = plan(
        decode_payments(Dataset(large, data_dir).messages).where("amount > 0")
    )
    assert plan_text.count("from_json(") == 1 and "Exchange" not in plan_text


def test_latest_rows_use_partial_window_limit_and_filter_pushdown(
    large, data_dir, plan
):
    plan_text = plan(quality.reconcile_card_state(large, data_dir))
    assert re.search(r"WindowGroupLimit \[card_id.*Partial", plan_text)
    assert "EqualTo(status,GENUINE)" in plan_text and "pos_id" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        backlog.classify_on_snapshot,
        backlog.fraud_history_flags,
        backlog.profile_as_of_arrival,
        reports.travel_legs,
        reports.card_velocity,
        quality.terminal_location_conflicts,
        tuning.control_limit_backtest,
    ],
)
def test_job_without_sequential_state_avoids_python_udfs_and_cross_joins(
    large, data_dir, plan, job
):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plan(job(large, data_dir))
    )


@pytest.mark.parametrize(
    "job",
    [reports.late_arrival_verdicts, reports.card_state_history, reports.fraud_streaks],
)
def test_per_card_report_computes_running_totals_in_scoring_pass(
    large, data_dir, plan, job
):
    plan_text = plan(job(large, data_dir))
    assert (
        plan_text.count("MapInArrow")
        == len(re.findall(r"Sort \[card_id", plan_text))
        == 1
    )
    assert not re.search(r"Window \[[^\n]*card_id|scratch", plan_text)
