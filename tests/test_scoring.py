"""Test the scoring rules and how genuine payments update card state."""

import logging
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tillwatch import Limits
from tillwatch.operators.rules import filter_genuine
from tillwatch.operators.scoring import SCORING_COLUMNS, score_history
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.operators.walks import mark_accepted_chain
from tillwatch.plans.backlog import score_backlog
from tillwatch.sources.dataset import Dataset

PAYMENTS_SCHEMA = "seq long, card_id long, amount int, postcode int, event_ts timestamp"
PROFILES_SCHEMA = (
    "card_id long, score int, ucl int, last_postcode int, last_ts timestamp"
)

# (card_id, amount, postcode, second, status, reason). Postcodes 1 and 2 are 111.19 km apart, or 444.8 s at max speed.
SCORING_SCENARIO = [
    (1, 10, 1, 10, "FRAUD", "unknown_card"),
    (2, 999999, 3, 10, "GENUINE", "new_card"),
    (2, 10, 3, 20, "FRAUD", "low_score"),
    (3, 5000, 3, 1, "FRAUD", "low_score"),
    (4, 1000, 1, 10, "GENUINE", "passed"),
    (4, 1001, 1, 20, "FRAUD", "over_ucl"),
    (5, 10, 2, 444, "FRAUD", "too_fast"),
    (5, 10, 2, 445, "GENUINE", "passed"),
    (6, 10, 3, 100, "FRAUD", "too_fast"),
    (6, 10, 3, 200, "FRAUD", "too_fast"),
    (6, 10, 1, 300, "GENUINE", "passed"),
    (7, 10, 1, 0, "GENUINE", "passed"),
    (7, 10, 2, 0, "FRAUD", "too_fast"),
    (8, 10, 2, -1000, "GENUINE", "passed"),
    (8, 10, 1, -900, "FRAUD", "too_fast"),
    (9, -5, 1, 10, "GENUINE", "passed"),
    (10, 10, 9, 10, "UNSCORED", "unknown_postcode"),
    (11, 5000, 9, 10, "FRAUD", "over_ucl"),
    (12, 10, 1, 10, "UNSCORED", "bad_profile"),
    (13, 10, 0, 10, "GENUINE", "new_card"),
    (13, 10, 9, 10, "GENUINE", "new_card"),
    (13, 10, 0, 10, "FRAUD", "low_score"),
]


def make_timestamp(second: int) -> datetime:
    return datetime(2024, 2, 11) + timedelta(seconds=second)


def judge(spark, payments, limits=Limits()):
    """Score (card_id, amount, postcode, second) rows given in arrival order and return (status, reason) pairs."""
    default = (500, 1000, 1, make_timestamp(0))
    new_card = (0, 0, 0, None)
    overrides = {
        2: new_card,
        13: new_card,
        3: (199, *default[1:]),
        4: (200, *default[1:]),
        12: (500, None, 1, make_timestamp(0)),
    }
    profiles_df = spark.createDataFrame(
        [(card_id, *overrides.get(card_id, default)) for card_id in range(2, 14)],
        PROFILES_SCHEMA,
    )
    nearby_points = [(100 + i, i / 10_000, i / 10_000) for i in range(200)]
    points = [(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 0.0, 10.0), *nearby_points]
    postcodes_df = spark.createDataFrame(points, "postcode int, lat double, lon double")
    rows = [
        (seq, card_id, amount, postcode, make_timestamp(second))
        for seq, (card_id, amount, postcode, second) in enumerate(payments)
    ]
    verdicts_df = score_history(
        spark.createDataFrame(rows[::-1], PAYMENTS_SCHEMA),
        profiles_df,
        postcodes_df,
        limits,
    )
    return [
        (row.status, row.reason)
        for row in sorted(verdicts_df.collect(), key=lambda row: row.seq)
    ]


def test_each_rule_produces_expected_verdict(spark):
    assert judge(spark, [row[:4] for row in SCORING_SCENARIO]) == [
        row[4:] for row in SCORING_SCENARIO
    ]


def test_limits_are_configurable(spark):
    verdicts = judge(
        spark,
        [(3, 10, 1, 5), (5, 10, 2, 112), (6, 10, 2, 111)],
        Limits(min_score=100, max_speed=1),
    )
    assert [reason for _, reason in verdicts] == ["passed", "passed", "too_fast"]


def test_hot_card_state_carries_across_chunks_with_no_accepted_payments(strained):
    payments = [
        (5, 10, 3, 10_000),
        *[(5, 5000, 1, 10_001)] * 300,
        (5, 10, 1, 10_002),
        (5, 10, 3, 10_002),
    ]
    assert [reason for _, reason in judge(strained, payments)] == [
        "passed",
        *["over_ucl"] * 300,
        "too_fast",
        "passed",
    ]


def test_hot_card_alternating_between_two_locations_converges_in_few_passes(
    strained, caplog
):
    # The first payment moves the card to postcode 3. A chunk scored from the card's initial state instead
    # accepts the cloned card's payments near the original postcode.
    caplog.set_level(logging.INFO, "tillwatch")
    payments = [(5, 10, 3, 10_000)]
    payments += [
        (5, 10, postcode, second)
        for second in range(1, 129)
        for postcode in (3, 100 + second)
    ]
    assert [reason for _, reason in judge(strained, payments)] == [
        "passed",
        *["passed", "too_fast"] * 128,
    ]
    assert "walking 64 pieces" in caplog.messages[0] and 3 < len(caplog.messages) < 8


def test_non_genuine_payments_do_not_affect_card_state(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    genuine_df = filter_genuine(
        score_history(
            dataset.payments.select(*SCORING_COLUMNS),
            dataset.profiles,
            dataset.postcodes,
        )
    )
    assert_rows_equal(
        score_history(
            genuine_df.select(*SCORING_COLUMNS), dataset.profiles, dataset.postcodes
        ),
        genuine_df,
    )


@settings(deadline=None, database=None)
@given(
    size=st.integers(1, 600),
    rate=st.sampled_from([0, 0.002, 0.05, 0.5, 0.95, 1]),
    seed=st.integers(0, 999),
)
def test_accepted_chain_matches_sequential_implementation(size, rate, seed):
    accepts = np.random.default_rng(seed).random((size, size)) < rate
    chain = [0]
    for item in range(1, size):
        if accepts[chain[-1], item]:
            chain.append(item)
    assert (
        np.flatnonzero(
            mark_accepted_chain(size, lambda last, item: accepts[last, item])
        ).tolist()
        == chain
    )


@pytest.mark.parametrize("partitions", [50, 200])
def test_hot_card_requires_three_scans_and_few_passes(
    spark, data_dir, partitions, monkeypatch, caplog
):
    input_dir = str(Path(data_dir).with_name("sf0.1"))
    unsplit_df = score_backlog(spark, input_dir)
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    backlog_df = Dataset(session, input_dir).backlog
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        Dataset, "backlog", backlog_df.mapInArrow(count_rows, backlog_df.schema)
    )
    caplog.set_level(logging.INFO, "tillwatch")
    assert_rows_equal(score_backlog(session, input_dir), unsplit_df)
    assert rows_scanned.value == 3 * backlog_df.count()
    assert 1 < len(caplog.messages) <= 3
