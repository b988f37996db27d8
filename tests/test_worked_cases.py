"""Job tests on small synthetic datasets with hand-calculated expected results."""

from datetime import timedelta
from unittest.mock import patch

from tests.odd_tables import (
    POSTCODE_LINES,
    RECENT,
    START,
    format_timestamp,
    make_payment_fields,
    write_tables,
)
from tillwatch import schemas
from tillwatch.operators.keyed import latest_per_key
from tillwatch.plans import quality, reports, upkeep

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
VALID_PROFILE = ("500", "1000", "1", RECENT)


def tables(data_dir, cards, payments=(), ledger=(), puts=(), reported=()) -> str:
    """Write the input tables to ``data_dir`` and return its path.

    Payments are (card, amount, postcode, time, terminal) tuples that arrive at ``START``.
    Ledger entries have the same fields, preceded by a status.
    """
    entries = [
        make_payment_fields(*entry) | {"status": status, "ledger_key": repr(entry)}
        for status, *entry in ledger
    ]
    backlog = [
        make_payment_fields(*payment) | {"seq": seq, "arrived_at": START}
        for seq, payment in enumerate(payments)
    ]
    rows_by_table = {
        "card_lookup": [
            dict(zip(schemas.CARDS_SCHEMA.names, (card_id, *profile)))
            for card_id, profile in cards.items()
        ],
        "card_txns": backlog,
        "txn_ledger": entries,
        "lookup_puts": [
            dict(zip(schemas.PUTS_SCHEMA.names, (put_id, *put, START)))
            for put_id, put in enumerate(puts)
        ],
        "chargebacks": [
            {"report_id": n, "txn_seq": seq, "reported_at": START}
            for n, seq in enumerate(reported)
        ],
        "postcode_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(POSTCODE_LINES)
        ],
    }
    return write_tables(data_dir, rows_by_table)


def test_repair_backfills_only_invalid_profile_fields_from_history(spark, tmp_path):
    cards = {
        1: VALID_PROFILE,
        2: ("junk", None, "9", RECENT),
        3: ("0", "0", "0", None),
        4: (None, "1000", "1", RECENT),
    }
    ledger = [
        ("GENUINE", 1, 50, 2, START),
        ("GENUINE", 2, 100, 2, START),
        ("GENUINE", 2, 300, 9, START + HOUR),
        ("FRAUD", 2, 9000, 3, START + DAY),
    ]
    puts = [
        (2, "cf1", "score", "0640"),
        (2, "cf1", "score", "n/a"),
        (3, "cf1", "score", "700"),
    ]
    # The mean is 200 and the standard deviation is 100. Postcode 9 is unknown, so the last location
    # falls back to the previous entry.
    assert sorted(
        upkeep.repair_card_profiles(
            spark, tables(tmp_path, cards, ledger=ledger, puts=puts)
        ).collect()
    ) == [
        (2, "postcode", "2"),
        (2, "score", "640"),
        (2, "transaction_dt", format_timestamp(START)),
        (2, "ucl", "500"),
    ]


def test_clock_skew_is_flagged_only_beyond_five_minutes_ahead_or_one_year_behind(
    spark, tmp_path
):
    max_ts = START + timedelta(minutes=5)
    min_ts = START - 365 * DAY
    one_second = timedelta(seconds=1)
    payments = [
        (1, 10, 1, max_ts, 1),
        (1, 10, 1, min_ts, 1),
        (1, 10, 1, max_ts + one_second, 2),
        (1, 10, 1, START, 2),
    ]
    payments += [(1, 5000, 1, min_ts - one_second, 3)]
    faults = quality.terminal_clock_faults(
        spark, tables(tmp_path, {1: VALID_PROFILE}, payments)
    )
    assert sorted(faults.collect()) == [
        (2, 2, 1, 0, 1, 301),
        (3, 1, 0, 1, 0, 365 * 86_400 + 1),
    ]


def test_charged_back_payments_are_excluded_from_control_limit_and_last_location(
    spark, tmp_path
):
    payments = [
        (1, 100, 1, START),
        (1, 300, 2, START + HOUR),
        (1, 900, 3, START + DAY),
        (2, 700, 3, START),
    ]
    payments += [(3, 800, 2, START), (3, 40, 3, START + DAY), (4, 5000, 1, START)]
    data_dir = tables(
        tmp_path,
        dict.fromkeys(range(1, 5), VALID_PROFILE),
        payments,
        reported=[2, 2, 3, 4, 6],
    )
    corrected = upkeep.apply_chargebacks(spark, data_dir).drop("last_ts")
    assert sorted(corrected.collect()) == [
        (1, 1, 900, 500, True, 2),
        (2, 1, 700, 1000, True, 1),
        (3, 1, 800, 40, False, 3),
    ]


def test_apply_chargebacks_does_not_shuffle_entries_written_once(spark, tmp_path):
    payments = [(1, 100, 1, START + i * HOUR) for i in range(200)]
    data_dir = tables(
        tmp_path, {1: VALID_PROFILE}, [*payments, payments[-1]], reported=[7, 199]
    )
    with patch(
        "tillwatch.storage.tables.latest_per_key", wraps=latest_per_key
    ) as dedup_spy:
        corrected = upkeep.apply_chargebacks(spark, data_dir).drop("last_ts")
    assert corrected.collect() == [(1, 2, 200, 100, True, 1)]
    assert {
        call.args[0].count()
        for call in dedup_spy.call_args_list
        if call.args[1] == ["ledger_key"]
    } == {2}


def test_reports_capture_fraud_streak_late_arrival_and_state_history(spark, tmp_path):
    # Expected verdicts, in order: passed, over the limit (three payments), unscored,
    # passed (despite being two hours behind the latest event time), too fast.
    payments = [
        (1, 10, 2, START),
        *[(1, 2000, postcode, START + HOUR) for postcode in (1, 1, 2)],
    ]
    payments += [
        (1, 10, 9, START + HOUR),
        (1, 10, 1, START - HOUR),
        (1, 10, 6, START + HOUR),
    ]
    data_dir = tables(tmp_path, {1: VALID_PROFILE}, payments)
    assert reports.fraud_streaks(spark, data_dir).collect() == [
        (1, 1, 3, 3, 6000, 2, False)
    ]
    late_verdicts = reports.late_arrival_verdicts(spark, data_dir).drop("event_ts")
    assert late_verdicts.collect() == [(5, 1, "GENUINE", "passed", 7200, True)]
    history = reports.card_state_history(spark, data_dir).drop("last_ts")
    assert sorted(history.collect()) == [(1, 1, 0, 5, 2, 3), (1, 2, 5, None, 1, 1)]
