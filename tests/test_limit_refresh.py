"""Test consecutive control limit refreshes on a single store. All cards and ledger entries are synthetic."""

from datetime import timedelta
from itertools import count
from unittest.mock import patch

from tests.odd_tables import START, format_timestamp
from tillwatch import ControlChart, schemas
from tillwatch.operators import control_limits
from tillwatch.storage.store import Store
from tillwatch.streaming.extensions import Batch, NightlyRefreshExtension


def make_ledger_entry(
    key: str, card_id: int, minute: int, amount: int, status: str = "GENUINE"
) -> tuple:
    return (
        key,
        1,
        format_timestamp(START + timedelta(minutes=minute)),
        amount,
        card_id,
        1,
        1,
        status,
    )


def test_incremental_refresh_ranks_only_windows_that_may_have_changed(spark, tmp_path):
    def make_df(schema, *rows):
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)

    def run_refresh() -> tuple[int, list[int]]:
        """Run the next nightly refresh and return the number of entries ranked and the resulting limits."""
        messages_df = make_df(
            "arrived_at timestamp", (START + timedelta(days=next(days)),)
        )
        with patch.object(control_limits, "recent_entries", spy_recent_entries):
            extension.before(
                Batch("batch", schemas.TIME_ORDER, 1, messages_df, None, None)
            )
        return ranked_counts.pop(), [
            int(card.ucl) for card in sorted(store.cards.read().collect())
        ]

    def spy_recent_entries(history, chart, original=control_limits.recent_entries):
        ranked_counts.append(history.count())
        return original(history, chart)

    cards = [(card_id, "500", "1", "1", None) for card_id in range(6)]
    history = [
        make_ledger_entry(f"{card_id}-{minute}", card_id, minute, minute * 10)
        for card_id in range(6)
        for minute in range(20)
    ]
    store = Store(spark, str(tmp_path)).initialise(
        make_df(schemas.CARDS_SCHEMA, *cards[:5]),
        make_df(schemas.LEDGER_SCHEMA, *history),
    )
    extension = NightlyRefreshExtension(
        store, "tills", ControlChart(window=2, factor=0)
    )
    days = count(1)
    ranked_counts = []
    assert run_refresh() == (120, [185] * 5)

    # Card 0 gets a new payment, card 1's latest entry becomes FRAUD, card 2's payment is rejected when resent,
    # card 3's row is rewritten and card 5 is inserted.
    updates = (
        make_ledger_entry("new", 0, 30, 410),
        make_ledger_entry("1-19", 1, 19, 190, "FRAUD"),
        make_ledger_entry("resent", 2, 30, 900),
    )
    store.ledger.upsert(make_df(schemas.LEDGER_SCHEMA, *updates))
    store.ledger.upsert(
        make_df(schemas.LEDGER_SCHEMA, make_ledger_entry("resent", 2, 30, 900, "FRAUD"))
    )
    store.cards.upsert(make_df(schemas.CARDS_SCHEMA, cards[3], cards[5]))
    assert run_refresh() == (3 + 19 + 2 + 2 + 20, [300, 175, 185, 185, 185, 185])

    # Card 4 overwrites card 0's payment under the same ledger key, and compaction removes the superseded row.
    store.ledger.upsert(
        make_df(schemas.LEDGER_SCHEMA, make_ledger_entry("new", 4, 30, 410))
    )
    with patch("tillwatch.storage.tables.PARTS_PER_MERGE", 3):
        store.ledger.tidy()
    assert run_refresh() == (20 + 3, [185, 175, 185, 185, 300, 185])
