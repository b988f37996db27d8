"""Maintenance jobs for the ledger and the card table.

``out_dir`` is the path of a store. A job uses the store's table if it has been loaded, and otherwise falls back to
the input table with any upserts applied on top. The previous version stays readable until the new one is complete.
The backlog is always scored against the input card table, so that reruns are idempotent. A job is rejected while
another writer, such as live screening, is writing to the store.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics.exposure import compute_monthly_totals
from tillwatch.config import ControlChart, Limits
from tillwatch.functions.text import parse_integer
from tillwatch.operators import cards, ledger
from tillwatch.operators.control_limits import rebuild_cards, refresh_limits
from tillwatch.operators.repair import build_repair_writes
from tillwatch.operators.reversals import build_corrected_cards, build_reversal_entries
from tillwatch.plans.backlog import compute_backlog_verdicts, process_backlog
from tillwatch.sources.dataset import Dataset
from tillwatch.storage.files import run_concurrently
from tillwatch.storage.scratch import materialize, resolve_output_path
from tillwatch.storage.store import Store, writing_to
from tillwatch.storage.tables import PartitionedTable


def upsert_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Upsert the backlog's GENUINE and FRAUD verdicts into the ledger, using last-write-wins per key."""
    data = Dataset(spark, data_dir)

    def write_verdicts() -> None:
        verdicts = compute_backlog_verdicts(
            data, limits, "member_id", "pos_id", "transaction_dt"
        )
        store.ledger.upsert(ledger.verdicts_to_ledger_entries(verdicts), order="seq")

    with writing_to(spark, out_dir) as store:
        run_concurrently(spark, lambda: store.ledger.load(data.ledger), write_verdicts)
    return store.ledger.read()


def upsert_card_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Upsert each card's last genuine location and date from the backlog into the card table."""
    data = Dataset(spark, data_dir)
    with writing_to(spark, out_dir) as store:
        verdicts = compute_backlog_verdicts(data, limits, "transaction_dt")
        return store.cards.replace(
            cards.upsert_card_state(store.cards.read(data.cards), verdicts)
        )


def refresh_control_limits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chart: ControlChart = ControlChart(),
) -> DataFrame:
    """Recompute and store each card's control limit from its latest genuine amounts; return old and new limits."""
    data = Dataset(spark, data_dir)
    with writing_to(spark, out_dir) as store:
        refreshed = refresh_limits(
            store.cards.read(data.cards), store.ledger.read(data.ledger), chart
        )
        stored = store.cards.replace(refreshed, notes=["n_used", "old_ucl"])
    return stored.select(
        "card_id", "n_used", "old_ucl", parse_integer(F.col("ucl")).alias("ucl")
    )


def build_card_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chart: ControlChart = ControlChart(),
) -> DataFrame:
    """Build and store the card table from the ledger and the score feed, for an initial load or recovery."""
    data = Dataset(spark, data_dir)
    with writing_to(spark, out_dir) as store:
        return cards.parse_profiles(
            store.cards.replace(
                rebuild_cards(store.ledger.read(data.ledger), data.puts, chart)
            )
        )


def merge_profile_puts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge upstream writes into the card table: update cells, delete cells and insert new cards."""
    data = Dataset(spark, data_dir)
    with writing_to(spark, out_dir) as store:
        return store.cards.replace(
            cards.merge_writes(
                store.cards.read(data.cards), cards.profile_writes(data.puts)
            )
        )


def repair_card_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chart: ControlChart = ControlChart(),
) -> DataFrame:
    """Repair cells that leave a card unscored, using the ledger and the score feed; return the cells written."""
    data = Dataset(spark, data_dir)
    with writing_to(spark, out_dir) as store:
        card_table = store.cards.read(data.cards)
        entries = store.ledger.read(data.ledger)
        repairs = materialize(
            build_repair_writes(card_table, entries, data.puts, data.postcodes, chart)
        )
        store.cards.replace(cards.merge_writes(card_table, repairs, order=()))
    return repairs


def apply_chargebacks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    chart: ControlChart = ControlChart(),
) -> DataFrame:
    """Mark approved payments with chargebacks as FRAUD and exclude them from each card's limit and last location.

    The backlog is first processed into the store if needed. Returns the cards corrected by this run, which is empty
    if the same chargebacks were already applied. The ledger is written last, so a run that fails before that write
    is redone in full on retry.
    """
    data = Dataset(spark, data_dir)
    with writing_to(spark, out_dir) as store:
        process_backlog(data, store.initialise(data.cards, data.ledger), limits)
        entries = store.ledger.read_in_place(materialize(store.ledger.repeated_keys()))
        reversals = materialize(
            build_reversal_entries(entries, data.payments, data.chargebacks)
        )
        corrected = materialize(
            build_corrected_cards(
                store.cards.read(), entries, reversals, data.cards, chart
            )
        )
        if not reversals.isEmpty():
            store.cards.upsert(corrected.filter("is_stored"))
            store.ledger.upsert(reversals)
    profiles = cards.parse_profiles(
        corrected, "n_reversed", "reversed_amount", "rolled_back"
    )
    return profiles.select(
        "card_id",
        "n_reversed",
        "reversed_amount",
        "ucl",
        "rolled_back",
        "last_postcode",
        "last_ts",
    )


def publish_ledger_by_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the ledger to ``ledger_by_month``, partitioned by month, and return its control totals.

    If ``months`` (yyyy-MM) is given, only those partitions are overwritten. The store's own tables are only read,
    so this job can run concurrently with live screening.
    """
    store = Store(spark, resolve_output_path(spark, out_dir))
    entries = ledger.with_month(store.ledger.read(Dataset(spark, data_dir).ledger))
    table = PartitionedTable(
        spark, f"{store.path}/ledger_by_month", entries.schema, "txn_month"
    )
    table.publish(
        entries.filter(F.col("txn_month").isin(*months)) if months else entries
    )
    return compute_monthly_totals(table.read())
