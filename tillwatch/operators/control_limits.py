"""Upper control limits: the mean of a card's genuine amounts plus a multiple of their standard deviation."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tillwatch.config import ControlChart
from tillwatch.functions.control import floored_limit, square
from tillwatch.functions.text import parse_integer
from tillwatch.operators.cards import PUT_ORDER, profile_writes
from tillwatch.operators.keyed import latest_per_key
from tillwatch.operators.ledger import (
    LEDGER_ORDER,
    get_genuine_history,
    get_latest_genuine_entries,
)
from tillwatch.operators.ordered import with_lookback

# Cards are hashed into this many buckets to bound the size of the broadcast table of window starts.
START_SLOTS = 2**22


def recent_entries(
    history: DataFrame, chart: ControlChart = ControlChart()
) -> DataFrame:
    """Return each card's latest ``chart.window`` entries by event time, breaking ties by ledger key."""
    return latest_per_key(
        history.select("card_id", *LEDGER_ORDER, "amount"),
        ["card_id"],
        LEDGER_ORDER,
        chart.window,
    )


def window_limit(chart: ControlChart) -> Column:
    """Aggregate a window's amounts into its limit. Amounts are integers, so rounding down never changes a verdict."""
    return floored_limit(
        F.count("amount"), F.sum("amount"), F.sum(square(F.col("amount"))), chart.factor
    )


def collect_window_entries() -> Column:
    """Collect a window's entries (at most ``chart.window``) into an array, oldest first."""
    return F.array_sort(F.collect_list(F.struct(*LEDGER_ORDER, "amount")))


def window_start(chart: ControlChart) -> Column:
    """Aggregate a window into its earliest event time in epoch seconds, or null if the window is not full."""
    return F.when(
        F.count("*") == chart.window, F.min(F.unix_seconds("event_ts"))
    ).alias("window_start")


def filter_entries_since(ledger: DataFrame, window_starts: DataFrame) -> DataFrame:
    """Return the given cards' genuine entries at or after their ``window_start``, or all of them if it is null.

    The ledger is not shuffled. Cards in the same hash bucket share its earliest start, so the result may
    include extra entries.
    """
    bucket = F.pmod(
        F.xxhash64(F.col("card_id").cast("long")), F.lit(START_SLOTS)
    ).alias("slot")
    bucket_starts = window_starts.groupBy(bucket).agg(
        F.min(F.coalesce("window_start", F.lit(-(2**63)))).alias("earliest")
    )
    history = get_genuine_history(
        ledger.select("*", bucket).join(F.broadcast(bucket_starts), "slot")
    )
    return history.filter(F.unix_seconds("event_ts") >= F.col("earliest")).select(
        *ledger.columns
    )


def compute_control_limits(
    ledger: DataFrame, chart: ControlChart = ControlChart(), *extra_aggs: Column
) -> DataFrame:
    """Compute the current ``ucl`` and the number of entries used for each card with genuine history.

    ``extra_aggs`` are additional aggregates over the card's window.
    """
    windows = recent_entries(get_genuine_history(ledger), chart).groupBy("card_id")
    return windows.agg(
        F.count("*").cast("int").alias("n_used"),
        window_limit(chart).alias("ucl"),
        *extra_aggs
    )


def with_recent_amounts(
    profiles: DataFrame, ledger: DataFrame, chart: ControlChart = ControlChart()
) -> DataFrame:
    """Add ``recent_amounts``: the amounts in the card's current window, oldest first, or null if it has no history."""
    windows = recent_entries(get_genuine_history(ledger), chart).groupBy("card_id")
    return profiles.join(
        windows.agg(collect_window_entries()["amount"].alias("recent_amounts")),
        "card_id",
        "left",
    )


def refresh_limits(
    cards: DataFrame,
    ledger: DataFrame,
    chart: ControlChart = ControlChart(),
    *extra_aggs: Column
) -> DataFrame:
    """Recompute ``ucl`` in the card table, and add ``n_used``, a numeric ``old_ucl`` and the window's ``extra_aggs``.

    Cards without genuine history keep their existing limit, and no cards are inserted.
    """
    limits = compute_control_limits(ledger, chart, *extra_aggs).withColumnRenamed(
        "ucl", "new_ucl"
    )
    column_updates = {
        "ucl": F.coalesce(F.col("new_ucl").cast("string"), "ucl"),
        "n_used": F.coalesce("n_used", F.lit(0)),
        "old_ucl": parse_integer(F.col("ucl")),
    }
    return (
        cards.join(limits, "card_id", "left")
        .withColumns(column_updates)
        .drop("new_ucl")
    )


def compute_moving_limits(
    ledger: DataFrame, chart: ControlChart = ControlChart()
) -> DataFrame:
    """Compute the mean, standard deviation and unrounded limit over the window ending at each genuine entry."""

    def build_moving_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - chart.window, 0)
        return {
            "n_used": F.count("amount").over(frame).cast("int"),
            "moving_avg": F.avg("amount").over(frame),
            "moving_sd": F.stddev_pop("amount").over(frame),
        }

    history = get_genuine_history(ledger).select(
        "ledger_key", "card_id", "event_ts", "amount"
    )
    moving_stats = with_lookback(
        history, "card_id", LEDGER_ORDER, chart.window - 1, build_moving_stats
    )
    return moving_stats.withColumn(
        "ucl", F.col("moving_avg") + chart.factor * F.col("moving_sd")
    ).drop("event_ts", "amount")


def rebuild_cards(
    ledger: DataFrame, puts: DataFrame, chart: ControlChart = ControlChart()
) -> DataFrame:
    """Rebuild the card table from the ledger and the put log alone.

    Includes every card with genuine history or a put. Missing numeric values default to 0, so a card with
    neither a score nor history is treated as new.
    """
    score_writes = profile_writes(puts).filter(F.col("cell") == "score")
    scores = latest_per_key(score_writes, ["card_id"], PUT_ORDER).select(
        "card_id", parse_integer(F.col("cell_value")).alias("score")
    )
    cards_from_puts = puts.select("card_id").distinct().join(scores, "card_id", "left")
    cards_from_ledger = compute_control_limits(ledger, chart).join(
        get_latest_genuine_entries(ledger), "card_id", "left"
    )
    numeric_cols = [
        F.coalesce(name, F.lit(0)).cast("string").alias(name)
        for name in ("score", "ucl", "postcode")
    ]
    return cards_from_puts.join(cards_from_ledger, "card_id", "full").select(
        "card_id", *numeric_cols, "transaction_dt"
    )
