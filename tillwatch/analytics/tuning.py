"""Threshold sweeps, control chart backtests and amount drift detection."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.config import Limits
from tillwatch.functions.aggregates import sum_if
from tillwatch.functions.control import exceeds_limit, square
from tillwatch.operators.enrich import geocode, join_known_states, with_elapsed
from tillwatch.operators.ledger import LEDGER_ORDER
from tillwatch.operators.ordered import drop_overlap_rows, add_overlap_rows
from tillwatch.operators.payments import filter_valid_dates
from tillwatch.operators.recurrence import with_running_state
from tillwatch.operators.rules import (
    filter_genuine_or_fraud,
    first_matching_reason,
    is_fraud,
    is_genuine,
    reason_to_status,
)
from tillwatch.operators.scoring import SCORING_COLUMNS, build_initial_states
from tillwatch.operators.skew import CHUNK_COL
from tillwatch.operators.walks import LAST_USE_COLUMNS, TravelUpdater
from tillwatch.schemas import FRAUD, GENUINE, SEQ_ORDER, UNSCORED

# Inclusive lower bound of each bin after the first, which holds zero and negative amounts.
AMOUNT_BIN_EDGES = (1, 100, 1_000, 10_000, 100_000)


def sweep_limits(
    payments: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    min_scores: Sequence[int] = (150, 200, 250),
    speeds_kmh: Sequence[int] = (450, 900, 1800),
    baseline: Limits = Limits(),
) -> DataFrame:
    """Aggregate verdicts for each pair of score and speed limits, counting status changes from ``baseline``."""
    grid = list(product(min_scores, speeds_kmh))
    settings = [Limits(min_score, speed / 3600) for min_score, speed in grid]
    reason_totals = (
        _compute_reasons_per_setting(
            payments, profiles, postcodes, [*settings, baseline]
        )
        .groupBy("reasons")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    )
    baseline_status = reason_to_status(F.col("reasons")[len(settings)])

    def summarize_setting(index: int, min_score: int, speed: int) -> Column:
        reason = F.col("reasons")[index]
        status = reason_to_status(reason)
        return F.struct(
            F.lit(min_score).alias("min_score"),
            F.lit(speed).alias("max_speed_kmh"),
            sum_if(status == GENUINE, "n").alias("n_genuine"),
            sum_if(status == FRAUD, "n").alias("n_fraud"),
            sum_if(status == UNSCORED, "n").alias("n_unscored"),
            sum_if(reason == "low_score", "n").alias("n_low_score"),
            sum_if(reason == "too_fast", "n").alias("n_too_fast"),
            sum_if(status == FRAUD, "amount").alias("fraud_amount"),
            sum_if(status != baseline_status, "n").alias("n_changed"),
        )

    report = F.array(
        *(summarize_setting(index, *setting) for index, setting in enumerate(grid))
    )
    return reason_totals.agg(report.alias("report")).select(F.inline("report"))


def _compute_reasons_per_setting(
    payments: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    settings: Sequence[Limits],
) -> DataFrame:
    """Return each payment's ``amount`` and its ``reasons``, one per setting, using a single shuffle.

    A positive score limit either locks a card out permanently or never does, so settings with the same
    speed limit can share one running state, computed with the lowest score limit.
    """
    lowest_min_score = min(setting.min_score for setting in settings)
    if lowest_min_score < 1:
        raise ValueError("score limits in a sweep must be positive")
    speeds = sorted({setting.max_speed for setting in settings})
    updaters = [
        TravelUpdater(Limits(lowest_min_score, speed), f"_{index}")
        for index, speed in enumerate(speeds)
    ]
    state_cols = {
        name + updater.suffix: F.col(name)
        for updater in updaters
        for name in LAST_USE_COLUMNS
    }
    initial_states = (
        build_initial_states(profiles, postcodes)
        .withColumns(state_cols)
        .drop(*LAST_USE_COLUMNS)
    )
    df = with_running_state(
        geocode(payments.select(*SCORING_COLUMNS), postcodes),
        initial_states,
        "card_id",
        SEQ_ORDER,
        updaters,
    )
    for updater in updaters:
        last_use_cols = {
            name: F.col(name + updater.suffix)
            for name in ("last_postcode", "last_ts", "distance_km")
        }
        enriched = with_elapsed(df.withColumns(last_use_cols))
        df = enriched.withColumns(
            {
                f"reason_{index}": first_matching_reason(setting)
                for index, setting in enumerate(settings)
                if setting.max_speed == updater.limits.max_speed
            }
        )
    return df.select(
        "amount",
        F.array(*(f"reason_{index}" for index in range(len(settings)))).alias(
            "reasons"
        ),
    )


def backtest_charts(
    ledger: DataFrame,
    window_sizes: Sequence[int] = (5, 10, 20),
    factors: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count the GENUINE and FRAUD ledger entries that each control chart would have declined.

    An entry is tested only if a full window of genuine entries precedes it, and is excluded from its own limit.
    """
    window_stats = _with_preceding_window_stats(ledger, window_sizes)

    def summarize_chart(size: int, factor: int) -> Column:
        has_full_window = F.col("before.n") >= size
        total = F.col(f"before.total_{size}")
        sum_squares = F.col(f"before.squares_{size}")
        is_breach = has_full_window & exceeds_limit(
            F.col("amount").cast("long"), F.lit(size), total, sum_squares, factor
        )
        return F.struct(
            F.lit(size).alias("window_size"),
            F.lit(factor).alias("factor"),
            F.count_if(is_genuine() & has_full_window).alias("genuine_tested"),
            F.count_if(is_genuine() & is_breach).alias("genuine_breaches"),
            F.count_if(is_fraud() & has_full_window).alias("fraud_tested"),
            F.count_if(is_fraud() & is_breach).alias("fraud_breaches"),
        )

    report = F.array(
        *(
            summarize_chart(size, factor)
            for size, factor in product(window_sizes, factors)
        )
    )
    return window_stats.agg(report.alias("report")).select(F.inline("report"))


def _with_preceding_window_stats(
    ledger: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Add a ``before`` struct with the count and rolling sums of the card's preceding genuine amounts.

    Only GENUINE and FRAUD entries with a card ID and a valid date are returned.
    """
    scored = filter_valid_dates(
        filter_genuine_or_fraud(ledger).filter(F.isnotnull("card_id"))
    )
    entries = scored.select("card_id", *LEDGER_ORDER, "amount", "status")
    padded = add_overlap_rows(
        entries, "card_id", LEDGER_ORDER, max(window_sizes), only=is_genuine()
    )
    card_window = Window.partitionBy("card_id", CHUNK_COL).orderBy(*LEDGER_ORDER)
    status_window = Window.partitionBy("card_id", CHUNK_COL, "status").orderBy(
        *LEDGER_ORDER
    )
    sum_inputs = {
        "n": F.lit(1),
        "total": F.col("amount"),
        "squares": square(F.col("amount")),
    }
    cumulative_window = status_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = padded.repartition("card_id", CHUNK_COL).withColumns(
        {name: F.sum(expr).over(cumulative_window) for name, expr in sum_inputs.items()}
    )
    rolling_sums = [
        (F.col(name) - F.lag(name, size, 0).over(status_window)).alias(f"{name}_{size}")
        for name, size in product(("total", "squares"), window_sizes)
    ]
    window_stats = running_totals.withColumn(
        "after", F.when(is_genuine(), F.struct("n", *rolling_sums))
    )
    preceding_stats = F.last("after", ignorenulls=True).over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return drop_overlap_rows(window_stats.withColumn("before", preceding_stats))


def compute_amount_drift(
    ledger: DataFrame, backlog: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Compute the population stability index (PSI) of backlog against ledger amounts per geographic state.

    Bin counts use add-one smoothing, which keeps the index finite when a bin is empty on one side.
    """
    bins = range(len(AMOUNT_BIN_EDGES) + 1)
    bin_index = sum((F.col("amount") >= edge).cast("int") for edge in AMOUNT_BIN_EDGES)

    def compute_distribution(df: DataFrame, side: str) -> DataFrame:
        smoothed = [
            (F.count_if(F.col("band") == index) + 1) / (F.count("*") + len(bins))
            for index in bins
        ]
        binned = join_known_states(
            df.filter(F.isnotnull("amount")).withColumn("band", bin_index), postcodes
        )
        return binned.groupBy("state_name").agg(
            F.count("*").alias(f"n_{side}"), F.array(*smoothed).alias(side)
        )

    expected = F.col("ledger")
    actual = F.col("backlog")
    psi = sum(
        (actual[index] - expected[index]) * F.log(actual[index] / expected[index])
        for index in bins
    )
    joined = compute_distribution(ledger, "ledger").join(
        compute_distribution(backlog, "backlog"), "state_name"
    )
    return joined.select("state_name", "n_ledger", "n_backlog", psi.alias("psi"))
