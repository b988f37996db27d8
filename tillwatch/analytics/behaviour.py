"""Per-card travel and spending velocity metrics, independent of verdicts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.config import Limits
from tillwatch.functions.times import DAY_S, HOUR_S, floor_div
from tillwatch.operators.enrich import (
    geocode_pairs,
    with_distance,
    with_elapsed,
    with_speed,
)
from tillwatch.operators.ordered import with_lookback
from tillwatch.operators.rules import rule_too_fast
from tillwatch.operators.scoring import EVENT_ORDER
from tillwatch.operators.skew import find_hot_keys

# Measure name -> (column added on window entry, column subtracted on window exit, window length in seconds).
VELOCITY_MEASURES = {
    "n_1h": ("n", "n", HOUR_S),
    "amount_1h": ("amount", "amount", HOUR_S),
    "n_24h": ("n", "n", DAY_S),
    "amount_24h": ("amount", "amount", DAY_S),
    "terminals_24h": ("begun", "ended", DAY_S),
}


def compute_travel_legs(
    payments: DataFrame, postcodes: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Compute elapsed time, distance and speed between each card's consecutive payments in event-time order."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        source_cols = {
            "prev_seq": "seq",
            "last_postcode": "postcode",
            "last_ts": "event_ts",
        }
        return {
            name: F.lag(source_col).over(window)
            for name, source_col in source_cols.items()
        }

    events = payments.select("seq", "card_id", "postcode", "event_ts")
    pairs = with_lookback(events, "card_id", EVENT_ORDER, 1, build_lag_columns).filter(
        F.isnotnull("prev_seq")
    )
    legs = (
        geocode_pairs(pairs, postcodes)
        .transform(with_distance)
        .transform(with_elapsed)
        .transform(with_speed)
    )
    too_fast = rule_too_fast(limits.max_speed).alias("too_fast")
    return legs.select(
        "seq", "card_id", "prev_seq", "elapsed_s", "distance_km", "speed_km_s", too_fast
    )


def compute_velocity(payments: DataFrame) -> DataFrame:
    """Compute the card's activity over the 1-hour and 24-hour windows ending at each payment (bounds inclusive).

    Non-skewed cards need one shuffle. Hot cards are pre-aggregated to one row per second and partitioned
    by day, so each day is processed in its own task with the previous day as lookback.
    """
    events = payments.select(
        "seq", "card_id", "pos_id", "amount", F.unix_seconds("event_ts").alias("second")
    )
    events = events.withColumn("n", F.lit(1))
    hot_keys = find_hot_keys(events, "card_id", "seq")
    visits = _with_session_boundaries(
        events.filter(~hot_keys.matches()).repartition("card_id"),
        ["card_id"],
        "second",
        "second",
    )
    totals = _with_rolling_totals(visits, ["card_id"]).select(
        "seq", "card_id", *VELOCITY_MEASURES
    )
    if not hot_keys:
        return totals
    hot_events = events.filter(hot_keys.matches())
    hot_totals = hot_events.join(
        _compute_totals_per_second(hot_events), ["card_id", "second"]
    )
    return totals.unionByName(hot_totals.select(*totals.columns))


def _with_session_boundaries(
    visits: DataFrame, partition_cols: list[str], start_col: str, end_col: str
) -> DataFrame:
    """Flag the start and end of each session: a card's consecutive visits to a terminal, at most a day apart.

    The distinct terminal count in a 24-hour window is the number of sessions started by the window's end
    minus the number that ended before its start.
    """
    window = Window.partitionBy(*partition_cols, "pos_id").orderBy(start_col)
    gaps = {
        "begun": F.col(start_col) - F.lag(end_col).over(window),
        "ended": F.lead(start_col).over(window) - F.col(end_col),
    }
    return visits.withColumns(
        {name: F.when(gap <= DAY_S, 0).otherwise(1) for name, gap in gaps.items()}
    )


def _with_rolling_totals(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add each velocity measure as the difference of two cumulative sums.

    This avoids a sliding window frame, which Spark would recompute for every row.
    """

    def cumulative_sum(column: str, offset_s: int) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("second")
            .rangeBetween(Window.unboundedPreceding, offset_s)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    return df.withColumns(
        {
            name: cumulative_sum(entry_col, 0) - cumulative_sum(exit_col, -window_s - 1)
            for name, (entry_col, exit_col, window_s) in VELOCITY_MEASURES.items()
        }
    )


def _compute_totals_per_second(events: DataFrame) -> DataFrame:
    """Compute the velocity measures for each second in which a card has a payment.

    Each window partition covers at most two days.
    """
    event_day = floor_div(F.col("second"), DAY_S)
    partition_cols = ["card_id", "day"]
    replicated = events.withColumn("day", F.explode(F.array(event_day, event_day + 1)))
    visits = replicated.groupBy(*partition_cols, "pos_id", event_day).agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    bounds = F.stack(
        F.lit(2), "first", "begun", F.lit(0), "last", F.lit(0), "ended"
    ).alias("second", "begun", "ended")
    per_second = (
        _with_session_boundaries(visits, partition_cols, "first", "last")
        .select(*partition_cols, bounds)
        .unionByName(replicated, allowMissingColumns=True)
        .groupBy(*partition_cols, "second")
        .agg(*(F.sum(name).alias(name) for name in ("n", "amount", "begun", "ended")))
    )
    totals = _with_rolling_totals(per_second, partition_cols).filter(
        F.col("day") == event_day
    )
    return totals.select("card_id", "second", *VELOCITY_MEASURES)
