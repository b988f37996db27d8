"""Velocity alerts and spending sessions with bounded lateness, so that their state can be evicted.

The *clock* is the maximum arrival time of the messages accepted so far. A payment whose event time differs from it by
more than the allowed lateness is reported as late or ahead instead of being aggregated. Spark's watermark can't do
this: it tracks event time, so a single terminal set to 2044 would advance it, and it only moves between batches, so
results would depend on batch boundaries.

Open windows and sessions are stored in a state table, with one row per postcode, which each batch overwrites.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import HOUR_S, floor_div
from tillwatch.operators.decode import decode_payments
from tillwatch.operators.ordered import max_before, with_running_aggregates
from tillwatch.schemas import INT, LONG, TEXT, TIME, build_schema
from tillwatch.sources.messages import Feed
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import KeyedTable, Table
from tillwatch.streaming.monitors import (
    ALERT_PAYMENTS,
    ALERT_SLIDE_S,
    ALERT_WINDOW_S,
    SESSION_GAP_S,
)
from tillwatch.streaming.ordered import start_ordered_query
from tillwatch.streaming.sinks import EVERY_SECOND

ALERT = "alert"
SESSION = "session"
LATE = "late"
AHEAD = "ahead"
CLOCK = "clock"

TOTAL_FIELDS = {"n_txns": LONG, "total_amount": LONG}
FINDINGS_SCHEMA = build_schema(
    row_kind=TEXT,
    first_seq=LONG,
    card_id=LONG,
    start_ts=TIME,
    end_ts=TIME,
    **TOTAL_FIELDS,
    n_postcodes=LONG,
)

# An episode is a window or a session, from ``start`` to ``end`` in seconds. An extra row stores the clock in ``end``.
EPISODE_KEY = ["row_kind", "card_id", "start", "end"]
STATE_SCHEMA = build_schema(
    row_kind=TEXT,
    card_id=LONG,
    start=LONG,
    end=LONG,
    postcode=INT,
    first_seq=LONG,
    **TOTAL_FIELDS,
)


class ExpiringMonitor:
    """Maintains two tables under ``path``: ``finished`` for final findings and ``state`` for open episodes."""

    def __init__(self, spark: SparkSession, path: str, lateness_s: int = HOUR_S):
        self.finished = Table(spark, f"{path}/finished", FINDINGS_SCHEMA)
        self.state = KeyedTable(
            spark, f"{path}/state", STATE_SCHEMA, [*EPISODE_KEY, "postcode"]
        )
        self.lateness_s = lateness_s

    def start(
        self, feed: Feed, interval: str | None = EVERY_SECOND, slices: int = 1
    ) -> StreamingQuery:
        def process_batch(messages: DataFrame, label: str) -> None:
            if not self.state.has(label):
                self._add(self._with_clock(messages, feed.order), label)

        return start_ordered_query(
            feed, process_batch, self.finished, "batch", interval, slices
        )

    def read(self) -> DataFrame:
        """Return the late and ahead messages, plus all alerts and sessions, including open ones."""
        return self.finished.read().unionByName(
            _build_findings(self.state.read().filter(F.col("row_kind") != CLOCK))
        )

    def _with_clock(self, messages: DataFrame, order: tuple[str, ...]) -> DataFrame:
        (previous_clock,) = (
            self.state.read()
            .filter(F.col("row_kind") == CLOCK)
            .agg(F.max("end"))
            .first()
        )
        arrival = F.greatest(
            F.unix_seconds("arrived_at"), F.lit(previous_clock).cast("long")
        )
        time_cols = F.unix_seconds("event_ts").alias("second"), arrival.alias("arrival")
        payments = decode_payments(messages).select(
            *order, "card_id", "amount", "postcode", *time_cols
        )
        # Give the whole feed a constant key, which is split into chunks like any other hot key.
        keyed_payments = materialize(payments).withColumn("feed", F.lit(0))
        with_prior_max = with_running_aggregates(
            keyed_payments, "feed", order, earlier=max_before(F.col("arrival"))
        )
        return materialize(
            with_prior_max.withColumn("clock", F.greatest("arrival", "earlier"))
        )

    def _add(self, payments: DataFrame, label: str) -> None:
        """Apply a batch of payments. State is written last, so a retry reads the same state as the first attempt."""
        (clock,) = payments.agg(F.max("clock")).first()
        if clock is None:
            return
        clock_offset_s = F.col("second") - F.col("clock")
        payment_rows = payments.select(
            F.when(clock_offset_s < -self.lateness_s, LATE)
            .when(clock_offset_s > self.lateness_s, AHEAD)
            .alias("row_kind"),
            "card_id",
            F.col("second").alias("start"),
            F.col("second").alias("end"),
            "postcode",
            F.col("seq").alias("first_seq"),
            F.lit(1).cast("long").alias("n_txns"),
            F.col("amount").cast("long").alias("total_amount"),
        )
        on_time = payment_rows.filter(F.isnull("row_kind"))
        previous_state = self.state.read()
        episodes = materialize(
            _update_windows(on_time, previous_state).unionByName(
                _update_sessions(on_time, previous_state)
            )
        )

        min_event_time = clock - self.lateness_s
        end_offset_s = F.when(F.col("row_kind") == SESSION, SESSION_GAP_S).otherwise(-1)
        is_open = F.col("end") + end_offset_s >= min_event_time
        out_of_bounds = _format_findings(
            payment_rows.filter(F.isnotnull("row_kind")).withColumn(
                "n_postcodes", F.col("n_txns")
            )
        )
        self.finished.append(
            _build_findings(episodes.filter(~is_open)).unionByName(out_of_bounds), label
        )
        clock_row = payments.agg(
            F.lit(CLOCK).alias("row_kind"), F.max("clock").alias("end")
        )
        self.state.replace(
            episodes.filter(is_open).unionByName(clock_row, allowMissingColumns=True),
            label,
        )
        self.finished.tidy()


def _total_aggregates() -> list[Column]:
    return [
        F.min("first_seq").alias("first_seq"),
        *(F.sum(name).alias(name) for name in TOTAL_FIELDS),
    ]


def _update_windows(payments: DataFrame, state: DataFrame) -> DataFrame:
    """Assign each payment to every sliding window that contains it, and merge with the open windows."""
    latest_start = floor_div(F.col("end"), ALERT_SLIDE_S) * ALERT_SLIDE_S
    window_starts = F.array(
        *(
            latest_start - offset_s
            for offset_s in range(0, ALERT_WINDOW_S, ALERT_SLIDE_S)
        )
    )
    windowed = payments.withColumn("start", F.explode(window_starts))
    windowed = windowed.withColumns(
        {"row_kind": F.lit(ALERT), "end": F.col("start") + ALERT_WINDOW_S}
    )
    return (
        windowed.unionByName(state.filter(F.col("row_kind") == ALERT))
        .groupBy(*EPISODE_KEY, "postcode")
        .agg(*_total_aggregates())
    )


def _update_sessions(payments: DataFrame, state: DataFrame) -> DataFrame:
    """Extend and merge open sessions with new payments, pre-aggregated into half-hour fragments to limit skew."""
    fragments = payments.groupBy(
        "card_id", "postcode", floor_div(F.col("start"), SESSION_GAP_S)
    ).agg(
        F.lit(SESSION).alias("row_kind"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *_total_aggregates(),
    )
    spans = fragments.select(*STATE_SCHEMA.names).union(
        state.filter(F.col("row_kind") == SESSION)
    )
    card_window = Window.partitionBy("card_id").orderBy("start")
    inactivity_s = F.col("start") - F.max("end").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("card_id", "session")
    return (
        spans.withColumn("is_first", inactivity_s > SESSION_GAP_S)
        .withColumn("session", F.count_if("is_first").over(card_window))
        .withColumns(
            {
                "start": F.min("start").over(session_window),
                "end": F.max("end").over(session_window),
            }
        )
        .groupBy(*EPISODE_KEY, "postcode")
        .agg(*_total_aggregates())
    )


def _build_findings(episodes: DataFrame) -> DataFrame:
    """Return one row per session, and one per window with enough payments to raise an alert."""
    totals = episodes.groupBy(*EPISODE_KEY).agg(
        *_total_aggregates(), F.count("*").alias("n_postcodes")
    )
    return _format_findings(
        totals.filter(
            (F.col("row_kind") == SESSION) | (F.col("n_txns") >= ALERT_PAYMENTS)
        )
    )


def _format_findings(df: DataFrame) -> DataFrame:
    time_cols = {
        "start_ts": F.timestamp_seconds("start"),
        "end_ts": F.timestamp_seconds("end"),
    }
    return df.withColumns(time_cols).select(*FINDINGS_SCHEMA.names)
