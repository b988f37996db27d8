"""Sequential scoring of payments against the location and time of each card's last genuine payment.

Only genuine payments update that state, so every verdict depends on the previous verdicts. Comparing with the
previous row instead would approve a fraudster's second payment and decline the cardholder's next one.

``payments`` must have non-null ``card_id``, ``amount``, ``postcode`` and ``event_ts``. All other columns
pass through Arrow unchanged, so select only those that you need. The output adds the profile as of each
payment (``score``, ``ucl``, ``last_postcode``, ``last_ts``), the distance and time since the last use
(``distance_km``, ``elapsed_s``), ``status`` and ``reason``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.config import ControlChart, Limits
from tillwatch.operators.enrich import geocode, with_elapsed
from tillwatch.operators.recurrence import StateUpdater, with_running_state
from tillwatch.operators.rules import classify
from tillwatch.operators.walks import (
    AdaptiveLimitUpdater,
    RatingUpdater,
    RunningStatsUpdater,
    TravelUpdater,
)
from tillwatch.schemas import SEQ_ORDER

EVENT_ORDER = ("event_ts", "seq")
SCORING_COLUMNS = ("seq", "card_id", "amount", "postcode", "event_ts")


def build_initial_states(profiles: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Build the initial state for each card that has a profile."""
    return geocode(profiles, postcodes, "last_").withColumn("has_profile", F.lit(True))


def with_running_profiles(
    events: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    order: Sequence[str],
    updaters: Sequence[StateUpdater],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Enrich each event with its card's profile, as updated by the card's preceding events."""
    states = build_initial_states(profiles, postcodes)
    return with_elapsed(
        with_running_state(
            geocode(events, postcodes), states, "card_id", order, updaters, sample
        )
    )


def score_history(
    payments: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    limits: Limits = Limits(),
    order: Sequence[str] = SEQ_ORDER,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Score each card's payments sequentially, sorted by ``order``.

    In arrival order, a late-arriving payment is scored like any other, using the absolute time difference. If it
    is genuine, it moves the card's ``last_ts`` backwards. Duplicate payments are scored again. To save a scan,
    pass the payments matching ``skew.sample_predicate`` as ``sample`` if they are already materialized.
    """
    enriched = with_running_profiles(
        payments, profiles, postcodes, order, [TravelUpdater(limits)], sample
    )
    return classify(enriched, limits).drop("has_profile")


def score_with_running_stats(
    payments: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    limits: Limits = Limits(),
) -> DataFrame:
    """Score like :func:`score_history`, adding statistics over each card's preceding payments in the same pass.

    Adds ``newest_ts`` (latest timestamp), ``genuine_before`` (GENUINE count) and ``unrefused_before``
    (non-FRAUD count).
    """
    initial_profiles = profiles.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in RunningStatsUpdater.types.items()
        }
    )
    enriched = with_running_profiles(
        payments,
        initial_profiles,
        postcodes,
        SEQ_ORDER,
        [TravelUpdater(limits), RunningStatsUpdater(limits)],
    )
    return classify(enriched, limits).drop("has_profile")


def score_with_moving_limits(
    payments: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    limits: Limits = Limits(),
    chart: ControlChart = ControlChart(),
) -> DataFrame:
    """Score payments in arrival order, using a rolling control limit over each card's genuine amounts.

    ``profiles`` must include ``recent_amounts``, oldest first. Once a card has a full window of amounts, its
    ``ucl`` is recomputed from them before each payment; until then the stored value is used.
    """
    enriched = with_running_profiles(
        payments, profiles, postcodes, SEQ_ORDER, [AdaptiveLimitUpdater(limits, chart)]
    )
    return classify(enriched, limits).drop("has_profile")


def score_with_profile_writes(
    payments: DataFrame,
    writes: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    order: Sequence[str],
    limits: Limits = Limits(),
) -> DataFrame:
    """Score payments interleaved with external profile writes. Each write takes effect from the next payment.

    ``writes`` come from :func:`cards.parse_profile_writes`. Both inputs must have the ``order`` columns.
    """
    events = payments.unionByName(writes, allowMissingColumns=True)
    enriched = with_running_profiles(
        events, profiles, postcodes, order, [RatingUpdater(), TravelUpdater(limits)]
    )
    return classify(enriched.filter(F.isnull("cell")), limits).drop(
        "has_profile", "cell", "cell_number"
    )
