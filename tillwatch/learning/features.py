"""Payment features for the models, as raw and binned values.

Binning makes a model robust to outlier amounts and dates and gives missing values their own category.
It also lets any number of payments be aggregated into counts per bin combination before a model is fitted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.geo import km_between
from tillwatch.functions.times import seconds_between, utc_hour
from tillwatch.operators.enrich import enrich_from_snapshot, geocode
from tillwatch.operators.ordered import last_before, sum_before, with_running_aggregates

# Maps each feature to its ascending bin edges. Each edge is the inclusive lower bound of a bin.
FeatureBins = Mapping[str, Sequence[float]]

DISTANCE_BIN_EDGES_KM = (1, 25, 75, 150, 400, 1500)

BASE_FEATURE_BINS: FeatureBins = {
    "amount": (1, 100, 200, 500, 1_500, 4_000, 12_000, 30_000, 90_000),
    "share_of_limit": (0.01, 0.03, 0.1, 0.25, 0.5, 0.75, 1, 1.5, 3),
    "score": (1, 200, 400, 600, 800),
    "hour": (3, 6, 9, 12, 15, 18, 21),
    "km_from_profile": DISTANCE_BIN_EDGES_KM,
}
HISTORY_FEATURE_BINS: FeatureBins = {
    "times_usual_amount": (0.03, 0.1, 0.3, 0.7, 1.5, 3, 6, 12),
    "seconds_since_previous": (5, 60, 300, 1_800, 7_200, 86_400),
    "km_from_previous": DISTANCE_BIN_EDGES_KM,
    "earlier_payments": (1, 10, 100, 1_000),
}


def log_amount() -> Column:
    """Return ln(1 + amount), treating refunds as 0."""
    return F.log1p(F.greatest("amount", F.lit(0)))


def with_base_features(
    payments: DataFrame, profiles: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Add the features in :data:`BASE_FEATURE_BINS`, which need only the payment and the stored profile."""
    return enrich_from_snapshot(payments, profiles, postcodes).withColumns(
        {
            "share_of_limit": F.try_divide("amount", "ucl"),
            "hour": utc_hour("event_ts"),
            "km_from_profile": F.col("distance_km"),
        }
    )


def with_all_features(
    payments: DataFrame, profiles: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Add the base features and those in :data:`HISTORY_FEATURE_BINS`.

    A payment's history includes only payments on the same card with a smaller ``seq``.
    """
    history = with_running_aggregates(
        payments,
        "card_id",
        ["seq"],
        earlier_payments=sum_before(F.lit(1)),
        earlier_log_total=sum_before(log_amount()),
        previous_ts=last_before(F.col("event_ts")),
        previous_postcode=last_before(F.col("postcode")),
    )
    return geocode(
        with_base_features(history, profiles, postcodes), postcodes, "previous_"
    ).withColumns(
        {
            "times_usual_amount": F.exp(
                log_amount() - F.try_divide("earlier_log_total", "earlier_payments")
            ),
            "seconds_since_previous": F.abs(seconds_between("previous_ts", "event_ts")),
            "km_from_previous": km_between("previous_"),
        }
    )


def bucketize(feature: str, edges: Sequence[float]) -> Column:
    """Return the bin index: 0 for null, 1 below the first edge, and incremented at each edge."""
    when_clauses = " ".join(
        f"WHEN {feature} < {edge} THEN {index}"
        for index, edge in enumerate(edges, start=1)
    )
    return F.expr(
        f"CASE WHEN {feature} IS NULL THEN 0 {when_clauses} ELSE {len(edges) + 1} END"
    )


def count_bins(edges: Sequence[float]) -> int:
    """Return the number of bins that :func:`bucketize` can produce, including the null bin."""
    return len(edges) + 2


def aggregate_by_bins(
    df: DataFrame, bins: FeatureBins, label: Column, *group_cols: str
) -> DataFrame:
    """Count ``rows`` and ``positives`` for each observed combination of ``group_cols`` and feature bins."""
    grouped = df.groupBy(
        *group_cols,
        *(bucketize(feature, edges).alias(feature) for feature, edges in bins.items()),
    )
    return grouped.agg(F.count("*").alias("rows"), F.count_if(label).alias("positives"))
