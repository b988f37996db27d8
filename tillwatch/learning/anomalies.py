"""Unsupervised anomaly scores from empirical tail probabilities.

Each payment is compared with its card's baseline on features where higher values are more anomalous. Its
score is the sum of -ln(fraction of all payments that are at least as extreme), following Li et al., "ECOD:
Unsupervised outlier detection using empirical cumulative distribution functions", 2022.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.geo import KM_PER_DEGREE, unit_vector
from tillwatch.functions.times import utc_hour
from tillwatch.learning.features import FeatureBins, count_bins, bucketize, log_amount
from tillwatch.operators.enrich import geocode
from tillwatch.operators.skew import salted_lookup_join
from tillwatch.storage.scratch import materialize

ANOMALY_BINS: FeatureBins = {
    "amount_deviations": [step / 4 for step in range(1, 21)],
    "km_from_centre": [round(2 ** (step / 2)) for step in range(6, 27)],
    "hour": range(1, 24),
}

# Prevents small differences from producing large z-scores on cards with few or identical amounts.
MIN_STDDEV = 0.25


def compute_anomaly_scores(payments: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Compute a finite, non-negative ``anomaly_score`` per payment. Missing features contribute 0."""
    bin_cols = [
        bucketize(feature, edges).alias(feature)
        for feature, edges in ANOMALY_BINS.items()
    ]
    binned = materialize(
        _with_anomaly_features(payments, postcodes).select("seq", "card_id", *bin_cols)
    )
    histogram = (
        binned.unpivot([], list(ANOMALY_BINS), "feature", "band")
        .groupBy("feature", "band")
        .count()
        .collect()
    )
    counts = {
        feature: [0] * count_bins(edges) for feature, edges in ANOMALY_BINS.items()
    }
    for feature, bin_index, count in histogram:
        counts[feature][bin_index] = count
    score = sum(_tail_surprisal(feature, counts[feature]) for feature in ANOMALY_BINS)
    return binned.select("seq", "card_id", score.alias("anomaly_score"))


def _with_anomaly_features(payments: DataFrame, postcodes: DataFrame) -> DataFrame:
    position = dict(zip("xyz", unit_vector(F.col("lat"), F.col("lon"))))
    geocoded = geocode(payments, postcodes).withColumns(
        position | {"log_amount": log_amount()}
    )
    card_stats = geocoded.groupBy("card_id").agg(
        F.hypot(F.stddev_pop("log_amount"), MIN_STDDEV).alias("spread"),
        *(F.avg(name).alias(f"mean_{name}") for name in (*position, "log_amount")),
    )
    centroid_distance = F.sqrt(
        sum((F.col(axis) - F.col(f"mean_{axis}")) ** 2 for axis in position)
    )
    return salted_lookup_join(geocoded, card_stats, "card_id").withColumns(
        {
            "amount_deviations": F.abs(F.col("log_amount") - F.col("mean_log_amount"))
            / F.col("spread"),
            "km_from_centre": F.degrees(centroid_distance) * KM_PER_DEGREE,
            "hour": utc_hour("event_ts"),
        }
    )


def _tail_surprisal(feature: str, counts: list[int]) -> Column:
    """Return -ln of the feature's empirical tail probability. For ``hour``, less frequent values are more extreme."""
    if feature == "hour":
        tail_counts = [
            sum(other for other in counts if other <= count) for count in counts
        ]
    else:
        tail_counts = list(accumulate(reversed(counts)))[::-1]
    return F.lit(
        [math.log(sum(counts) / tail) if tail else 0.0 for tail in tail_counts]
    )[F.col(feature)]
