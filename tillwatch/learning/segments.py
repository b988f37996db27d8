"""Card segmentation by k-means clustering of spending behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_hour
from tillwatch.learning.features import log_amount
from tillwatch.storage.files import run_concurrently
from tillwatch.storage.scratch import materialize_and_count

SEGMENT_FEATURES = ("mean_log_amount", "night_share", "away_share")
NIGHT_END_HOUR = 6

# A feature with a smaller standard deviation across cards is constant up to floating-point error.
MIN_STDDEV = 1e-9


def compute_card_features(payments: DataFrame) -> DataFrame:
    """Compute each card's mean log amount and its shares of payments at night and outside its most frequent postcode."""
    by_postcode = payments.groupBy("card_id", "postcode").agg(
        F.count("*").alias("n"),
        F.sum(log_amount()).alias("log_total"),
        F.count_if(utc_hour("event_ts") < NIGHT_END_HOUR).alias("at_night"),
    )
    totals = (F.sum("log_total"), F.sum("at_night"), F.sum("n") - F.max("n"))
    return by_postcode.groupBy("card_id").agg(
        *(
            (total / F.sum("n")).alias(name)
            for name, total in zip(SEGMENT_FEATURES, totals)
        )
    )


def segment_cards(
    payments: DataFrame, n_segments: int = 4, n_restarts: int = 3
) -> DataFrame:
    """Return each card's features and ``segment``, using the lowest-cost k-means run on the standardized features."""
    card_features, n_cards = materialize_and_count(compute_card_features(payments))
    if not n_cards:
        return card_features.withColumn("segment", F.lit(0))
    stats = card_features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in SEGMENT_FEATURES)
    ).first()
    scaled_cols = [
        (F.col(name) - mean) / stddev if stddev > MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, stats)
    ]
    assembled = card_features.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    estimators = [
        KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment")
        for seed in range(n_restarts)
    ]
    models = run_concurrently(
        payments.sparkSession,
        *(partial(estimator.fit, assembled) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(assembled)
        .drop("features")
    )
