"""Scorecard model: a logistic regression that assigns points to each bin of each feature."""

import json
import math
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.learning.features import (
    FeatureBins,
    count_bins,
    bucketize,
    aggregate_by_bins,
)
from tillwatch.schemas import TEXT, build_schema
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import KeyedTable

RIDGE_PENALTY = 0.001
MAX_ITERATIONS = 25


@dataclass(frozen=True)
class Scorecard:
    """Models the log-odds of fraud as ``base`` plus the ``points`` of the row's bin for each feature.

    Training uses aggregated bin counts rather than rows and involves no randomness, so it is independent of
    partitioning. Scoring uses native column expressions and works in both batch and streaming queries.
    """

    bands: FeatureBins
    base: float
    points: dict[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame, bins: FeatureBins, label: Column) -> "Scorecard":
        """Fit on all rows of ``df``. If either class is missing, the model always predicts the smoothed base rate."""
        bin_counts = materialize(aggregate_by_bins(df, bins, label))
        total, positives = (
            count or 0
            for count in bin_counts.agg(F.sum("rows"), F.sum("positives")).first()
        )
        if positives in (0, total):
            return cls(bins, math.log((positives + 1) / (total - positives + 1)), {})
        regression = LogisticRegression(
            weightCol="weight", regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS
        )
        model = regression.fit(_build_training_examples(bin_counts, bins))
        coefficients = iter(model.coefficients.toArray().tolist())
        points = {
            feature: list(islice(coefficients, count_bins(edges)))
            for feature, edges in bins.items()
        }
        return cls(bins, model.intercept, points)

    def probability(self) -> Column:
        """Return an expression that computes the fraud probability from the feature columns. It is never null."""
        points = (
            F.lit(values)[bucketize(feature, self.bands[feature])]
            for feature, values in self.points.items()
        )
        return 1 / (1 + F.exp(-sum(points, F.lit(self.base))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Serialize the scorecard to JSON and save it as the latest version under ``path``."""
        json_col = F.lit(json.dumps(asdict(self))).alias("json")
        _open_versions_table(spark, path).replace(
            spark.range(1, numPartitions=1).select(json_col)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load the latest version saved under ``path``."""
        if not cls.is_stored(spark, path):
            raise FileNotFoundError(f"there is no scorecard in {path}")
        return cls(**json.loads(_open_versions_table(spark, path).read().first().json))

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        return _open_versions_table(spark, path).exists()


def _open_versions_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, build_schema(json=TEXT), ["json"])


def _build_training_examples(bin_counts: DataFrame, bins: FeatureBins) -> DataFrame:
    """Expand each bin combination into one-hot encoded positive and negative examples, weighted by class count."""
    weighted_labels = F.stack(
        F.lit(2),
        F.lit(1.0),
        "positives",
        F.lit(0.0),
        F.col("rows") - F.col("positives"),
    )
    labeled = bin_counts.select(
        weighted_labels.alias("label", "weight"),
        *(
            F.col(feature).alias(
                feature,
                metadata={
                    "ml_attr": {"type": "nominal", "num_vals": count_bins(edges)}
                },
            )
            for feature, edges in bins.items()
        ),
    )
    vector_cols = [f"{feature}_bands" for feature in bins]
    encoded = (
        OneHotEncoder(inputCols=list(bins), outputCols=vector_cols, dropLast=False)
        .fit(labeled)
        .transform(labeled)
    )
    assembled = VectorAssembler(inputCols=vector_cols, outputCol="features").transform(
        encoded
    )
    return assembled.filter(F.col("weight") > 0).select("features", "label", "weight")
