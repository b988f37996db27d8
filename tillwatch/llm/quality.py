"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

One logistic classifier uses a document's content and another its page metadata. In each round, both score all
unlabelled documents, and each adds high-confidence pseudo-labels to the *other's* training set. A third of the
labelled documents is held out to calibrate each classifier and to fit the final blend of the two.

Texts are read once to build a materialized feature table. Only bounded samples are collected to the driver for fitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.logistic import LinearModel, fit_logistic, probability
from tillwatch.llm.quality_views import (
    VIEWS,
    VIEW_DIMENSIONS,
    document_views,
    unpack_view_matrix,
)
from tillwatch.storage.scratch import materialize, scratch_scope

CALIBRATION_STRIDE = 3
RIDGE, CALIBRATION_RIDGE = 0.05, 1.0

# Sample weight of a pseudo-label relative to a ground-truth label.
PSEUDO_LABEL_WEIGHT = 0.25


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Attributes:
        max_labelled: maximum number of labelled documents to use. Larger inputs are sampled deterministically.
        rounds: maximum number of pseudo-labelling rounds. Training stops early if a round yields no pseudo-labels.
        per_round: maximum pseudo-labels per classifier per round, split by the class ratio of the labelled data.
        confidence: minimum calibrated probability required to assign a pseudo-label.
    """

    max_labelled: int = 12_000
    rounds: int = 3
    per_round: int = 1_000
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if (
            min(self.max_labelled, self.per_round) < 2
            or self.rounds < 0
            or not 0.5 < self.confidence < 1
        ):
            raise ValueError(
                "max_labelled and per_round must be at least 2, and confidence between 0.5 and 1"
            )


class PseudoLabelCounts(NamedTuple):
    """Counts of good and bad pseudo-labels produced by one view's classifier in one round."""

    round: int
    teacher: str
    good: int
    bad: int


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view ``classifiers``, the ``blend`` of their log-odds, and pseudo-label counts in ``lessons``."""

    classifiers: dict[str, LinearModel]
    blend: LinearModel
    lessons: tuple[PseudoLabelCounts, ...] = ()

    def score(self, features: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score each row produced by :func:`extract_features`.

        Returns ``doc_id``, ``score``, ``keep``, ``content_score`` and ``metadata_score``. Each score is the
        probability that the document is good. Texts without words score 0. ``keep`` is ``score >= threshold``.
        """
        scores = features.select(
            "doc_id", self._scores(F.struct(*VIEWS, "has_words")).alias("scores")
        )
        keep = (F.col("scores.score") >= threshold).alias("keep")
        return scores.select(
            "doc_id",
            "scores.score",
            keep,
            "scores.content_score",
            "scores.metadata_score",
        )

    def filter(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that :meth:`score` would keep, with all their columns. Requires no shuffle."""
        return documents.filter(self._scores(document_views())["score"] >= threshold)

    def _scores(self, views: Column) -> Column:
        def score_batch(batch: pa.Array) -> pa.Array:
            log_odds = _predict_log_odds(
                self.classifiers, pa.RecordBatch.from_struct_array(batch)
            )
            has_words = batch.field("has_words").to_numpy(zero_copy_only=False)
            scores = [
                probability(column) * has_words
                for column in (self.blend(log_odds), *log_odds.T)
            ]
            return pa.StructArray.from_arrays(
                scores, ["score", "content_score", "metadata_score"]
            )

        return F.arrow_udf(
            score_batch, "score double, content_score double, metadata_score double"
        )(views)


def extract_features(documents: DataFrame) -> DataFrame:
    """Compute and materialize both feature views for each document.

    Expects ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``, all nullable.
    """
    views = documents.select(
        F.col("doc_id").cast("long"), document_views().alias("views")
    )
    return materialize(views.select("doc_id", "views.*"))


def co_train(
    features: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on the output of :func:`extract_features` and ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad).

    A label is used only if it is 0 or 1, agrees with the document's other labels and refers to a document with words.
    Training rows are deduplicated by id, and null ids are ignored. If either class has no examples, the model
    scores every text with words 0.5, so it is kept at the default threshold.
    """
    valid_features = features.filter(F.col("has_words") & F.col("doc_id").isNotNull())
    known_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("label")
    )
    known_labels = known_labels.filter(F.col("label").isin(0, 1))
    consistent_labels = (
        known_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    labelled = _collect_examples(
        valid_features,
        _sample(
            consistent_labels.join(valid_features, "doc_id", "left_semi"),
            config.max_labelled,
        ),
    )
    positive_rate = pc.mean(labelled["label"]).as_py()
    if positive_rate in (None, 0, 1):
        return QualityModel(
            {view: LinearModel(np.zeros(VIEW_DIMENSIONS[view])) for view in VIEWS},
            LinearModel(np.zeros(len(VIEWS))),
        )

    # Examples are sorted by label, so a fixed stride gives a stratified split.
    is_holdout = (
        np.arange(labelled.num_rows) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    )
    holdout = labelled.filter(is_holdout)
    train_sets = dict.fromkeys(VIEWS, labelled.filter(~is_holdout))
    classifiers = {
        view: _fit_calibrated_classifier(view, train_sets[view], holdout)
        for view in VIEWS
    }
    history = []
    for round_number in range(1, config.rounds + 1):
        used_ids = np.concatenate(
            [train_set["doc_id"].to_numpy() for train_set in train_sets.values()]
        )
        pseudo_labelled = _generate_pseudo_labels(
            valid_features, known_labels, used_ids, classifiers, positive_rate, config
        )
        if not pseudo_labelled.num_rows:
            break
        for teacher, student in zip(VIEWS, reversed(VIEWS)):
            new_examples = pseudo_labelled.filter(
                pc.equal(pseudo_labelled["teacher"], teacher)
            ).select(labelled.schema.names)
            train_sets[student] = pa.concat_batches(
                [train_sets[student], new_examples.cast(labelled.schema)]
            )
            classifiers[student] = _fit_calibrated_classifier(
                student, train_sets[student], holdout
            )
            num_positive = int(new_examples["label"].to_numpy().sum())
            history.append(
                PseudoLabelCounts(
                    round_number,
                    teacher,
                    num_positive,
                    new_examples.num_rows - num_positive,
                )
            )
    blend = _fit_calibration(
        _predict_log_odds(classifiers, holdout), holdout["label"].to_numpy()
    )
    return QualityModel(classifiers, blend, tuple(history))


def _sample(df: DataFrame, size: int) -> DataFrame:
    return df.orderBy(F.xxhash64("doc_id")).limit(size)


def _collect_examples(
    features: DataFrame, labels: DataFrame, weight: float = 1.0
) -> pa.RecordBatch:
    """Collect the features for a bounded sample of ``labels`` to the driver, in deterministic order."""
    joined = features.join(F.broadcast(labels), "doc_id")
    deduplicated = joined.groupBy(*labels.columns).agg(
        F.min(F.struct(*VIEWS)).alias("views")
    )
    table = deduplicated.select(
        *labels.columns, "views.*", F.lit(weight).alias("weight")
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _predict_log_odds(
    classifiers: dict[str, LinearModel], batch: pa.RecordBatch
) -> np.ndarray:
    return np.column_stack(
        [classifiers[view](unpack_view_matrix(batch[view], view)) for view in VIEWS]
    )


def _fit_calibrated_classifier(
    view: str, train_set: pa.RecordBatch, holdout: pa.RecordBatch
) -> LinearModel:
    """Train one view's classifier and calibrate it on the holdout set with Platt scaling (Platt, 1999)."""
    labels = train_set["label"].to_numpy()
    weights = train_set["weight"].to_numpy()
    model = fit_logistic(
        unpack_view_matrix(train_set[view], view),
        labels,
        weights,
        LinearModel(np.zeros(VIEW_DIMENSIONS[view])),
        RIDGE,
    )
    calibrator = _fit_calibration(
        model(unpack_view_matrix(holdout[view], view))[:, None],
        holdout["label"].to_numpy(),
    )
    return LinearModel(
        model.weights * calibrator.weights[0],
        model.intercept * calibrator.weights[0] + calibrator.intercept,
    )


def _fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit a linear combination of log-odds columns. With few labels, regularization keeps it close to their mean."""
    prior = LinearModel(np.full(log_odds.shape[1], 1 / log_odds.shape[1]))
    return fit_logistic(
        log_odds, labels, np.ones(len(labels)), prior, CALIBRATION_RIDGE
    )


def _generate_pseudo_labels(
    features: DataFrame,
    known_labels: DataFrame,
    used_ids: np.ndarray,
    classifiers: dict[str, LinearModel],
    positive_rate: float,
    config: CoTrainingConfig,
) -> pa.RecordBatch:
    """Score all unlabelled documents with both classifiers and sample the high-confidence predictions.

    Taking only the most confident predictions would select near duplicates, which add little training signal.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unused = batch.filter(~np.isin(batch["doc_id"].to_numpy(), used_ids))
            yield pa.record_batch(
                [
                    unused["doc_id"],
                    *probability(_predict_log_odds(classifiers, unused).T),
                ],
                ["doc_id", *VIEWS],
            )

    num_positive = min(
        max(1, round(config.per_round * positive_rate)), config.per_round - 1
    )
    with scratch_scope():
        predictions = features.mapInArrow(
            score_batches, "doc_id long, content double, metadata double"
        )
        predictions = materialize(predictions.join(known_labels, "doc_id", "left_anti"))
        samples = [
            _sample(
                predictions.filter(F.abs(F.col(view) - label) <= 1 - config.confidence),
                size,
            ).select(
                "doc_id", F.lit(label).alias("label"), F.lit(view).alias("teacher")
            )
            for view in VIEWS
            for label, size in (
                (1.0, num_positive),
                (0.0, config.per_round - num_positive),
            )
        ]
        return _collect_examples(
            features, reduce(DataFrame.union, samples), PSEUDO_LABEL_WEIGHT
        )
