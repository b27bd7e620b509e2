"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian with its own covariance, shrunk as in Friedman, "Regularized Discriminant
Analysis" (1989). This suits corpora where high-quality texts are homogeneous and low-quality texts
vary widely.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    sanitize_text,
    iter_text_slices,
)
from lendlake.llm.text_statistics import STATISTICS, text_statistics

_NUM_FEATURES = len(STATISTICS)
# Floor on the standard deviation, so features that are near-constant in training do not dominate.
_MIN_STD_DEV = 0.05


@dataclass(frozen=True)
class ClassDensity:
    """The log prior and Gaussian feature distribution of one class."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.cholesky).T

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self._whitening).sum(axis=1)
        return self.log_prior - np.log(np.diag(self.cholesky)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.7,
    shrinkage: float = 0.2,
    max_labels: int = 200_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the classifier on the documents that ``labels`` marks as good (1) or poor (0).

    At most ``max_labels`` labels are sampled by key hash. The limit allows a broadcast join, which
    avoids shuffling the text. Each class covariance is blended with the pooled covariance using
    weight ``pooling``, then shrunk towards a diagonal covariance using weight ``shrinkage``.

    Labels with a null key or a value other than 0 or 1 are ignored, and duplicates are dropped. A
    document with both labels contributes to both classes. If either class has no examples, the
    features are ignored and every score is the smoothed fraction of good documents (0.5 when there
    is no training data).
    """
    cast_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label")
    )
    valid_labels = cast_labels.filter(
        F.col("key").isNotNull() & F.col("label").isin(0, 1)
    ).distinct()
    sampled_labels = valid_labels.orderBy(F.xxhash64("key"), "key", "label").limit(
        max_labels
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "key").select(
        "label", sanitize_text("text")
    )

    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    partial_moments = map_batches(examples, _sum_moments, "cell long, total double")
    for cell, total in partial_moments.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return _fit_discriminant(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability from 0 to 1 that the text is high quality.

    Null text is scored as an empty string, whose features are all zero. Rows are scored
    independently, with no shuffle. An existing ``quality_score`` column is overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    return docs.withColumn(
        "quality_score", map_texts(F.col(text), score_batch, "double")
    )


def _sum_moments(batches: Batches) -> Batches:
    """Sum the outer products of (1, features) per class, giving counts, sums and cross-products."""
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        labels, texts = batch.columns
        for row_slice in iter_text_slices(texts):
            design_matrix = np.insert(text_statistics(texts[row_slice]), 0, 1, axis=1)
            for label, class_moments in enumerate(moments):
                class_rows = design_matrix[labels[row_slice].to_numpy() == label]
                class_moments += class_rows.T @ class_rows
    yield pa.record_batch(
        [np.arange(moments.size), moments.ravel()], names=["cell", "total"]
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        prior_only = (
            ClassDensity(prior, np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES))
            for prior in log_priors
        )
        return QualityModel(*prior_only)

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    _, overall_cov = _mean_and_covariance(moments.sum(axis=0))
    diagonal_cov = np.diag(np.maximum(np.diag(overall_cov), _MIN_STD_DEV**2))

    def build_density(
        log_prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> ClassDensity:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
        return ClassDensity(log_prior, mean, np.linalg.cholesky(shrunk_cov))

    return QualityModel(*map(build_density, log_priors, means, covariances))
