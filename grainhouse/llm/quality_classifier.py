"""A quality classifier based on regularised quadratic discriminant analysis (Friedman, 1989).

Good and poor documents are each modelled as a Gaussian over transformed text statistics. Good documents
are similar to each other while poor ones vary widely, so each class has its own covariance matrix.
Spark aggregates the moments over all labelled documents; only the totals are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainhouse.llm.statistics import document_statistics, share
from grainhouse.llm.tasks import Columns, map_partitions
from grainhouse.operators.joins import lookup_join
from grainhouse.sources.scratch import materialise

# The features are the log word count and these (numerator, denominator) ratios of statistics.
RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_echoed_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_plain_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_stop_words", "n_words"),
    ("n_sentences", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_capitals", "n_letters"),
    ("n_digits", "word_chars"),
    ("n_dup_lines", "n_lines"),
)
_DIMENSIONS = len(RATIOS) + 1
_UPPER_TRIANGLE = np.triu_indices(_DIMENSIONS + 1)
# Variance floor for features that are constant across the labelled documents.
_MIN_VARIANCE = 1e-4
# The damped log-likelihood ratio is nearly linear up to this magnitude and logarithmic beyond it.
_DAMPING = 2.0


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution with the precomputed lower Cholesky factor of its covariance."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-density up to a constant: -(squared Mahalanobis distance + log-determinant) / 2."""
        whitened = (features - self.mean).T.copy()
        for row, factors in enumerate(self.cholesky):
            whitened[row] = (whitened[row] - factors[:row] @ whitened[:row]) / factors[
                row
            ]
        return (
            -0.5 * np.square(whitened).sum(axis=0)
            - np.log(self.cholesky.diagonal()).sum()
        )


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: the distributions of the poor and good classes, and the prior log-odds of the good class."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds that each row's document is good.

        The Gaussian model is highly overconfident, and most good documents would score exactly 1. The
        log-likelihood ratio is therefore damped, preserving its sign and ordering.
        """
        log_ratio = self.good.log_density(features) - self.poor.log_density(features)
        return _DAMPING * np.arcsinh(log_ratio / _DAMPING) + self.prior_log_odds

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Compute ``log_odds``, ``score`` and the ``predicted`` label for each row of ``document_statistics``."""

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                [batch["doc_id"], self.log_odds(_to_feature_matrix(batch["features"]))]
                for batch in batches
            )

        scored = map_partitions(
            doc_stats.select("doc_id", _build_features()),
            score_partition,
            "doc_id long, log_odds double",
        )
        score = 1 / (1 + F.exp(-F.col("log_odds")))
        return scored.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.25,
    shrinkage: float = 0.05,
) -> DataFrame:
    """Train on the labelled documents and score all documents, reading the texts once.

    Scores depend only on the text, and null or empty texts are scored like any other. If either class
    has no examples, every score is the smoothed fraction of good labels, or 0.5 if there are no labels.
    See :func:`fit_discriminant` for the other arguments.

    Returns:
        One row per document: ``doc_id``, ``log_odds``, ``score`` (0 to 1, higher is more likely good) and
        ``predicted`` (1 if the score is at least 0.5, else 0).
    """
    doc_stats = materialise(document_statistics(documents))
    return fit_discriminant(doc_stats, labels, pooling, shrinkage).score(doc_stats)


def fit_discriminant(
    doc_stats: DataFrame, labels: DataFrame, pooling: float, shrinkage: float
) -> Discriminant:
    """Fit the discriminant to the labelled rows of ``document_statistics``.

    Args:
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for poor. Other values and null ids are
            ignored, labels are deduplicated, and documents with conflicting labels are excluded.
        pooling: Weight of the pooled covariance when blended with each class's covariance, in [0, 1].
        shrinkage: Strength of the subsequent shrinkage towards a diagonal covariance, in (0, 1].
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1].")
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter("label = highest")
    )
    examples = lookup_join(doc_stats, valid_labels, ["doc_id"], "inner").select(
        "label", _build_features()
    )
    partial_sums = map_partitions(
        examples, _sum_products, "label int, cell int, total double"
    )
    moments = np.zeros((2, _DIMENSIONS + 1, _DIMENSIONS + 1))
    for label, cell, total in (
        partial_sums.groupBy("label", "cell").sum("total").collect()
    ):
        row, column = (indices[cell] for indices in _UPPER_TRIANGLE)
        moments[label, row, column] = moments[label, column, row] = total
    return discriminant_from_moments(moments, pooling, shrinkage)


def discriminant_from_moments(
    moments: Sequence[np.ndarray], pooling: float, shrinkage: float
) -> Discriminant:
    """Build a discriminant from the (poor, good) class sums of ``v v'``, where ``v = [1, *features]``."""
    counts = [class_moments[0, 0] for class_moments in moments]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not all(counts):
        standard_normal = Gaussian(
            np.zeros(len(moments[0]) - 1), np.eye(len(moments[0]) - 1)
        )
        return Discriminant(standard_normal, standard_normal, prior_log_odds)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    diagonal_cov = np.diag(
        np.maximum(_mean_and_covariance(sum(moments))[1].diagonal(), _MIN_VARIANCE)
    )
    blended_covs = [(1 - pooling) * cov + pooling * pooled_cov for cov in covariances]
    factors = [
        np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * diagonal_cov)
        for cov in blended_covs
    ]
    return Discriminant(*map(Gaussian, means, factors), prior_log_odds)


def _build_features() -> Column:
    """Build the feature array. Square roots stabilise the variance of small ratios; logs compress unbounded ones."""
    statistics = F.col("statistics")
    ratios = [
        F.log1p(F.sqrt(share(statistics, numerator, denominator)))
        for numerator, denominator in RATIOS
    ]
    return F.array(F.log1p(statistics["n_words"]), *ratios).alias("features")


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, _DIMENSIONS)


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    moments = np.zeros((2, _DIMENSIONS + 1, _DIMENSIONS + 1))
    for batch in batches:
        vectors = np.column_stack(
            [np.ones(len(batch)), _to_feature_matrix(batch["features"])]
        )
        for label, total in enumerate(moments):
            class_vectors = vectors[batch["label"].to_numpy() == label]
            total += class_vectors.T @ class_vectors
    cells = np.arange(len(_UPPER_TRIANGLE[0]))
    for label, total in enumerate(moments):
        yield [np.full(len(cells), label), cells, total[_UPPER_TRIANGLE]]


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
