"""Document quality scoring with regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over `text_statistics`. Its covariance is shrunk as in
Friedman, "Regularized Discriminant Analysis" (1989), which keeps it invertible and keeps an unusual
but clean document from falling outside a narrow "good" class.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.text_statistics import STATISTICS, text_statistics
from courtcast.operators.joins import skew_join
from courtcast.sources.scratch import materialize

THRESHOLD = 0.3
POOLING = 0.5
SHRINKAGE = 0.01

_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class distribution, stored as its mean and its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, omitting the constant that all classes share."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of good quality, and the (bad, good) Gaussians if both classes occur."""

    prior: float
    classes: tuple[Gaussian, Gaussian] | None

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each row of statistics."""
        log_odds = np.full(len(features), self.prior)
        if self.classes:
            bad, good = self.classes
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, statistics: Column) -> Column:
        """Apply `probability` to a `text_statistics` column as an Arrow UDF."""

        @F.arrow_udf("double")
        def quality_score(rows: pa.Array) -> pa.Array:
            return pa.array(
                self.probability(rows.flatten().to_numpy().reshape(len(rows), -1))
            )

        return quality_score(statistics)


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `statistics` of its text."""
    return docs.select("doc_id", text_statistics().alias("statistics"))


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit on the `compute_document_stats` rows labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Each class covariance is shrunk towards the pooled one by `pooling`, then towards the overall
    variances by `shrinkage`. Null and other labels are ignored. Duplicate labels count once, and
    a document with both labels counts in both classes. Unless both classes occur, every text gets
    the same score: the fraction of good documents, with add-one smoothing.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    sums = _class_moment_matrices(
        skew_join(doc_stats, valid_labels, ["doc_id"], "inner")
    )
    class_counts = sums[:, 0, 0]
    prior = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if not class_counts.all():
        return QualityModel(prior, None)

    means, covariances = zip(*map(_mean_and_covariance, sums), strict=True)
    pooled = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(_mean_and_covariance(sums.sum(axis=0))[1])

    def build_gaussian(mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        blended = (1 - pooling) * covariance + pooling * pooled
        shrunk = (1 - shrinkage) * blended + np.diag(
            shrinkage * variances + _MIN_VARIANCE
        )
        return Gaussian(mean, np.linalg.inv(np.linalg.cholesky(shrunk)))

    return QualityModel(prior, tuple(map(build_gaussian, means, covariances)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents, and return each row's `doc_id` and `score`.

    The score lies between 0 and 1 and depends only on the text, so identical texts tie regardless
    of their ids. Null and empty texts are scored too. Texts are read once and never shuffled.
    """
    doc_stats = materialize(compute_document_stats(docs))
    model = fit_quality_model(doc_stats, labels)
    return doc_stats.select("doc_id", model.score(F.col("statistics")).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, unchanged and with no shuffle."""
    return docs.filter(model.score(text_statistics()) >= threshold)


def _class_moment_matrices(labelled: DataFrame) -> np.ndarray:
    """Sum outer(x, x) over the rows of each class, where x is 1 followed by the statistics."""
    terms = ["1D", *(f"statistics[{i}]" for i in range(len(STATISTICS)))]
    pairs = itertools.combinations_with_replacement(terms, 2)
    totals = labelled.groupBy("quality").agg(
        *(F.expr(f"sum({a} * {b})") for a, b in pairs)
    )
    sums = np.zeros((2, len(terms), len(terms)))
    rows, columns = np.triu_indices(len(terms))
    for quality, *values in totals.collect():
        sums[int(quality), rows, columns] = sums[int(quality), columns, rows] = values
    return sums


def _mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = sums[0, 1:] / sums[0, 0]
    return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
