"""Document quality scoring with regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over transformed text statistics. Spark aggregates the moments of all labelled
documents. Each class covariance is shrunk towards the pooled covariance and then towards a multiple of the identity
(Friedman, 1989), and factorised once. The score is the posterior probability of the good class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.batches import map_texts, configure_workers, run_start_mask
from touchledger.llm.corpus import binary_labels
from touchledger.llm.words import (
    CharClass,
    Words,
    to_code_points,
    hash_ngrams,
    classify_code_points,
)

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "spaces",
    "line_breaks",
    "stops",
    "symbols",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)
# Smoothing terms added to the denominators so that very short texts do not produce extreme ratios by chance.
_PRIOR_CHARACTERS = 40
_PRIOR_WORDS = 8
_MIN_VARIANCE = 1e-4


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, the ``STATISTICS`` features computed over each full text. Null text is treated as empty."""
    statistics = map_texts(
        docs,
        lambda texts: list(compute_text_statistics(texts)),
        "array<double>",
        1 << 18,
    )
    return docs.withColumn("statistics", statistics)


def compute_text_statistics(texts: list[str]) -> np.ndarray:
    """Compute features per text, with log sizes and arcsine-square-root ratios so that both are roughly Gaussian."""
    n_texts = len(texts)
    code_points, offsets = to_code_points(texts)
    bin_indices = np.repeat(
        np.arange(n_texts) * len(CharClass), np.diff(offsets)
    ) + classify_code_points(code_points)
    char_counts = np.bincount(bin_indices, minlength=n_texts * len(CharClass)).reshape(
        n_texts, len(CharClass)
    )
    words = Words.of(texts)
    text_indices = words.owners
    n_words = np.diff(words.offsets)
    word_masks = (
        words.lengths <= 3,
        words.lengths >= 12,
        ~run_start_mask(words.hashes, text_indices),
    )
    word_counts = [
        np.bincount(text_indices[mask], minlength=n_texts) for mask in word_masks
    ]
    word_counts += [
        _count_repeated_ngrams(words.hashes, text_indices, size, n_texts)
        for size in (1, 3)
    ]
    ratios = np.hstack(
        [
            char_counts[:, CharClass.CAPITAL :]
            / (np.diff(offsets) + _PRIOR_CHARACTERS)[:, None],
            np.column_stack(word_counts) / (n_words + _PRIOR_WORDS)[:, None],
        ]
    )
    mean_word_length = (
        np.bincount(text_indices, words.lengths, n_texts) + 5 * _PRIOR_WORDS
    ) / (n_words + _PRIOR_WORDS)
    return np.column_stack(
        [
            np.log(n_words + _PRIOR_WORDS),
            np.log(mean_word_length),
            np.arcsin(np.sqrt(ratios)),
        ]
    )


def _count_repeated_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, size: int, n_texts: int
) -> np.ndarray:
    """Count, per text, the n-grams of ``size`` words that already occurred earlier in that text."""
    ngrams = hash_ngrams(hashes, size)
    same_text = text_indices[: len(ngrams)] == text_indices[size - 1 :]
    index_bits = n_texts.bit_length()
    keys = np.sort(
        (
            text_indices[size - 1 :].astype(np.uint64) << (64 - index_bits)
            | ngrams >> index_bits
        )[same_text]
    )
    return np.bincount(
        (keys[~run_start_mask(keys)] >> (64 - index_bits)).astype(np.int64),
        minlength=n_texts,
    )


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution, stored as its mean and the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, omitting the constant term shared by all Gaussians of this dimension."""
        mahalanobis = np.square((points - self.mean) @ self.whitener.T).sum(axis=1)
        return np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    prior_log_odds: float
    poor: Gaussian
    good: Gaussian

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        log_odds = (
            self.prior_log_odds
            + self.good.log_density(statistics)
            - self.poor.log_density(statistics)
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 to the output of ``with_statistics``. Identical texts get identical scores."""
        configure_workers(doc_stats.sparkSession)

        def compute_posterior(statistics: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_matrix(statistics)))

        return doc_stats.withColumn(
            "score", F.arrow_udf(compute_posterior, "double")("statistics")
        )


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    pooling: float = 0.02,
    ridge: float = 0.02,
) -> QualityModel:
    """Fit the model on the rows from ``with_statistics`` whose ``doc_id`` has a label, where 1 means good quality.

    ``pooling`` and ``ridge`` are the weights of the two shrinkage targets. If either class has no examples, every
    text's score is the smoothed fraction of good examples, which is 0.5 when there are no labels.
    """
    configure_workers(doc_stats.sparkSession)
    labelled = doc_stats.select("doc_id", "statistics").join(
        binary_labels(labels, label_column), "doc_id"
    )
    partial_moments = labelled.mapInArrow(
        _compute_moments, "label int, cell int, total double"
    )
    n_features = len(STATISTICS)
    moments = np.zeros((2, n_features + 1, n_features + 1))
    for class_id, cell, total in (
        partial_moments.groupBy("label", "cell").sum("total").collect()
    ):
        moments[class_id].flat[cell] = total

    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(
            prior_log_odds, *[Gaussian.of(np.zeros(n_features), np.eye(n_features))] * 2
        )
    pooled_cov = (
        _scatter_matrix(moments[0]) + _scatter_matrix(moments[1])
    ) / counts.sum()
    # Scale the identity target by each feature's overall variance.
    variances = (
        np.diag(_scatter_matrix(moments.sum(axis=0))) / counts.sum() + _MIN_VARIANCE
    )
    gaussians = []
    for class_moments, count in zip(moments, counts):
        blended_cov = (1 - pooling) * _scatter_matrix(
            class_moments
        ) / count + pooling * pooled_cov
        ridge_target = np.diag(variances) * max(
            np.mean(np.diag(blended_cov) / variances), _MIN_VARIANCE
        )
        gaussians.append(
            Gaussian.of(
                class_moments[0, 1:] / count,
                (1 - ridge) * blended_cov + ridge * ridge_target,
            )
        )
    return QualityModel(prior_log_odds, *gaussians)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate each class's Gram matrix of ``[1, *statistics]``, which holds the count, sums and second moments."""
    totals = np.zeros((2, (len(STATISTICS) + 1) ** 2))
    for batch in batches:
        features = np.column_stack(
            [np.ones(batch.num_rows), _to_matrix(batch["statistics"])]
        )
        for class_id in (0, 1):
            class_features = features[batch["label"].to_numpy() == class_id]
            totals[class_id] += (class_features.T @ class_features).ravel()
    class_ids, cells = np.argwhere(totals).astype(np.int32).T
    yield pa.record_batch(
        {"label": class_ids, "cell": cells, "total": totals[class_ids, cells]}
    )


def _scatter_matrix(moments: np.ndarray) -> np.ndarray:
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
