"""A toxicity classifier using character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.llm.batches import map_batches, cache_per_worker, with_text_columns
from orderledger.llm.labels import sample_labelled_docs
from orderledger.llm.linear import (
    NUM_FOLDS,
    NgramClassifier,
    fit_calibrated,
    fit_logistic,
    assign_fold,
    iter_labelled_blocks,
    sum_by_bucket,
)
from orderledger.llm.ngrams import NgramFeatures, SparseRows

# Feature values are summed as fixed-point integers at this resolution, so the counts don't depend on task order.
_COUNT_UNIT = 2.0**-10


@dataclass(frozen=True)
class DensityFeatures(NgramFeatures):
    """N-gram features weighted by their density in the text.

    The value is 1 for an n-gram that occurs at least once per ``passage_ngrams`` n-grams, and decreases towards
    ``least_value`` for rarer ones. Long non-toxic texts contain many toxic-looking n-grams by chance, but each at low
    density. The lower bound keeps a few insults from being diluted, however long the text is.
    """

    as_shares: bool = True
    passage_ngrams: int = 1000
    least_value: float = 0.4

    def blocks(self, texts: pa.Array) -> Iterator[SparseRows]:
        for block in super().blocks(texts):
            density = np.minimum(block.values**2 * self.passage_ngrams, 1)
            yield SparseRows(
                block.buckets, self.least_value + (1 - self.least_value) * density
            )


TOXICITY_FEATURES = DensityFeatures(
    char_sizes=tuple(range(4, 13)), bits=20, plain_words=True
)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_rows: int = 8000,
    features: NgramFeatures = TOXICITY_FEATURES,
    least_evidence: float = 4.0,
    penalty: float = 2.0,
) -> NgramClassifier:
    """Fit a calibrated logistic regression on n-gram features scaled by ``log_count_ratios``.

    Only n-grams associated with the toxic class are used, so benign padding can't outweigh an insult.

    Trains on the full text of at most ``max_rows`` labelled documents. Null and conflicting labels are dropped, and
    duplicate ids count once. If there are no toxic examples, the model predicts every text as non-toxic.
    """
    with scratch.short_lived(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, label, max_rows)
        if sample.where("label = 1").isEmpty():
            return NgramClassifier(
                features, np.zeros(features.n_buckets, np.float32), -np.inf
            )
        count_jobs = (
            partial(
                _sum_features_by_class, sample.where(assign_fold() == fold), features
            )
            for fold in range(NUM_FOLDS)
        )
        fold_counts = scratch.run_concurrently(docs.sparkSession, *count_jobs)

        def fit(shards: DataFrame, folds: list[int]) -> NgramClassifier:
            ratios = log_count_ratios(
                *sum(fold_counts[fold] for fold in folds), least_evidence
            )
            return fit_logistic(shards, features, penalty, np.maximum(ratios, 0))

        # Refit on all folds, since a rare insult may only reach the evidence threshold in the full sample.
        return fit_calibrated(sample, fit, refit=True)


def score_toxicity(
    docs: DataFrame, model: NgramClassifier, *, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Texts are scored without truncation or a shuffle. Null and empty texts get the same score as a text with no toxic
    features. Duplicate rows are preserved. Existing columns with these names are replaced, and all other columns pass
    through. Empty input produces empty output.
    """
    get_classifier = cache_per_worker(docs.sparkSession, lambda: model)
    scored = with_text_columns(
        docs, lambda texts: (get_classifier().probabilities(texts),), "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def log_count_ratios(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, least_evidence: float
) -> np.ndarray:
    """Return the log ratio of each n-gram's relative frequency in the toxic class to that in the clean class.

    The two pseudo-counts are split in proportion to class size, so unseen n-grams are neutral. Each ratio is then
    shrunk according to its statistical significance, reaching 0 when its G statistic is at most ``least_evidence``.
    Without shrinkage, noise from the thousands of rare n-grams in a long text would outweigh its few insults.
    """
    ratios = np.zeros(len(clean_counts), np.float32)
    observed = np.flatnonzero(clean_counts + toxic_counts)
    counts = np.array([clean_counts[observed], toxic_counts[observed]], np.float32)
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    g_statistic = 2 * np.sum(
        counts * np.log(np.maximum(counts, 1) / (class_priors * counts.sum(axis=0))),
        axis=0,
    )
    log_counts = np.log(counts / class_priors + 2)
    ratios[observed] = (log_counts[1] - log_counts[0]) * np.maximum(
        1 - least_evidence / np.maximum(g_statistic, 1e-6), 0
    )
    return ratios


def _sum_features_by_class(rows: DataFrame, features: NgramFeatures) -> np.ndarray:
    """Sum each feature over the texts of each label (0 and 1), returning an array of shape ``(2, n_buckets)``."""
    n_buckets = features.n_buckets

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for block, labels in iter_labelled_blocks(batches, features):
            flat_indices = block.buckets.values + np.repeat(
                labels * n_buckets, block.buckets.lengths
            )
            np.add.at(
                counts, flat_indices, (block.values / _COUNT_UNIT).astype(np.int64)
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    sums = sum_by_bucket(
        map_batches(rows, sum_partition, "bucket int, value long"), 2 * n_buckets
    )
    return sums.reshape(2, n_buckets) * _COUNT_UNIT
