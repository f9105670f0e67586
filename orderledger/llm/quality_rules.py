"""A quality filter with fixed thresholds: two count-based rules and a minimum probability under an n-gram model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.llm.batches import cache_per_worker, with_text_columns
from orderledger.llm.labels import sample_labelled_docs
from orderledger.llm.linear import NgramClassifier, fit_calibrated, fit_logistic
from orderledger.llm.ngrams import NgramFeatures
from orderledger.llm.text_statistics import TextCounts

QUALITY_FEATURES = NgramFeatures(char_sizes=(2, 3), word_sizes=(1, 2), as_shares=True)
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive quality thresholds: a document exactly at a threshold passes."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_rows: int = 8000,
    features: NgramFeatures = QUALITY_FEATURES,
    penalty: float = 0.02,
) -> NgramClassifier:
    """Fit a logistic regression on word and character n-grams, calibrated to the probability that ``label`` is 1.

    Trains on the full text of at most ``max_rows`` labelled documents. Null and conflicting labels are dropped,
    and duplicate ids count once. With no labels every probability is 0.5, and with only one class every text is
    assigned to that class.
    """
    with scratch.short_lived(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, label, max_rows)
        return fit_calibrated(
            sample, lambda shards, _: fit_logistic(shards, features, penalty)
        )


def apply_quality_rules(
    docs: DataFrame,
    model: NgramClassifier,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and flags on each full ``text``, without a shuffle. Words are split on ASCII whitespace.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (count of ``#*$%&|<>``); ``n_dup_lines``
    (non-blank lines that duplicate an earlier line); ``n_repeat_words`` (words in any 8-gram that occurs more than
    once in the text); the model's ``probability``; ``base_failed`` (too short or too repetitive); and ``kept``.

    A null or empty text has counts of 0 and fails. Duplicate rows are preserved. Other columns pass through,
    unless an output column of the same name replaces them. Empty input produces empty output.
    """
    get_classifier = cache_per_worker(docs.sparkSession, lambda: model)

    def compute_metrics(texts: pa.Array) -> Sequence:
        counts = TextCounts.of(texts)
        _, n_dup_lines = counts.line_counts()
        base_metrics = (
            counts.n_words,
            counts.word_chars,
            counts.kinds["symbol"],
            n_dup_lines,
            counts.n_repeat_words,
        )
        return *base_metrics, get_classifier().probabilities(texts)

    n_words = F.col("n_words")
    failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    passed = ~failed & (F.col("probability") >= limits.min_probability)
    return with_text_columns(docs, compute_metrics, _METRICS_SCHEMA).withColumns(
        {"base_failed": failed, "kept": passed}
    )
