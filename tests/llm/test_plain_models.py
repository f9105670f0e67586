"""Test distributed classifier features, training and scoring against reference models, kept small by using few hash buckets."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderledger.llm import queries, toxicity
from orderledger.llm.labels import sample_labelled_docs
from orderledger.llm.linear import assign_fold
from orderledger.llm.quality_rules import QUALITY_FEATURES, fit_quality_model
from orderledger.llm.text_statistics import TextCounts
from tests.llm import plain_models
from tests.llm.corpus import make_labelled_rows

# Short excerpts carry little signal for either class, so their probabilities spread between 0 and 1.
UNSEEN_TEXTS = [
    "",
    *(text[: 10 + 3 * doc_id] for doc_id, text, *_ in make_labelled_rows(120, seed=9)),
]
TEXT_FRAGMENTS = [*"aZ7#!.,-é😀\x00  \n\r", "a a a a ", "x" * 20]


def load_training_data(spark, corpus_dir, label):
    sample = sample_labelled_docs(
        *queries.read_training_tables(spark, corpus_dir), label, max_rows=1000
    )
    texts, labels, folds = zip(*sample.select("text", "label", assign_fold()).collect())
    return sample, texts, np.array(labels), np.array(folds)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
    )
)
def test_text_statistics_match_reference(texts):
    expected = [plain_models.statistics(text) for text in texts]
    assert TextCounts.of(pa.array(texts)).statistics() == pytest.approx(
        np.array(expected)
    )


def test_toxicity_counts_ratios_and_scores_match_reference(spark, corpus_dir):
    features = replace(toxicity.TOXICITY_FEATURES, bits=13)
    sample, texts, labels, folds = load_training_data(spark, corpus_dir, "toxic")
    x_train, x_test = (
        np.array([plain_models.toxicity_densities(text, features) for text in split])
        for split in (texts, UNSEEN_TEXTS)
    )
    counts = np.array([x_train[labels == label].sum(axis=0) for label in (0, 1)])
    assert toxicity._sum_features_by_class(sample, features) == pytest.approx(
        counts, rel=0.003
    )
    assert toxicity.log_count_ratios(*counts, 4.0) == pytest.approx(
        plain_models.log_count_ratios(*counts, 4), abs=1e-4
    )

    model = toxicity.fit_toxicity_model(
        *queries.read_training_tables(spark, corpus_dir), features=features
    )
    fit = partial(plain_models.scaled_logistic_regression, least_evidence=4, penalty=2)
    expected = plain_models.calibrated(fit, x_train, labels, folds, x_test, refit=True)
    assert model.probabilities(pa.array(UNSEEN_TEXTS)) == pytest.approx(
        expected, abs=0.01
    )
    assert expected.min() < 0.1 and expected.max() > 0.9


def test_quality_model_matches_reference(spark, corpus_dir):
    def build_dense_features(texts):
        rows = np.zeros((len(texts), features.n_buckets))
        for row, text in zip(rows, texts):
            (block,) = features.blocks(pa.array([text]))
            row[block.buckets.values] = block.values
        return rows

    features = replace(QUALITY_FEATURES, bits=8)
    _, texts, labels, folds = load_training_data(spark, corpus_dir, "quality")
    model = fit_quality_model(
        *queries.read_training_tables(spark, corpus_dir), features=features
    )
    fit = partial(plain_models.logistic_regression, penalty=0.02)
    expected = plain_models.calibrated(
        fit,
        build_dense_features(texts),
        labels,
        folds,
        build_dense_features(UNSEEN_TEXTS),
    )
    assert model.probabilities(pa.array(UNSEEN_TEXTS)) == pytest.approx(
        expected, abs=0.01
    )
    assert expected.min() < 0.1 and expected.max() > 0.9
