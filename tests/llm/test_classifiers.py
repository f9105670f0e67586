"""Tests for the quality rules, the kernel classifier and the toxicity classifier, evaluated on held-out rows."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderledger.llm import kernel_quality, linear, queries
from orderledger.llm.fitting import fit_isotonic, fit_platt_scaling, sigmoid
from orderledger.llm.kernel_quality import (
    FourierFeatureMap,
    fit_kernel_quality,
    score_kernel_quality,
)
from orderledger.llm.labels import get_valid_labels, sample_labelled_docs
from orderledger.llm.ngrams import NgramFeatures
from orderledger.llm.quality_rules import apply_quality_rules, fit_quality_model
from orderledger.llm.text_statistics import TextCounts
from orderledger.llm.toxicity import (
    DensityFeatures,
    fit_toxicity_model,
    log_count_ratios,
    score_toxicity,
)
from tests.compare import assert_rows
from tests.llm.brute_force import base_counts, words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    VOCABULARY,
    make_labelled_rows,
    insert_toxic_words,
)

# Classifier name -> (fit function, scoring function, score column, label index in ``make_labelled_rows`` output).
CLASSIFIERS = {
    "rules": (fit_quality_model, apply_quality_rules, "probability", 3),
    "kernel": (fit_kernel_quality, score_kernel_quality, "score", 3),
    "toxicity": (fit_toxicity_model, score_toxicity, "score", 4),
}
TEXTS = st.lists(
    st.lists(st.sampled_from([*"aaab#é  \n\r ", "a a a a "]), max_size=40).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def training(spark, corpus_dir):
    return queries.read_training_tables(spark, corpus_dir)


@pytest.fixture(scope="module")
def models(training):
    return {name: fit(*training) for name, (fit, *_) in CLASSIFIERS.items()}


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_unseen_documents_get_accurate_probabilities(models, name):
    test_rows = make_labelled_rows(300, seed=9)
    probabilities = models[name].probabilities(pa.array([row[1] for row in test_rows]))
    labels = np.array([row[CLASSIFIERS[name][3]] for row in test_rows])
    assert np.mean((probabilities >= 0.5) == labels) >= 0.98
    assert np.mean((probabilities - labels) ** 2) < 0.02


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_edge_case_scores_depend_only_on_text(models, odd_docs, no_docs, name):
    _, score_fn, score_col, _ = CLASSIFIERS[name]
    scored_df = score_fn(odd_docs, models[name])
    expected_scores = [
        models[name].probabilities(pa.array([text or ""]))[0]
        for _, text, _ in EDGE_CASE_ROWS
    ]
    assert all(0 <= score <= 1 for score in expected_scores)
    expected = [
        (row[0], score, "extra") for row, score in zip(EDGE_CASE_ROWS, expected_scores)
    ]
    assert_rows(scored_df.select("doc_id", score_col, "`odd.name`"), expected)
    assert len(set(scored_df.columns)) == len(scored_df.columns)
    assert score_fn(no_docs, models[name]).collect() == []


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize("label", [None, 0, 1], ids=["no labels", "all 0", "all 1"])
def test_fits_edge_case_rows_with_single_class_or_no_labels(odd_docs, name, label):
    labels = odd_docs.select(
        "doc_id",
        *(F.lit(label).cast("int").alias(column) for column in ("quality", "toxic")),
    )
    scores = CLASSIFIERS[name][0](odd_docs, labels).probabilities(
        pa.array(["", "any text at all"])
    )
    default_score = 0 if name == "toxicity" else 0.5
    assert (
        scores == pytest.approx([default_score] * 2)
        if label is None
        else scores.round().tolist() == [label] * 2
    )


def test_held_out_labels_are_excluded_from_training(training):
    train_ids = {row.doc_id for row in training[1].collect()}
    assert train_ids == {
        doc_id for doc_id in range(500) if crc32(str(doc_id).encode()) % 5
    }


def test_drops_invalid_or_conflicting_labels_and_caps_sample_size(spark, training):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (4, 7), (None, 1)]
    assert_rows(
        get_valid_labels(
            spark.createDataFrame(rows, "doc_id long, toxic int"), "toxic"
        ),
        [(1, 1), (3, 0)],
    )
    assert sample_labelled_docs(*training, "toxic", max_rows=25).count() == 25


def test_shard_averaged_model_is_accurate_and_independent_of_partitioning(
    training, monkeypatch
):
    monkeypatch.setattr(linear, "_SHARD_BYTES", 80_000)
    docs, labels = training
    model, other_model = (
        fit_quality_model(docs.repartition(n_partitions), labels)
        for n_partitions in (1, 5)
    )
    assert np.array_equal(model.weights, other_model.weights)
    rows = make_labelled_rows(200, seed=9)
    assert (
        model.probabilities(pa.array([row[1] for row in rows])) >= 0.5
    ).tolist() == [row[3] == 1 for row in rows]


@given(TEXTS)
def test_text_counts_match_reference(texts):
    counts = TextCounts.of(pa.array(texts))
    columns = (
        counts.n_words,
        counts.word_chars,
        counts.kinds["symbol"],
        counts.line_counts()[1],
        counts.n_repeat_words,
    )
    assert list(zip(*(column.tolist() for column in columns))) == [
        base_counts(text)[:5] for text in texts
    ]
    assert np.isfinite(counts.statistics()).all()


def test_quality_thresholds_are_inclusive(models, documents):
    def with_repeat(length):
        return " ".join(
            [
                *VOCABULARY[:length],
                *VOCABULARY[100 : 200 - 2 * length],
                *VOCABULARY[:length],
            ]
        )

    texts = [
        " ".join(VOCABULARY[:19]),
        " ".join(VOCABULARY[:20]),
        with_repeat(15),
        with_repeat(16),
        None,
        LONG_TEXT,
    ]
    rows = sorted(apply_quality_rules(documents(texts), models["rules"]).collect())
    assert [row.base_failed for row in rows] == [True, False, False, True, True, False]
    assert (
        all(
            row.kept == (not row.base_failed and row.probability >= 0.5) for row in rows
        )
        and rows[-1].kept
    )


@given(TEXTS)
def test_features_are_the_distinct_ngrams_of_each_text(texts):
    def ngrams(text):
        tokens = words(text)
        char_ngrams = {
            f" {word} "[i : i + n]
            for word in tokens
            for n in (2, 4)
            for i in range(len(word) + 3 - n)
        }
        return char_ngrams | set(zip(tokens, tokens[1:]))

    blocks = NgramFeatures(char_sizes=(2, 4), word_sizes=(2,), bits=30).blocks(
        pa.array(texts)
    )
    assert [len(row) for block in blocks for row in block.buckets] == [
        len(ngrams(text)) for text in texts
    ]


def test_log_count_ratios_are_signed_by_class_and_zero_when_insignificant():
    clean = np.array([0, 900, 0, 0, 900, 90_000])
    toxic = np.array([60, 0, 1, 0, 100, 10_000])
    assert np.sign(log_count_ratios(clean, toxic, least_evidence=10)).tolist() == [
        1,
        -1,
        0,
        0,
        0,
        0,
    ]


def test_ngram_value_scales_with_density_and_has_a_lower_bound():
    features = DensityFeatures(
        char_sizes=(3,), bits=24, passage_ngrams=10, least_value=0.25
    )
    (block,) = features.blocks(pa.array(["x", "", "x" + " a" * 19, "x" + " a" * 9_999]))
    values = [
        sorted(row.tolist())
        for row in np.split(block.values, block.buckets.offsets[1:-1])
    ]
    assert values == [
        pytest.approx(row, abs=1e-3) for row in ([1], [], [0.625, 1], [0.25, 1])
    ]


def test_detects_toxic_words_at_end_of_long_text(models):
    suffix = insert_toxic_words(random.Random(1), "the last few words")
    assert models["toxicity"].probabilities(
        pa.array([LONG_TEXT, f"{LONG_TEXT} {suffix}"])
    ).round().tolist() == [0, 1]


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatureMap.draw(
        np.zeros(4), np.ones(4), 8000, bandwidth=2, seed=0
    )(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 8)).max() < 0.05


def test_normal_equations_summed_across_tasks_match_ridge_solution(
    training, monkeypatch
):
    monkeypatch.setattr(kernel_quality, "_ROWS_PER_TASK", 40)
    model = fit_kernel_quality(*training, penalty=0.5)
    rows = training[0].join(training[1], "doc_id").collect()
    features = model.fourier(
        TextCounts.of(pa.array([row.text for row in rows])).statistics()
    )
    labels = np.array([row.quality for row in rows])
    ridge = features.T @ features + 0.5 * np.eye(features.shape[1])
    assert model.weights == pytest.approx(
        np.linalg.solve(ridge, features.T @ (labels - labels.mean())), abs=1e-8
    )
    assert (np.diff(model.levels) >= 0).all()


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=8)
)
def test_isotonic_regression_matches_min_max_formula(bins):
    totals, counts = map(np.array, zip(*bins))

    def expected_value(i):
        ends = range(i + 1, len(bins) + 1)
        return max(
            min(totals[start:end].sum() / counts[start:end].sum() for end in ends)
            for start in range(i + 1)
        )

    assert fit_isotonic(totals, counts) == pytest.approx(
        [expected_value(i) for i in range(len(bins))]
    )


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(3, 10, 20_000)
    labels = (rng.random(len(margins)) < sigmoid(0.2 * margins - 1)).astype(int)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.2, -1), rel=0.06)
