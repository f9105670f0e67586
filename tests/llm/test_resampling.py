"""Test the interning hash table against a dict, and importance resampling against a reference implementation."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderledger.llm.arrays import lengths_to_offsets
from orderledger.llm.interning import ByteSpans, SpanHashTable
from orderledger.llm.resampling import (
    HashedNgrams,
    fit_importance,
    gumbel_noise,
    intern_ngrams,
    resample,
    with_weights,
)
from orderledger.llm.terms import Terms
from tests.compare import assert_rows
from tests.llm.brute_force import importance_resample
from tests.llm.corpus import EDGE_CASE_ROWS, VOCABULARY, random_prose

BYTE_STRING_LISTS = st.lists(
    st.one_of(st.binary(max_size=70), st.text("a\0", max_size=18).map(str.encode)),
    max_size=60,
)


class CollidingSpans(ByteSpans):
    def xxhash64(self):
        return np.full(len(self), 2**64 - 1, np.uint64)


def make_spans(byte_strings, spans_cls=ByteSpans):
    sizes = np.array([len(value) for value in byte_strings], np.int64)
    return spans_cls(
        np.frombuffer(b"".join(byte_strings), np.uint8),
        lengths_to_offsets(sizes)[:-1],
        sizes,
    )


def test_xxhash64_matches_reference_at_every_length():
    byte_strings = [random.Random(size).randbytes(size) for size in range(100)]
    assert make_spans(byte_strings).xxhash64().tolist() == list(
        map(xxh64_intdigest, byte_strings)
    )


@pytest.mark.parametrize("kind", [ByteSpans, CollidingSpans])
@given(BYTE_STRING_LISTS)
def test_spans_share_a_slot_iff_bytes_are_equal(kind, byte_strings):
    byte_strings = byte_strings + byte_strings[::2]
    table = SpanHashTable(make_spans(byte_strings, kind))
    expected_counts = Counter(byte_strings)
    assert [
        byte_strings[index] for index in table.examples[table.slots]
    ] == byte_strings
    assert table.counts[table.slots].tolist() == [
        expected_counts[value] for value in byte_strings
    ]


@given(
    st.lists(st.text("abé  ", max_size=40), min_size=1, max_size=6),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_each_ngram_is_counted_once_across_small_tables(
    texts, max_words, words_per_table
):
    counts_per_text = [Counter() for _ in texts]
    terms = Terms.of(pa.array(texts))
    for ngrams in intern_ngrams(terms, HashedNgrams(max_words, 9973), words_per_table):
        assert ngrams.counts.sum() <= max_words * words_per_table
        for bucket_counts, slots in zip(
            counts_per_text, ngrams.occurrences, strict=True
        ):
            bucket_counts.update(ngrams.buckets[slots].tolist())
    for bucket_counts, words in zip(counts_per_text, map(str.split, texts)):
        expected_ngrams = (
            words[start : start + size]
            for size in range(1, max_words + 1)
            for start in range(len(words) - size + 1)
        )
        assert bucket_counts == Counter(
            crc32(" ".join(ngram).encode()) % 9973 for ngram in expected_ngrams
        )


@pytest.mark.parametrize(
    ("max_words", "n_buckets", "rows_per_task"),
    [(2, 10_000, 250_000), (3, 97, 5), (1, 1, 5)],
)
def test_weights_and_ranks_match_reference(
    documents, task_rows, max_words, n_buckets, rows_per_task
):
    rng = random.Random(30)
    texts = [random_prose(rng, rng.randint(0, 80)) for _ in range(300)]
    target = [random_prose(rng, 200), None]
    docs = documents(texts)
    task_rows(rows_per_task)
    resampled_df = resample(
        docs,
        fit_importance(docs, documents(target), HashedNgrams(max_words, n_buckets)),
        percent=90,
    )
    expected = importance_resample(
        list(enumerate(texts)), target, 90, max_words, n_buckets
    )
    assert_rows(resampled_df, expected, ignoring=["n_words"])
    assert (
        max(Counter(score for *_, score, rank in expected if rank).values()) > 1
    ), "some scores should tie"


def test_resampling_favours_target_distribution(documents):
    rng = random.Random(31)
    texts = [
        " ".join(rng.choices(VOCABULARY[n % 8 * 20 :][:20], k=40)) for n in range(480)
    ]
    docs = documents(texts[:400])
    selected_df = resample(
        docs, fit_importance(docs, documents(texts[400::8] * 100)), percent=10
    ).where("rank > 0")
    assert (
        selected_df.count() == 40 and selected_df.where("doc_id % 8 = 0").count() >= 36
    )


def test_noise_is_standard_gumbel_and_uncorrelated_across_seeds(spark):
    noise = (
        spark.range(20_000)
        .toDF("doc_id")
        .select(gumbel_noise(7).alias("one"), gumbel_noise(8).alias("other"))
    )
    mean, stddev, correlation = noise.agg(
        F.avg("one"), F.stddev("one"), F.corr("one", "other")
    ).first()
    assert (
        mean == pytest.approx(577, abs=30)
        and stddev == pytest.approx(1283, abs=30)
        and abs(correlation) < 0.03
    )


def test_handles_edge_case_rows(documents, odd_docs, no_docs):
    model = fit_importance(odd_docs, no_docs)
    rows = [row[:2] for row in EDGE_CASE_ROWS]
    assert_rows(
        resample(odd_docs, model, percent=100),
        importance_resample(rows, [], 100),
        ignoring=["n_words"],
    )
    assert with_weights(odd_docs, model).columns == [
        *odd_docs.columns,
        "n_features",
        "weight",
    ]

    duplicate_rows = [(doc_id, "word " * 20, "a") for doc_id in (1, 1, 1, None)]
    resampled_df = resample(documents(duplicate_rows), model, percent=67)
    assert_rows(
        resampled_df.select("doc_id", "rank"), [(1, 1), (1, 2), (1, None), (None, None)]
    )
    assert resample(no_docs, fit_importance(no_docs, odd_docs)).collect() == []
