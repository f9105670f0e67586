"""Tests for posting list compression (round trips) and BM25 search (compared with brute-force scoring)."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderledger.llm.arrays import RaggedArray
from orderledger.llm.lexical_search import Bm25, LexicalIndex, write_segment
from orderledger.llm.max_score import ShardSearcher
from orderledger.llm.postings import (
    PostingLists,
    compress,
    decode_varbytes,
    encode_varbytes,
)
from tests.compare import assert_rows
from tests.llm.brute_force import top_k_by_bm25
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, VOCABULARY


def build_posting_lists(frequencies, block_size):
    """Build posting lists from a term-document matrix, using each term frequency as its impact score."""
    terms, docs = np.nonzero(frequencies)
    term_freqs = frequencies[terms, docs]
    columns = compress(
        RaggedArray.from_lengths(docs, np.bincount(terms)),
        term_freqs,
        term_freqs,
        block_size,
    )
    names = ["last_docs", "most_times", "least_spacing", "block_bytes", "blocks"]
    return PostingLists.from_table(
        pa.table(list(columns), names), lambda max_tf, _: max_tf
    )


def random_frequencies(seed, densities, n_docs):
    rng = np.random.default_rng(seed)
    shape = len(densities), n_docs
    frequencies = (rng.random(shape) < np.array(densities)[:, None]) * rng.integers(
        1, 4, shape
    )
    frequencies[np.arange(len(densities)), rng.integers(0, n_docs, len(densities))] = 1
    return frequencies


def zipf_text(rng, n_words):
    return " ".join(VOCABULARY[int(400 ** rng.random()) - 1] for _ in range(n_words))


def make_queries_df(spark, rows):
    return spark.createDataFrame(rows, "query_id long, text string")


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varbyte_encoding_round_trips(numbers):
    assert (
        decode_varbytes(encode_varbytes(np.array(numbers, np.int64)).values)[0].tolist()
        == numbers
    )


@pytest.mark.parametrize("block_size", [1, 3, 64])
def test_blocks_decode_in_any_order(block_size):
    frequencies = random_frequencies(0, [0.001, 0.1, 1.0], 2000) ** 9
    postings = build_posting_lists(frequencies, block_size)
    blocks = np.random.default_rng(1).permutation(postings.no_block)
    docs, term_freqs = postings.decode(blocks)
    restored = np.zeros_like(frequencies)
    restored[np.repeat(postings.ends[blocks] >> 32, docs.lengths), docs.values] = (
        term_freqs
    )
    assert (restored == frequencies).all()


@given(
    st.integers(0, 10**6),
    st.integers(1, 3000),
    st.integers(1, 30),
    st.sampled_from([1, 4, 64]),
)
def test_shard_top_k_is_exact_with_ties_and_zero_weight_terms(
    seed, n_docs, k, block_size
):
    frequencies = random_frequencies(seed, [0.002, 0.02, 0.1, 0.5, 0.9, 1.0], n_docs)
    weights = np.random.default_rng(seed).integers(0, [40, 20, 9, 4, 3, 2])
    searcher = ShardSearcher(
        build_posting_lists(frequencies, block_size), n_docs, lambda tf, _: tf
    )
    docs, scores = searcher.top(np.arange(len(weights)), weights, k)
    exact_scores = weights @ frequencies
    assert (
        docs.tolist()
        == sorted(np.flatnonzero(exact_scores), key=lambda doc: -exact_scores[doc])[:k]
    )
    assert (scores == exact_scores[docs]).all()


def test_block_max_pruning_skips_blocks_that_list_max_would_decode():
    frequencies = np.ones((2, 64_000), np.int64)
    frequencies[1, np.arange(64_000) % 10 > 0] = 0
    frequencies[0, :100], frequencies[0, 40_000] = 2, 3
    searcher = ShardSearcher(
        build_posting_lists(frequencies, 64), 64_000, lambda tf, _: tf
    )
    with patch.object(
        PostingLists, "decode", autospec=True, side_effect=PostingLists.decode
    ) as decode_spy:
        docs, _ = searcher.top(np.arange(2), np.array([1, 100]), 3)
    decoded_blocks = np.concatenate(
        [call.args[1] for call in decode_spy.call_args_list]
    )
    assert docs.tolist() == [40_000, 0, 10]
    assert (decoded_blocks < searcher.lists.first_blocks[1]).sum() == 256 // 64 + 1


def test_length_norms_do_not_overflow_on_large_corpus():
    assert Bm25(n_docs=10**11, n_terms=10**14).norms(
        np.array([10**9])
    ).tolist() == [75 + 25 * 10**6]


@given(
    st.lists(
        st.tuples(st.integers(1, 10**5), st.integers(0, 10**6)), min_size=1, max_size=5
    ),
    st.integers(1, 10**6),
    st.integers(0, 30),
    st.sampled_from([0, 25, 75, 99, 100]),
)
def test_impacts_never_exceed_block_upper_bound(
    postings, n_terms, k1_tenths, b_percent
):
    bm25, (tf, other_terms) = (
        Bm25(7, 7 + n_terms, k1_tenths, b_percent),
        np.array(postings).T,
    )
    lengths = tf + other_terms
    assert bm25.impacts(tf, bm25.norms(lengths)).max() <= bm25.ceilings(
        tf.max(), min(lengths // tf)
    )


def test_single_posting_upper_bound_is_within_one_percent():
    bm25 = Bm25(10, 3000)
    tf = np.array([1, 1, 3, 40])
    lengths = np.array([5, 2000, 301, 900])
    assert (
        bm25.ceilings(tf, lengths // tf) < 1.01 * bm25.impacts(tf, bm25.norms(lengths))
    ).all()


def test_separately_written_segments_rank_as_one_index(
    spark, documents, no_docs, tmp_path
):
    rng = random.Random(41)
    short_rows = [
        (n, zipf_text(rng, rng.randint(0, 9)), "a") for n in range(0, 1200, 2)
    ]
    long_rows = [
        (n, zipf_text(rng, rng.randint(50, 300)), "a") for n in range(1, 600, 2)
    ] + short_rows[:40]
    for name, docs in {
        "short": documents(short_rows),
        "long": documents(long_rows),
        "empty": no_docs,
    }.items():
        write_segment(docs, tmp_path / name, block_size=4)
    queries = {size: zipf_text(rng, size) for size in range(1, 12)}
    for names, rows in (
        (["short"], short_rows),
        (["short", "empty", "long"], short_rows + long_rows),
    ):
        index = LexicalIndex.open(spark, *(tmp_path / name for name in names))
        expected = top_k_by_bm25([row[:2] for row in rows], queries, 5)
        assert_rows(
            index.search(make_queries_df(spark, list(queries.items())), 5), expected
        )


@pytest.mark.parametrize(
    ("shard_bytes", "rows_per_task"), [(2**25, 250_000), (9000, 1)]
)
def test_ranking_is_exact_across_shards_and_query_batches(
    spark, documents, task_rows, shard_bytes, rows_per_task
):
    rng = random.Random(40)
    texts = [f"Everywhere, {zipf_text(rng, rng.randint(0, 60))}" for _ in range(900)]
    texts += [texts[0]] * 450
    rows = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    queries = dict(
        enumerate(
            [texts[0], "EVERYWHERE", *(zipf_text(rng, size) for size in range(1, 25))]
        )
    )
    docs = documents([(*row, "a") for row in rows])
    task_rows(rows_per_task)
    index = LexicalIndex.build(docs, shard_bytes=shard_bytes, block_size=8)
    assert_rows(
        index.search(make_queries_df(spark, list(queries.items())), 7, block_terms=60),
        top_k_by_bm25(rows, queries, 7),
    )


def test_handles_edge_case_documents_and_queries(spark, odd_docs, no_docs):
    query_rows = [
        (1, "ROW"),
        (1, "ROW"),
        (2, None),
        (3, "?!"),
        (4, "unheard"),
        (5, LONG_TEXT),
        (None, "Ünï"),
        (None, "12"),
    ]
    queries_df = make_queries_df(spark, query_rows).selectExpr(
        "*", "'extra' AS term", "'extra' AS score"
    )
    index = LexicalIndex.build(odd_docs)
    expected = top_k_by_bm25(
        [row[:2] for row in EDGE_CASE_ROWS], {1: "row", 5: LONG_TEXT, None: "Ünï 12"}
    )
    assert [hit[2] for hit in expected if hit[0] == 1] == [5, 5, None]
    assert_rows(index.search(queries_df), expected)
    assert index.search(queries_df.limit(0)).collect() == []
    assert LexicalIndex.build(no_docs).search(queries_df).collect() == []
