"""Test that word-by-word encoding produces the same token IDs as encoding whole texts."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderledger.llm import tokenizing
from orderledger.llm.bpe import BytePairCodec, decode_ids, encode_texts
from orderledger.llm.tokenizing import DocumentEncoder
from tests.compare import assert_rows
from tests.llm.brute_force import (
    reference_token_ids,
    merge_ranks,
    rank_encoding,
    tokenizer_path,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS

# Covers every character class in the split pattern, plus letters and multi-byte spaces that share a trailing UTF-8 byte.
EDGE_CASE_FRAGMENTS = [
    *"ast'  \n\t1.é \u0085 　 à\x1c\x00ก中😀Ⅷ²",
    "'ll",
    "'re",
    " the",
    "\r\n",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


@cache
def encoder(name="byte_bpe_50k.json", end_id=1):
    return DocumentEncoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8"), end_id
    )


@cache
def codec(name):
    return BytePairCodec(merge_ranks(name))


def as_lists(ragged):
    return [row.tolist() for row in ragged]


@given(TEXTS)
@settings(max_examples=300)
def test_cached_word_encoding_matches_reference_tokenizer(texts):
    assert as_lists(encoder()(pa.array(texts))) == [
        [*reference_token_ids(text), 1] for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_WORDS", 5)
    for text in (LONG_TEXT[:900], "", LONG_TEXT[500:2000]):
        assert as_lists(encoder()(pa.array([text]))) == [
            [*reference_token_ids(text), 1]
        ]


def test_other_tokenizer_types_encode_whole_texts_and_large_ids_use_four_bytes():
    texts = ["", "Two  Words, don't"]
    name = "word_bpe_49k.json"
    assert as_lists(encoder(name, 70_000)(pa.array(texts))) == [
        [*reference_token_ids(text, name), 70_000] for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@given(TEXTS)
@settings(max_examples=150)
def test_vectorized_bpe_matches_tiktoken_and_round_trips(name, texts):
    ids = codec(name).encode(pa.array(texts))
    assert as_lists(ids) == [
        rank_encoding(name).encode_ordinary(text) for text in texts
    ]
    assert [row.tobytes().decode() for row in codec(name).decode(ids)] == texts


def test_equal_ranks_merge_leftmost_first_at_every_length():
    name = "byte_bpe_50k.tiktoken"
    letters = "".join(filter(str.isalpha, LONG_TEXT[:900]))
    texts = [
        text
        for length in range(1, 300)
        for text in ("a" * length, "=" * length, letters[:length])
    ]
    assert as_lists(codec(name).encode(pa.array(texts))) == [
        rank_encoding(name).encode_ordinary(t) for t in texts
    ]


def test_custom_split_pattern_is_applied_to_whole_texts():
    pattern = r"[^\n]+|\n"
    text = "one line, of words.\n\nand another"
    ids = BytePairCodec(merge_ranks(), pattern).encode(pa.array([text]))
    assert as_lists(ids) == [rank_encoding(pattern=pattern).encode_ordinary(text)]


def test_edge_case_rows_are_encoded_and_decoded(odd_docs, no_docs):
    decoded_df = decode_ids(encode_texts(odd_docs))
    assert decoded_df.columns == [*odd_docs.columns, "decoded"]
    expected = [
        (doc_id, rank_encoding().encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(decoded_df.select("doc_id", "ids", "decoded"), expected)
    assert encode_texts(no_docs, decode=True).collect() == []


def test_null_and_unknown_ids_decode_to_empty_bytes(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    assert_rows(decode_ids(ids_df).select("decoded"), [(b"",), (b"",), (b"ab",)])


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        encode_texts(invalid_utf8_df, decode=True).select("decoded").first()[0]
        == "a�b".encode()
    )
