"""Test substring deduplication against a brute-force index of all word windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderledger.llm import repeats
from orderledger.llm.arrays import RaggedArray
from orderledger.llm.repeats import drop_repeats
from tests.compare import CollectedResult, assert_rows
from tests.llm.brute_force import find_repeated_positions, words
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, random_prose, random_words


def assert_removal_matches_reference(deduplicated, rows, min_words=13):
    def summarize(doc_id, remaining_words, n_words, removed_positions):
        return repr((doc_id, remaining_words, n_words, sorted(removed_positions)))

    rows, expected, actual = [row[:2] for row in rows], [], []
    for (doc_id, text), removed_positions in zip(
        rows, find_repeated_positions(rows, min_words)
    ):
        remaining_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        expected.append(
            summarize(doc_id, remaining_words, len(words(text)), removed_positions)
        )
    for row in deduplicated.collect():
        removed_positions = [pos for span in row.repeats for pos in range(*span)]
        assert row.n_removed == len(removed_positions)
        assert all(
            prev_span.stop < next_span.start
            for prev_span, next_span in zip(row.repeats, row.repeats[1:])
        )
        actual.append(
            summarize(row.doc_id, words(row.text), row.n_words, removed_positions)
        )
    assert sorted(actual) == sorted(expected)


def test_removes_only_repeats_of_at_least_13_words_at_every_alignment(documents):
    rng, texts, expected = random.Random(20), [], []
    for shift in range(8):
        for size in (12, 13, 60):
            prefix = random_words(rng, shift)
            passage = random_words(rng, size)
            suffix = f"end-{shift}-{size}"
            texts += [
                " ".join([*prefix, *passage]),
                f"start {'\n'.join(passage)}\t{suffix}",
            ]
            expected += [
                (texts[-2], 0),
                (texts[-1], 0) if size == 12 else (f"start \t{suffix}", size),
            ]
    assert_rows(drop_repeats(documents(texts)).select("text", "n_removed"), expected)


@pytest.mark.parametrize(
    ("min_words", "crowd_docs"),
    [(13, 1024), (13, 20), (8, 1), (5, 40), (2, 3), (1, 1024)],
)
def test_small_vocabulary_with_many_contexts_per_anchor_matches_reference(
    documents, min_words, crowd_docs
):
    rng = random.Random(min_words)
    vocabulary = ["a", "A", *map(str, range(round(4000 ** (1 / min_words)) - 2))]
    texts = (
        "".join(
            word + rng.choice("   \n") for word in rng.choices(vocabulary, k=n % 45)
        )
        for n in range(150)
    )
    rows = [(rng.choice([None, *range(-20, 100)]), text, "a") for text in texts]
    deduplicated = CollectedResult(
        drop_repeats(
            documents(rows), min_words=min_words, shard_bytes=400, crowd_docs=crowd_docs
        )
    )
    assert_removal_matches_reference(deduplicated, rows, min_words)
    assert (
        0.1
        < sum(row.n_removed for row in deduplicated.collect())
        / sum(row.n_words for row in deduplicated.collect())
        < 0.9
    )


@pytest.mark.parametrize(("fan_out", "n_relay_layers"), [(5, 1), (3, 2)])
def test_relay_layers_preserve_hits_and_shuffle_once_per_direction(
    documents, fan_out, n_relay_layers
):
    rng = random.Random(23)
    passages = [" ".join(random_words(rng, 10 + n % 9)) for n in range(90)]
    footer = " ".join(random_words(rng, 15))
    texts = (
        f"{random_prose(rng, n % 20)} {rng.choice(passages)} {footer * (n % 3 == 0)}"
        for n in range(200)
    )
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate([*texts, None, "", "too short"])
    ]
    shard_bytes = sum(len(text or "") + 8 for _, text, _ in rows) // 120
    deduplicated = CollectedResult(
        drop_repeats(
            documents(rows), shard_bytes=shard_bytes, crowd_docs=30, fan_out=fan_out
        )
    )
    assert_removal_matches_reference(deduplicated, rows)
    assert (
        deduplicated.plan.partition("== Initial Plan ==")[0].count("- Exchange")
        == 5 + 2 * n_relay_layers
    )


@pytest.mark.parametrize("n_shards", [32_768, 32_769, 50_000_000])
def test_lookup_fan_out_and_payload_are_bounded_at_large_shard_counts(n_shards):
    shard = pa.table(
        {
            "doc_id": [1],
            "text": [" ".join(map(str, range(300_000)))],
            "shard": [n_shards - 1],
        }
    )
    search = repeats._RepeatSearch(min_words=13, crowd_docs=1024, n_shards=n_shards)
    destinations, _, *packed_columns = search.lookups(shard)
    assert (
        len(set(destinations)) == len(destinations) <= search.fan_out
        and destinations.max() < search.n_buckets
    )
    assert sum(len(row) for column in packed_columns for row in column) < 8 * 300_000


@given(st.lists(st.lists(st.integers(0, 2**64 - 1)).map(sorted)))
def test_delta_encoded_keys_round_trip(rows):
    keys = RaggedArray.from_lengths(
        np.array([key for row in rows for key in row], np.uint64), list(map(len, rows))
    )
    column = pa.chunked_array([repeats._delta_encode_keys(keys)], pa.binary())
    assert [row.tolist() for row in repeats._delta_decode_keys(column)] == rows


def test_fingerprint_collisions_cause_no_false_positives(documents, monkeypatch):
    rng = random.Random(21)
    texts = [random_prose(rng, 60) for _ in range(10)]
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate([*texts, f"{texts[0][:200]} {texts[1][100:]}"])
    ]
    monkeypatch.setattr(repeats._RepeatSearch, "keys", lambda _, hashes: hashes & 3)
    assert_removal_matches_reference(drop_repeats(documents(rows)), rows)


@pytest.mark.usefixtures("spark")
def test_passage_shared_by_all_documents_avoids_skew_and_is_sent_once_per_shard():
    rng = random.Random(22)
    passage = " ".join(random_words(rng, 30))
    texts = [
        f"{' '.join(random_words(rng, 9))} {passage} {' '.join(random_words(rng, 9))}"
        for _ in range(600)
    ]
    shard = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "shard": [0] * len(texts)}
    )
    search = repeats._RepeatSearch(min_words=13, crowd_docs=100, n_shards=7)
    hits = repeats._make_group_udf(search.probe, repeats._HIT_SCHEMA)(
        repeats._make_group_udf(search.lookups, repeats._LOOKUP_SCHEMA)(shard)
    )
    sites = repeats._make_cogroup_udf(search.sites, repeats._SITE_SCHEMA)(
        shard, hits
    ).drop_null()
    assert len(sites["words"].unique()) == sites.num_rows
    bucket_counts = np.bincount(sites["bucket"].to_numpy())
    assert bucket_counts.max() < 1.3 * bucket_counts.min()


def test_plan_shuffles_text_once_without_broadcast(documents):
    plan = CollectedResult(
        drop_repeats(documents(["one text", "another"]))
    ).plan.partition("== Initial Plan ==")[0]
    assert (plan.count("- Exchange"), plan.count("ReusedExchange")) == (
        5,
        2,
    ) and "Broadcast" not in plan


def test_handles_edge_case_rows(documents, odd_docs, no_docs):
    assert_removal_matches_reference(
        drop_repeats(odd_docs, min_words=2), EDGE_CASE_ROWS, 2
    )
    repetitive_text = "again " * 5000
    rows = [
        (1, LONG_TEXT, "a"),
        (1, LONG_TEXT, "a"),
        (2, repetitive_text, "a"),
        (3, repetitive_text, "a"),
        (None, f"new {LONG_TEXT}", "a"),
    ]
    expected = [
        (1, LONG_TEXT, 0),
        (1, LONG_TEXT, 0),
        (2, repetitive_text, 0),
        (3, " ", 5000),
        (None, "new ", 60_000),
    ]
    assert_rows(
        drop_repeats(documents(rows)).select("doc_id", "text", "n_removed"), expected
    )
    assert drop_repeats(no_docs).collect() == []
    with pytest.raises(ValueError, match="min_words"):
        drop_repeats(no_docs, min_words=0)
