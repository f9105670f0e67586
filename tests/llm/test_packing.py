"""Test sequence packing against a reference deficit round-robin simulation."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderledger.llm.packing import (
    RoundRobinSchedule,
    SharedQueue,
    assemble_sequences,
    pack_documents,
)
from tests.llm.brute_force import deficit_round_robin, id_bytes, reference_token_ids
from tests.llm.corpus import EDGE_CASE_ROWS, random_prose

_rng = random.Random(2)
ROWS = [
    (doc_id, random_prose(_rng, _rng.randint(0, 120)), _rng.choice("aaaabbc"))
    for doc_id in range(150)
]
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def flatten_packed_tokens(segments_df, sequence_length):
    """Return tokens as (source, doc_id, position, token_id) in sequence order, asserting there are no gaps."""
    stream = []
    for segment in sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert segment.sequence_id * sequence_length + segment.offset == len(stream)
        assert (
            0
            < segment.length
            == len(segment.ids) // 4
            <= sequence_length - segment.offset
        )
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        stream += [
            (segment.source, segment.doc_id, pos, token_id)
            for pos, token_id in enumerate(ids, segment.start)
        ]
    return stream


def expected_token_stream(rows):
    return [
        (source, doc_id, pos, token_id)
        for doc_id, text, source in rows
        for pos, token_id in enumerate([*reference_token_ids(text), 1])
    ]


@given(
    st.lists(st.tuples(st.integers(1, 60), st.floats(0, 1)), min_size=1, max_size=5),
    st.integers(1, 40),
)
def test_closed_form_schedule_matches_deficit_round_robin(queues, window):
    totals, shares = map(np.array, zip(*queues))
    schedule = RoundRobinSchedule.for_mixture(totals, shares, window)
    tokens = [
        [(queue, pos) for pos in range(total)] for queue, total in enumerate(totals)
    ]
    stream = deficit_round_robin(
        tokens, [Fraction(int(quantum), 2**16) for quantum in schedule.quanta]
    )
    _, _, positions = schedule.runs(
        *map(np.array, zip(*stream)), np.ones(len(stream), np.int64)
    )
    assert positions.tolist() == list(range(len(stream)))


def test_deficits_are_carried_across_windows_and_partitions(documents, configure):
    configure(MULTI_PARTITION_CONF)
    shares = {"a": 45 / 128, "b": 70 / 128}
    segments_df = pack_documents(documents(ROWS), shares=shares, sequence_length=50)
    queues = [
        expected_token_stream(row for row in ROWS if row[2] == source)
        for source in "cab"
    ]
    quanta = [50 * share for share in (1 - sum(shares.values()), *shares.values())]
    assert flatten_packed_tokens(segments_df, 50) == deficit_round_robin(queues, quanta)


@pytest.mark.parametrize("window_sequences", [1, 4])
def test_windows_match_corpus_mixture_by_default(documents, window_sequences):
    stream = flatten_packed_tokens(
        pack_documents(
            documents(ROWS), sequence_length=128, window_sequences=window_sequences
        ),
        128,
    )
    totals = Counter(source for source, *_ in stream)
    window = 128 * window_sequences
    assert sorted(stream) == sorted(expected_token_stream(ROWS))
    for start in range(0, len(stream) - 2 * window, window):
        window_counts = Counter(source for source, *_ in stream[start : start + window])
        assert all(
            abs(window_counts[source] - window * totals[source] / len(stream))
            < len(totals)
            for source in totals
        )


def test_sources_over_queue_limit_keep_their_shares(documents):
    rows = [(n, " a" * (150 + n // 2), f"site {n // 2}") for n in range(200)] + [
        (200, " b" * 20_000, "books")
    ]
    stream = flatten_packed_tokens(pack_documents(documents(rows)), 2048)
    totals = Counter(source for source, *_ in stream)
    assert sorted(stream, key=lambda token: token[0]) == sorted(
        expected_token_stream(rows)
    )
    for start in range(0, len(stream) - 2 * 2048, 2048):
        window_counts = Counter(source for source, *_ in stream[start : start + 2048])
        assert abs(window_counts["books"] - 2048 * totals["books"] / len(stream)) < 65
        cumulative_counts = Counter(source for source, *_ in stream[: start + 2048])
        for source, total in totals.items():
            per_window = 2048 * total / len(stream)
            assert (
                abs(cumulative_counts[source] - per_window * (start // 2048 + 1))
                < per_window + 4
            )


def test_sources_over_max_sources_pool_shares_and_preserve_tokens(documents, configure):
    configure(MULTI_PARTITION_CONF)
    rows = [
        (doc_id, text, "host 075" if source == "a" else f"host {doc_id:03d}")
        for doc_id, text, source in ROWS
    ]
    stream = flatten_packed_tokens(
        pack_documents(
            documents(rows), sequence_length=200, max_queues=1, max_sources=3
        ),
        200,
    )
    assert sorted(stream) == sorted(expected_token_stream(rows))
    groups = [(source > "host 075") - (source < "host 075") for source, *_ in stream]
    for end in range(200, len(stream), 200):
        assert all(
            abs(groups[:end].count(group) - end * groups.count(group) / len(groups)) < 5
            for group in (-1, 0, 1)
        )


@given(
    st.lists(st.lists(st.integers(1, 30), max_size=3), min_size=1, max_size=9).filter(
        any
    ),
    st.integers(1, 40),
)
def test_shared_queue_schedules_each_token_once_and_preserves_mixture(
    doc_lengths, window
):
    sizes = np.array([sum(lengths) for lengths in doc_lengths])
    total = sizes.sum(keepdims=True)
    queue = SharedQueue(
        RoundRobinSchedule.for_mixture(total, total, window), np.cumsum([0, *sizes])
    )
    docs = [
        (source, sum(lengths[:n]), length)
        for source, lengths in enumerate(doc_lengths)
        for n, length in enumerate(lengths)
    ]
    positions = {}
    for doc, start, pos in zip(*queue.runs(*map(np.array, zip(*docs)))):
        source, doc_offset, length = docs[doc]
        positions |= {
            (source, doc_offset + i): pos + i - start for i in range(start, length)
        }
    order = sorted(positions, key=positions.get)
    assert sorted(positions.values()) == list(range(sizes.sum()))
    assert sorted(order, key=lambda token: token[0]) == sorted(order)
    for end in range(window, len(order), window):
        cumulative_counts = np.bincount(
            [source for source, _ in order[:end]], minlength=len(sizes)
        )
        assert (abs(cumulative_counts - end * sizes / total) < 4).all()


def test_shared_queue_is_exact_when_products_exceed_64_bits():
    sizes = np.array([3**27, 5**18, 7**15])
    total = sizes.sum(keepdims=True)
    sources = np.arange(3)
    queue = SharedQueue(
        RoundRobinSchedule.for_mixture(total, total, 1), np.cumsum([0, *sizes])
    )
    for tokens in (sizes // 3, sizes - 1):
        rounds = queue.round_of(sources, tokens)
        assert all(
            (queue.sent(sources, rounds + delta)[0] == tokens + delta).all()
            for delta in (0, 1)
        )


def test_edge_case_rows_and_sources_over_queue_limit_preserve_tokens(odd_docs, no_docs):
    assert Counter(
        flatten_packed_tokens(pack_documents(odd_docs, max_queues=1), 2048)
    ) == Counter(expected_token_stream(EDGE_CASE_ROWS))
    assert pack_documents(no_docs).collect() == []
    with pytest.raises(ValueError, match="shares"):
        pack_documents(no_docs, shares={"a": 0.7, "b": 0.7})


@pytest.mark.parametrize(
    ("last_words", "padding"), [(2, 5), (3, 0)], ids=["three ids", "a power of two"]
)
def test_only_the_last_sequence_is_padded(documents, last_words, padding):
    segments_df = pack_documents(
        documents([" a" * 4, " a" * (3 + last_words)]), sequence_length=8
    )
    (a,) = reference_token_ids(" a")
    assert sorted(
        assemble_sequences(segments_df, sequence_length=8, pad_id=9).collect()
    ) == [
        (0, 8, id_bytes([a, a, a, a, 1, a, a, a]), [0, 1], [0, 5]),
        (1, last_words + 1, id_bytes([a] * last_words + [1] + [9] * padding), [1], [0]),
    ]
