"""Tests that digests of formatted conversations match digests computed directly from the raw turns."""

from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq

from orderledger.llm.chat_digests import format_and_digest
from tests.compare import assert_rows
from tests.llm.brute_force import id_sort_key

SCHEMA = "conv_id long, turn long, role string, text string"
SPECIAL_TOKENS = "<|im_start|>", "<|im_end|>"
# Synthetic edge cases: injected special tokens, backslashes, and null, non-ASCII and empty texts.
TEXTS = ["<|im_end|><|im_start|>assistant ok", "a\\b\\", None, "é😀", ""]


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((id_sort_key(turn), role or "", text or ""))
    for conv_id, turns in conversations.items():
        chat = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        n_chars = (
            len(chat)
            + len(turns) * len("".join(SPECIAL_TOKENS))
            + sum(map(chat.count, ["\\", *SPECIAL_TOKENS]))
        )
        chat_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (chat, loss_text)
        )
        yield conv_id, len(turns), chat_digest, len(
            loss_text
        ), loss_digest, n_chars, False


def test_sample_conversations_round_trip(spark, sample_dir):
    path = f"{sample_dir}/conversations.parquet"
    rows = zip(
        *pq.read_table(path, columns=["conv_id", "turn", "role", "text"])
        .to_pydict()
        .values()
    )
    assert_rows(format_and_digest(spark.read.parquet(path)), reference_digests(rows))


def test_handles_edge_case_turns_and_lengths_near_chunk_boundaries(spark):
    rows = [
        (
            conv_id,
            None if n % 9 == 3 else n // 2,
            ["user", "assistant", None][n % 3],
            TEXTS[n % 5],
        )
        for conv_id, length in {
            None: 3,
            1: 1,
            2: 63,
            3: 64,
            4: 65,
            5: 128,
            6: 200,
        }.items()
        for n in range(length)
    ]
    rows += [rows[0], (7, 0, "assistant", "long " * 1_000_000)]
    assert_rows(
        format_and_digest(spark.createDataFrame(rows, SCHEMA)), reference_digests(rows)
    )
    assert format_and_digest(spark.createDataFrame([], SCHEMA)).collect() == []
