"""Round-trip validation of chat formatting, using digests of the content parsed back from the formatted text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from orderledger.llm.chat_format import format_conversations, parse_chatml, unescape
from orderledger.tasks import map_rows

_TURNS_PER_PART = 64
_PARSED_PART_SCHEMA = """
    conv_id long, part long, is_digested boolean, n_turns long, said string, loss_chars long, learnt string,
    formatted_chars long, rewrites_history boolean"""
_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    rewrites_history boolean"""


def format_and_digest(turns: DataFrame) -> DataFrame:
    """Format conversations as ChatML, then hash the turns parsed from the output and the text under the loss mask.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256``, the digest of each turn's newline-terminated
    role and text; the length and digest of the unescaped loss text; and the length of the formatted text. Nulls,
    duplicates and other edge cases are handled as in ``format_conversations``.

    A single-part conversation is hashed in the task that formats it. SHA-256 is sequential, so the parts of a longer
    conversation are shuffled to one partition and streamed through the hash in order.
    """
    parsed_df = map_rows(
        format_conversations(turns, part_turns=_TURNS_PER_PART),
        _parse_parts,
        _PARSED_PART_SCHEMA,
    )
    return map_rows(
        parsed_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _finalize_digests,
        _DIGEST_SCHEMA,
    )


def _parse_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, part, text, rewrites_history, spans in parts:
        turns = parse_chatml(text)
        turns_text = "".join(f"{role}\n{body}\n" for role, body in turns)
        loss_text = "".join(
            unescape(text[span["text_start"] : span["text_end"]])
            for span in spans
            if span["loss"]
        )
        parsed_part = (
            len(turns),
            turns_text,
            len(loss_text),
            loss_text,
            len(text),
            rewrites_history,
        )
        is_single_part = part == 0 and len(spans) < _TURNS_PER_PART
        yield conv_id, part, is_single_part, *(
            _compute_digest([parsed_part]) if is_single_part else parsed_part
        )


def _finalize_digests(readings: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, is_digested), group in groupby(readings, key=itemgetter(0, 2)):
        parts = (row[3:] for row in group)
        yield conv_id, *(next(parts) if is_digested else _compute_digest(parts))


def _compute_digest(parts: Iterable[tuple]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    any_rewrites_history = False
    for (
        part_turns,
        turns_text,
        part_loss_chars,
        loss_text,
        part_chars,
        rewrites_history,
    ) in parts:
        turns_hash.update(turns_text.encode())
        loss_hash.update(loss_text.encode())
        n_turns += part_turns
        loss_chars += part_loss_chars
        formatted_chars += part_chars
        any_rewrites_history |= rewrites_history
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        any_rewrites_history,
    )
