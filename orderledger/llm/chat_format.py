"""Format conversations as training text with loss masks, using any chat template.

A template is treated as a black-box function from turns to text. Each prefix of a conversation is rendered and diffed
against the previous one; the appended text is the new turn. If earlier output changes, the template rewrites history
(e.g. it drops old reasoning or closes only the last turn), and the turn spans are recomputed from the final output.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.llm.batches import whole_text
from orderledger.operators.groups import OrderedGroups
from orderledger.tasks import map_rows

Turn = tuple[str, str]
# Offsets of a turn: (turn start, text start, text end, turn end).
Span = tuple[int, int, int, int]

FORMATTED_SCHEMA = """
    conv_id long, part long, text string, rewrites_history boolean,
    spans array<struct<role: string, start: long, text_start: long, text_end: long, end: long, loss: boolean>>"""
# Placeholders substituted for a turn's text. They must differ in both their first and last characters.
_PROBE_TEXTS = "a", "b"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template whose ``render`` function converts (role, text) pairs to text.

    ``control_strings`` are markers reserved for the template. Each must have at least two characters and no
    backslash.

    ``looks_back`` declares that the template is append-only and that a turn's output depends on at most that many
    preceding turns (one, if the first turn has a preamble). This cannot be inferred from sample renderings.
    """

    render: Callable[[Sequence[Turn]], str]
    control_strings: tuple[str, ...] = ()
    looks_back: int | None = None

    def escape(self, text: str) -> str:
        """Double every backslash, and insert one after the first character of every control string."""
        text = text.replace("\\", "\\\\")
        for marker in self.control_strings:
            if marker in text:
                text = re.sub(
                    f"(?={re.escape(marker)})(.)", r"\1\\", text, flags=re.DOTALL
                )
        return text

    def escape_role(self, role: str) -> str:
        """Escape a role, including its newlines, which would otherwise end the role line."""
        return re.sub(
            r"(\\.)|\n",
            lambda match: match[1] or "\\\n",
            self.escape(role),
            flags=re.DOTALL,
        )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _render_chatml(turns: Sequence[Turn]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


CHATML = ChatTemplate(_render_chatml, ("<|im_start|>", "<|im_end|>"), looks_back=0)


def parse_chatml(text: str) -> list[Turn]:
    """Parse text formatted with ``CHATML`` back into turns."""
    matches = re.findall(
        r"<\|im_start\|>((?:\\.|[^\\\n])*)\n(.*?)<\|im_end\|>\n", text, flags=re.DOTALL
    )
    return [(unescape(role), unescape(body)) for role, body in matches]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 64,
    context_turns: int = 2,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, and locate each turn in the output.

    Returns one row per ``part`` of up to ``part_turns`` turns. Concatenating the parts reproduces the full rendering
    exactly. If the template's ``looks_back`` is at most ``context_turns``, each part is rendered with that many
    preceding context turns, whose output is then trimmed, so a very long conversation is distributed across tasks;
    detecting a history rewrite in this mode raises an error. With any other template, a single task renders the
    whole conversation and then splits it, which takes time quadratic in the conversation length.

    ``spans`` holds the code point offsets in ``text`` of each turn and of its escaped text; the loss mask covers
    the text of turns in ``loss_roles``. Text dropped by a history-rewriting template gets an empty span.

    A null role or text is treated as empty, and long text is not truncated. Null turn numbers sort last, and ties
    are broken by role and text. Duplicate rows become duplicate turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 <= context_turns <= part_turns:
        raise ValueError("context_turns must be between 0 and part_turns")
    turns_df = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *(whole_text(name).alias(name) for name in ("role", "text")),
    )
    conversations = OrderedGroups.sized_for(
        turns_df, ["conv_id"], [F.asc_nulls_last("turn"), "role", "text"]
    )
    part_ids = F.expr(
        f"sequence(position DIV {part_turns}, (position + {context_turns}) DIV {part_turns})"
    )
    is_splittable = (
        template.looks_back is not None and template.looks_back <= context_turns
    )
    parts_df = conversations.number(turns_df, "position").withColumn(
        "part", F.explode(part_ids) if is_splittable else F.lit(0)
    )
    grouped_df = parts_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("position", "role", "text")))
    )

    def render_groups(groups: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, first_part, rows in groups:
            n_context = context_turns if first_part else 0
            if len(rows) <= n_context:
                continue
            escaped_turns = [
                (template.escape_role(row["role"]), template.escape(row["text"]))
                for row in rows
            ]
            text, spans, rewrites_history = locate_turns(template.render, escaped_turns)
            if rewrites_history and is_splittable:
                raise ValueError(
                    "a template that rewrites history must not set looks_back"
                )
            for part, first_turn in enumerate(
                range(n_context, len(rows), part_turns), first_part
            ):
                part_spans = spans[first_turn : first_turn + part_turns]
                part_start, part_end = part_spans[0][0], part_spans[-1][-1]
                span_records = [
                    (
                        row["role"],
                        *(offset - part_start for offset in span),
                        row["role"] in loss_roles,
                    )
                    for row, span in zip(
                        rows[first_turn : first_turn + part_turns], part_spans
                    )
                ]
                yield conv_id, part, text[
                    part_start:part_end
                ], rewrites_history, span_records

    return map_rows(grouped_df, render_groups, FORMATTED_SCHEMA)


def locate_turns(
    render: Callable[[Sequence[Turn]], str], turns: Sequence[Turn]
) -> tuple[str, list[Span], bool]:
    """Return the rendered text, contiguous turn spans that cover it, and whether the template rewrote history."""
    output, spans, rewrites_history = "", [], False
    for count in range(1, len(turns) + 1):
        previous, output = output, render(turns[:count])
        rewrites_history |= not output.startswith(previous)
        spans.append(
            (
                len(previous),
                *_find_text_span(
                    render, turns[:count], count - 1, output, len(previous)
                ),
                len(output),
            )
        )
    return (
        output,
        _relocate_spans(render, turns, output, spans) if rewrites_history else spans,
        rewrites_history,
    )


def _relocate_spans(
    render: Callable, turns: Sequence[Turn], output: str, stale_spans: list[Span]
) -> list[Span]:
    """Recompute spans against the final output. Each turn ends after whatever remains of its original suffix."""
    spans, start = [], 0
    for index, (_, _, stale_text_end, _) in enumerate(stale_spans):
        text_start, text_end = _find_text_span(render, turns, index, output, start)
        suffix = render(turns[: index + 1])[stale_text_end:]
        end = (
            text_end + _common_prefix_length(suffix, output[text_end:])
            if index < len(turns) - 1
            else len(output)
        )
        spans.append((start, text_start, text_end, end))
        start = end
    return spans


def _find_text_span(
    render: Callable, turns: Sequence[Turn], index: int, output: str, start: int
) -> tuple[int, int]:
    """Return the range of ``output``, at or after ``start``, that changes when turn ``index``'s text is replaced."""
    variants = [
        render([*turns[:index], (turns[index][0], probe), *turns[index + 1 :]])[start:]
        for probe in _PROBE_TEXTS
    ]
    remainder = output[start:]
    if all(variant == remainder for variant in variants):
        return start, start
    prefix_len = min(_common_prefix_length(remainder, variant) for variant in variants)
    suffix_len = min(
        _common_prefix_length(remainder[prefix_len:][::-1], variant[prefix_len:][::-1])
        for variant in variants
    )
    return start + prefix_len, start + len(remainder) - suffix_len


def _common_prefix_length(left: str, right: str) -> int:
    """Return the common prefix length, using binary search so that characters are compared in bulk."""
    return bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda i: left[: i + 1] != right[: i + 1],
    )
