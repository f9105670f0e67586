"""Divide JSON files of any size into splits that can be parsed independently.

Whether a comma is a delimiter or part of a string, and its nesting depth, depend on all preceding bytes. Tasks
therefore summarize each chunk for both possible start states, outside and inside a string, and a prefix scan over
these small summaries selects the correct one. This finds a shallow comma to split on in nearly every chunk, along with
the brackets open at that point. A file is valid JSON if and only if every split is valid when wrapped in its brackets.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.operators.chunks import (
    split_into_chunks,
    spread,
    explode_and_repartition_chunks,
    bind_once,
)
from orderledger.operators.groups import broadcast_if_small
from orderledger.tasks import map_rows, register_pickle_by_value

register_pickle_by_value(__name__)

SPLIT_BYTES = 2**20
# Placeholder key in a parsed split for an object member that began in an earlier split.
CONTINUATION_MARKER = uuid.uuid4().hex
# Bracket stacks at which a file may be split: between records, between members, and within a member's arrays.
_SPLITTABLE_NESTINGS = ("[", "{", "{[", "{{", "{{[")
_MAX_SPLIT_DEPTH = max(map(len, _SPLITTABLE_NESTINGS))

_BRACKET_SCAN_TYPE = "STRUCT<closed: INT, opened: INT, kinds: STRING, commas: ARRAY<STRUCT<closed: INT, at: INT>>>"
_CHUNK_SUMMARY_SCHEMA = f"file_id BIGINT, chunk_no INT, size INT, quotes INT, readings ARRAY<{_BRACKET_SCAN_TYPE}>"
_SPLIT_BOUNDS_SCHEMA = "file_id BIGINT, bounds ARRAY<STRUCT<start: INT, size: INT, opened: STRING, left_open: STRING>>"


def as_single_splits(files: DataFrame) -> DataFrame:
    """Return each file as a single split."""
    return files.selectExpr(
        "file_id", "0 AS start", "'' AS opened", "'' AS left_open", "content AS piece"
    )


def pieces(files: DataFrame) -> DataFrame:
    """Return one row per split, with its content (``piece``) and byte offset (``start``).

    ``opened`` and ``left_open`` hold the brackets that are open at the start and end of the split.
    """
    is_small = F.length("content") <= SPLIT_BYTES
    large_files = files.where(~is_small)
    # Chunks never end in a backslash, so escape sequences are not cut at a chunk boundary.
    summaries = map_rows(
        explode_and_repartition_chunks(
            large_files, split_into_chunks("content", r"[^\\]", SPLIT_BYTES)
        ),
        _summarise_chunks,
        _CHUNK_SUMMARY_SCHEMA,
    )
    sorted_summaries = summaries.repartition("file_id").sortWithinPartitions(
        "file_id", "chunk_no"
    )
    bounds = scratch.materialize(
        map_rows(sorted_summaries, _choose_split_points, _SPLIT_BOUNDS_SCHEMA)
    )

    def slice_content(content: Column) -> Column:
        return F.transform(
            "bounds",
            lambda span: span.withField(
                "piece", F.substring(content, span.start + 1, span["size"])
            ),
        )

    large_file_splits = large_files.join(broadcast_if_small(bounds), "file_id").select(
        "file_id", F.inline(bind_once("content", slice_content))
    )
    return spread(
        as_single_splits(files.where(is_small)).unionByName(
            large_file_splits.drop("size")
        ),
        "file_id",
        "start",
    )


def _summarise_chunks(chunks: Iterator[tuple]) -> Iterator[tuple]:
    for file_id, chunk_no, chunk in chunks:
        data = np.frombuffer(re.sub(rb"\\.", b"__", chunk), np.uint8)
        positions = np.flatnonzero(np.isin(data, list(b'",[]{}')))
        is_quote = data[positions] == ord('"')
        is_quoted = np.cumsum(is_quote) % 2 == 1
        scans = [
            _scan_brackets(data, positions[is_quoted == starts_quoted])
            for starts_quoted in (False, True)
        ]
        yield file_id, chunk_no, len(chunk), int(is_quote.sum()), scans


def _scan_brackets(data: np.ndarray, positions: np.ndarray) -> tuple:
    """Summarize how the tokens at ``positions``, assumed to be outside strings, change the bracket stack.

    Returns the number of previously open brackets they close, the number of new brackets left open, the outermost few
    of those brackets, and, for each of the last few closed counts, the first comma outside any bracket opened here.
    """
    tokens = data[positions]
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(
        tokens, list(b"]}")
    )
    depths = np.cumsum(depth_deltas)
    min_depths = np.minimum.accumulate(np.minimum(depths, 0))
    unclosed = tokens[
        (depth_deltas > 0) & (depths == np.minimum.accumulate(depths[::-1])[::-1])
    ]
    is_outer_comma = (tokens == ord(",")) & (depths == min_depths)
    closed_counts, first_indices = np.unique(
        -min_depths[is_outer_comma], return_index=True
    )
    commas = list(
        zip(closed_counts.tolist(), positions[is_outer_comma][first_indices].tolist())
    )[-_MAX_SPLIT_DEPTH - 1 :]
    return (
        -int(min_depths.min(initial=0)),
        len(unclosed),
        unclosed[:_MAX_SPLIT_DEPTH].tobytes().decode(),
        commas,
    )


def _choose_split_points(summaries: Iterator[tuple]) -> Iterator[tuple]:
    """Find each file's split bounds with a prefix scan over its chunk summaries, tracking quotes and open brackets."""
    for file_id, chunks in groupby(summaries, key=itemgetter(0)):
        split_points, offset, quote_count, depth, bracket_stack = (
            [(-1, "")],
            0,
            0,
            0,
            "",
        )
        for _, _, size, chunk_quote_count, scans in chunks:
            scan = scans[quote_count % 2]
            commas = (
                (offset + comma["at"], depth - comma["closed"])
                for comma in scan["commas"]
            )
            candidates = (
                (position, bracket_stack[:level])
                for position, level in commas
                if 0 < level <= _MAX_SPLIT_DEPTH
            )
            split_points += [
                (position, nesting)
                for position, nesting in candidates
                if nesting in _SPLITTABLE_NESTINGS
            ][:1]
            depth = max(depth - scan["closed"], 0)
            bracket_stack = (bracket_stack[:depth] + scan["kinds"])[:_MAX_SPLIT_DEPTH]
            offset, quote_count, depth = (
                offset + size,
                quote_count + chunk_quote_count,
                depth + scan["opened"],
            )
        spans = pairwise([*split_points, (offset, "")])
        yield file_id, [
            (comma + 1, end - comma - 1, open_at_start, open_at_end)
            for (comma, open_at_start), (end, open_at_end) in spans
        ]


def parse_split(
    content: bytes,
    open_at_start: str,
    open_at_end: str,
    parse_number: Callable[[str], object],
) -> object:
    """Parse a split as strict JSON. Duplicate keys keep their last value, and an object's last member stays last."""
    text = content.decode().strip(" \t\n\r")
    if (open_at_start and text[:1] in "]}") or (open_at_end and text[-1:] in "[{"):
        raise ValueError("a comma has no value beside it")
    prefix = (
        open_at_start[:-1].replace("{", f'{{"{CONTINUATION_MARKER}":')
        + open_at_start[-1:]
    )
    suffix = open_at_end[::-1].translate(str.maketrans("[{", "]}"))
    number_hooks = {
        "parse_int": parse_number,
        "parse_float": parse_number,
        "parse_constant": _reject_constant,
    }
    return json.loads(
        prefix + text + suffix, object_pairs_hook=_build_object, **number_hooks
    )


def _build_object(members: list[tuple]) -> dict:
    by_name = dict(members)
    if len(by_name) < len(members):
        by_name[members[-1][0]] = by_name.pop(members[-1][0])
    return by_name


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
