"""Scan files for customer PII before they are published."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.functions.text import trim_white_space
from orderledger.operators.chunks import (
    split_into_chunks,
    spread,
    explode_and_repartition_chunks,
)
from orderledger.operators.groups import broadcast_if_small, can_broadcast
from orderledger.sources.inbox import file_text

# PII regexes. The email pattern is anchored to a word start or the previous match's end, to keep matching linear.
PII_PATTERNS = {
    "mobile": r"(?<!\d)(?:0|66)[689]\d{8}(?!\d)",
    "dashed_phone": r"(?<!\d)0\d{1,2}[-\s]\d{3}[-\s]\d{4}(?!\d)",
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "chat_id": r"(?i:line\s*id|ไลน์\s*ไอดี)\s*[:：=]\s*[@A-Za-z0-9._-]{3,}",
    "tax_id": r"(?<!\d)\d{13}(?!\d)",
    "masked_name": r"[\u0e00-\u0e7f]\*{3,}[\u0e00-\u0e7f]",
    "parcel_no": r"(?<!\w)[A-Z]{2}\d{9}TH(?!\w)",
    "address": r"(?<!\d)\d+/\d+[^\n]{0,40}(?:ต\.|อ\.|ตำบล|อำเภอ|แขวง|เขต)",
}
# A substring present in every match of the pattern. Checking for it first is much cheaper than running the regex.
_PREFILTER_SUBSTRINGS = {
    "email": "@",
    "masked_name": "***",
    "parcel_no": "TH",
    "address": "/",
}
# Matches near one of these strings are treated as documentation rather than customer data.
ALLOWLIST = ("noreply@", "example.com", "example.org")
CONTEXT_CHARACTERS = 45
_ALLOWLISTED = "harmless"
# Matches the last byte before a split point that no PII match can span. The listed punctuation, or whitespace after
# four digits or a letter other than the last of "line" or "id", can only occur inside an address match. An address
# match never crosses a line break, and ends at most 180 bytes after the digits that follow its slash.
_SAFE_SPLIT_PATTERN = r"""(?:["',;!?()<>\[\]{}|]|(?<=\d{4}|[A-CF-Za-cf-z])\s)(?:(?=\n)|(?<=\n)|(?<=[^\d/][^/]{181}))"""
# Bin width, in characters, for the range join between matches and nearby allowlisted text.
_SPLIT_SEARCH_WIDTH = 128

# Known PII kinds as (column, minimum length). Shorter values occur by chance and would cause false positives.
KNOWN_PII_FIELDS = {
    "phone": ("phone_clean", 9),
    "customer_key": ("customer_key", 9),
    "name": ("name_raw", 6),
    "address": ("address", 15),
}
# Prefix lengths in bytes. Each value is looked up by the longest prefix that fits it.
_ANCHOR_WIDTHS = (18, 9, 6)
# The shortest prefix is also hashed into this many buckets, which bounds the size of the broadcast prefilter.
_PREFIX_BUCKETS = 2**21
_CHUNK_BYTES = 16_384


def scan_patterns(files: DataFrame) -> DataFrame:
    """Return all PII pattern matches in the files' full text as ``file_id, pattern, position, hit``.

    Text is split only at points that no match can span, so a match of any length is found exactly once, by the task
    processing its chunk. Allowlisted text is located like any other pattern and then suppresses nearby matches, even
    across chunk boundaries.
    """
    allowlist_regex = "(?i)" + "|".join(map(re.escape, ALLOWLIST))
    matches = scratch.checkpoint(
        _locate_matches(files, {**PII_PATTERNS, _ALLOWLISTED: allowlist_regex})
    )
    span = F.col("position").cast("bigint"), F.col("position").cast(
        "bigint"
    ) + F.length("hit")
    context_start = span[0] - CONTEXT_CHARACTERS
    context_end = span[1] + CONTEXT_CHARACTERS
    is_allowlisted = F.col("pattern") == _ALLOWLISTED
    allowlist_spans = matches.where(is_allowlisted).select(
        "file_id", F.floor(span[0] / _SPLIT_SEARCH_WIDTH), *span
    )
    bins = F.explode(
        F.sequence(
            F.floor(context_start / _SPLIT_SEARCH_WIDTH),
            F.floor(context_end / _SPLIT_SEARCH_WIDTH),
        )
    ).alias("zone")
    candidates = matches.select("*", bins).join(
        allowlist_spans.toDF("file_id", "zone", "start", "end"), ["file_id", "zone"]
    )
    suppressed = candidates.where(
        (F.col("start") >= context_start) & (F.col("end") <= context_end)
    )
    return matches.where(~is_allowlisted).join(
        suppressed, ["file_id", "pattern", "position"], "left_anti"
    )


def _locate_matches(files: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Find matches and their positions: the chunk's offset plus the lengths of the preceding matches and gaps in it."""
    chunks = explode_and_repartition_chunks(
        files,
        split_into_chunks(
            file_text().cast("binary"), _SAFE_SPLIT_PATTERN, _CHUNK_BYTES
        ),
    )
    texts = chunks.select(
        "file_id", "chunk_no", F.col("chunk").cast("string").alias("text")
    )
    pattern_matches = F.array_compact(
        F.array(*(_extract_matches(*pattern) for pattern in patterns.items()))
    )
    scanned = scratch.materialize(
        texts.withColumns({"size": F.length("text"), "found": pattern_matches}).drop(
            "text"
        )
    )

    file_window = Window.partitionBy("file_id").orderBy("chunk_no")
    chunk_offsets = scanned.select(
        "file_id",
        "chunk_no",
        (F.sum("size").over(file_window) - F.col("size") + 1).alias("start"),
    )
    by_pattern = scanned.select("file_id", "chunk_no", F.inline("found")).join(
        chunk_offsets, ["file_id", "chunk_no"]
    )
    hits = by_pattern.selectExpr(
        "* EXCEPT (matches)", "posexplode(matches) AS (nth, match)"
    )
    chunk_window = Window.partitionBy("file_id", "chunk_no", "pattern").orderBy("nth")
    hit_length = F.length("match.hit")
    position = (
        F.col("start")
        + F.sum(F.col("match.gap") + hit_length).over(chunk_window)
        - hit_length
    )
    return hits.select(
        "file_id", "pattern", position.cast("int").alias("position"), "match.hit"
    )


def _extract_matches(name: str, pattern: str) -> Column:
    """Extract ``matches`` from ``text``, each a ``hit`` and the ``gap`` since the previous one, or null if none."""
    text, regex = F.col("text"), F.lit(pattern)
    hits = F.regexp_extract_all(text, regex, 0)
    gaps = F.split(text, regex)
    pairs = F.zip_with(
        hits,
        gaps,
        lambda hit, gap: F.struct(hit.alias("hit"), F.length(gap).alias("gap")),
    )
    matches = F.filter(pairs, lambda pair: F.isnotnull(pair.hit)).alias("matches")
    has_match = text.contains(_PREFILTER_SUBSTRINGS.get(name, "")) & text.rlike(pattern)
    return F.when(has_match, F.struct(F.lit(name).alias("pattern"), matches))


def get_known_pii_values(orders: DataFrame) -> DataFrame:
    """Return each distinct stored phone, customer key, name and address as ``value``, with its PII ``kinds``.

    A customer name that is also a staff name is labeled ``staff_name``, because dashboards show those intentionally.
    """
    fields = {**KNOWN_PII_FIELDS, "owner": ("owner", KNOWN_PII_FIELDS["name"][1])}
    trimmed = F.array(*[trim_white_space(column) for column, _ in fields.values()])
    min_lengths = tuple(length for _, length in fields.values())
    flagged_values = (
        orders.select(F.posexplode(trimmed).alias("role", "value"))
        .where(f"length(value) >= array{min_lengths}[role]")
        .groupBy("value")
        .agg(
            *[
                F.expr(f"bool_or(role = {index}) AS is_{kind}")
                for index, kind in enumerate(fields)
            ]
        )
    )
    labels = {
        **{kind: f"'{kind}'" for kind in KNOWN_PII_FIELDS},
        "name": "IF(is_owner, 'staff_name', 'name')",
    }
    kinds_sql = ", ".join(
        f"IF(is_{kind}, {label}, NULL)" for kind, label in labels.items()
    )
    return flagged_values.selectExpr(
        "value", f"concat_ws(',', {kinds_sql}) AS kinds"
    ).where("kinds != ''")


def scan_values(files: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every known PII value that occurs anywhere in a file's text as ``file_id, kind, value``.

    Both the values and the texts are unbounded in size, so neither is sent to a single task in full. A broadcast semi
    join first filters out text positions where no value can start. The remaining positions are joined to *anchors*,
    the hashes of the values' prefixes. An anchor holds only the lengths of its values, so a common prefix costs one
    substring per length rather than one comparison per value. The candidate substrings are then joined to the values
    themselves, which makes the result exact.
    """
    values = scratch.checkpoint(get_known_pii_values(orders))
    width_cases = " ".join(
        f"WHEN length(bytes) >= {width} THEN {width}" for width in _ANCHOR_WIDTHS
    )
    anchor_expr = f"xxhash64(substring(bytes, 1, CASE {width_cases} END)) AS anchor"
    anchors = scratch.materialize(
        values.selectExpr("CAST(value AS BINARY) AS bytes")
        .selectExpr(
            anchor_expr, _prefix_bucket_sql("bytes", "1"), "length(bytes) AS length"
        )
        .distinct()
    )
    max_length = anchors.agg(F.max("length")).first()[0] or 0

    chunks = _split_overlapping_chunks(
        files, max(_CHUNK_BYTES, max_length), overlap=max_length
    )
    hashes_sql = ", ".join(
        f"xxhash64(substring(chunk, at, {width}))" for width in _ANCHOR_WIDTHS
    )
    positions = (
        chunks.selectExpr("*", "explode(sequence(1, least(length(chunk), step))) AS at")
        .selectExpr("*", _prefix_bucket_sql("chunk", "at"))
        .join(F.broadcast(anchors.select("head").distinct()), "head", "left_semi")
        .selectExpr("file_id", "start", "at", f"explode(array({hashes_sql})) AS anchor")
    )
    if not can_broadcast(anchors):
        # Prune anchors first: marts are repetitive, with far fewer distinct hashes than positions, and few are anchors.
        distinct_hashes = positions.select("anchor").distinct().hint("merge")
        anchors = scratch.materialize(
            anchors.join(distinct_hashes, "anchor", "left_semi")
        )

    hits = positions.join(broadcast_if_small(anchors), "anchor")
    candidate_offsets = hits.groupBy("file_id", "start", "length").agg(
        F.collect_list("at").alias("places")
    )
    candidates = chunks.join(
        candidate_offsets.hint("merge"), ["file_id", "start"]
    ).selectExpr("file_id", "chunk", "length", "explode(places) AS at")
    substrings = candidates.selectExpr(
        "file_id", "CAST(substring(chunk, at, length) AS STRING) AS value"
    ).distinct()
    matches = values.join(broadcast_if_small(scratch.materialize(substrings)), "value")
    return matches.selectExpr("file_id", "explode(split(kinds, ',')) AS kind", "value")


def _prefix_bucket_sql(column: str, position: str) -> str:
    return f"pmod(hash(substring({column}, {position}, {min(_ANCHOR_WIDTHS)})), {_PREFIX_BUCKETS}) AS head"


def _split_overlapping_chunks(files: DataFrame, step: int, overlap: int) -> DataFrame:
    """Split each file's UTF-8 bytes into overlapping chunks, so that a large file is distributed across tasks."""
    texts = files.where("length(content) > 0").select(
        "file_id", file_text().cast("binary").alias("bytes")
    )
    with_offsets = texts.selectExpr(
        "*", f"explode(sequence(1, length(bytes), {step})) AS start"
    )
    chunks = with_offsets.selectExpr(
        "file_id",
        "start",
        f"substring(bytes, start, {step + overlap}) AS chunk",
        f"{step} AS step",
    )
    return spread(chunks, "file_id", "start")
