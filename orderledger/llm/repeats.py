"""Exact substring deduplication across documents, using fixed-size word blocks as anchors.

Any sequence of ``2 b - 1`` words contains a full block of ``b`` words that starts at a multiple of ``b``, so only those
non-overlapping blocks (*anchors*) need to be indexed, as Bentley and McIlroy (1999) do for compression:

1. Probe the index with every sliding window of ``b`` words. Anchors and probes are shuffled to hash buckets at about
   three bytes each.
2. Extend each candidate *site* (a hit or the anchor it matched) to the left and right. Words are compared exactly,
   so a hash collision can add work but never removes text.
3. Stop each extension where the next anchor's begins, and merge overlapping spans into maximal repeats.

Documents are partitioned into shards of a few megabytes. The text is shuffled once, and all three steps reuse that
shuffle.

A large corpus has more buckets than a shard has windows, so each probe would be shuffled as a separate row. In that
case, shards send to *relays*. Each relay covers a range of buckets, merges the lookups from several shards, and
repartitions them into narrower ranges. Responses follow the reverse path. Every relay and bucket receives about as much
data as a few shards send.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from orderledger.llm.arrays import (
    RaggedArray,
    interval_mask,
    expand_counts,
    min_per_group,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from orderledger.llm.batches import (
    ddl_to_arrow_schema,
    select_id_and_text,
    to_record_batch,
)
from orderledger.llm.words import Words, find_runs, window_hashes

_MAX_DOC_ID = np.iinfo(np.int64).max
_SHARDS_PER_TASK = 8
# Each bucket indexes this many shards' worth of anchors. With 30-bit fingerprints, 1 in 3,000 probes is a false match.
_SHARDS_PER_BUCKET = 8
_FINGERPRINT_BITS = 30
# With 2 MB shards, relays are needed from 64 GB of text, and a single relay layer scales to 256 TB.
_FAN_OUT = 4096
# Probe statuses other than a regular hit (0). Lower values are preferred when selecting sites.
_CROWDED, _NO_HIT = 1, 2

_LOOKUP_SCHEMA = (
    "receiver int, sender int, anchors binary, probes binary, n_docs binary"
)
_HIT_SCHEMA = "sender int, keys binary, is_crowded binary"
_SITE_SCHEMA = (
    "bucket int, shard int, doc_id long, start int, stop int, n_left int, words string"
)
_SPAN_SCHEMA = "shard int, start int, stop int"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start: int, stop: int>>"


def drop_repeats(
    docs: DataFrame,
    *,
    min_words: int = 13,
    shard_bytes: int = 2 * 2**20,
    crowd_docs: int = 1024,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, the deduplicated ``text``, ``n_words`` (before removal),
    ``n_removed``, and ``repeats`` as zero-based, half-open ranges of word positions. Words are split on ASCII
    whitespace and compared without normalization. Matching uses the original input, so a passage that is itself
    removed still counts as an earlier occurrence. Whitespace around a removed span is preserved.

    Null texts are treated as empty, and long texts are never truncated. Rows with the same id, including duplicate
    rows, are not deduplicated against each other, and a text is not deduplicated against itself. Null ids sort last.
    Other columns are ignored, and empty input produces empty output.

    The remaining options limit the work per task and do not affect the result. To mitigate skew, the sites of a hot
    ("crowded") anchor, one found in more than ``crowd_docs`` documents, are partitioned across all tasks by their
    surrounding words. Each shard or relay sends probes to at most ``fan_out`` receivers.
    """
    if min_words < 1 or fan_out < 2:
        raise ValueError("min_words must be at least 1, and fan_out at least 2")
    texts = select_id_and_text(docs)
    # Add 8 bytes per row for the id, which takes space even if the text is empty.
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_bytes // (shard_bytes * _SHARDS_PER_TASK) + 1, n_cores)
    search = _RepeatSearch(
        min_words,
        crowd_docs,
        n_tasks * (n_bytes // (shard_bytes * n_tasks) + 1),
        fan_out,
    )

    def group_by(key: str, rows: DataFrame, n_partitions: int = n_tasks) -> GroupedData:
        """Group by ``key``. Groups have similar sizes and consecutive ids, so round-robin is more even than hashing."""
        return rows.repartitionById(n_partitions, key).groupBy(key)

    def resolve_lookups(lookups: DataFrame, width: int) -> DataFrame:
        """Return the hits for probes addressed to ranges of ``width`` buckets, recursing through any relays."""
        received = group_by("receiver", lookups, search.n_buckets)
        next_width = width // search.n_receivers
        if width == 1:
            return received.applyInArrow(
                _make_group_udf(search.probe, _HIT_SCHEMA), _HIT_SCHEMA
            )
        relayed = received.applyInArrow(
            _make_group_udf(partial(search.relay, next_width), _LOOKUP_SCHEMA),
            _LOOKUP_SCHEMA,
        )
        responses = group_by(
            "sender", resolve_lookups(relayed, next_width), search.n_buckets
        )
        return received.cogroup(responses).applyInArrow(
            _make_cogroup_udf(_route_relay_responses, _HIT_SCHEMA), _HIT_SCHEMA
        )

    shards = group_by(
        "shard",
        texts.withColumn(
            "shard", F.expr(f"int(pmod(xxhash64(doc_id, text), {search.n_shards}))")
        ),
    )
    hits = resolve_lookups(
        shards.applyInArrow(
            _make_group_udf(search.lookups, _LOOKUP_SCHEMA), _LOOKUP_SCHEMA
        ),
        search.first_width,
    )
    sites = shards.cogroup(group_by("sender", hits)).applyInArrow(
        _make_cogroup_udf(search.sites, _SITE_SCHEMA), _SITE_SCHEMA
    )
    spans = group_by("bucket", sites).applyInArrow(
        _make_group_udf(search.extend, _SPAN_SCHEMA), _SPAN_SCHEMA
    )
    return shards.cogroup(group_by("shard", spans)).applyInArrow(
        _make_cogroup_udf(_remove_repeated_spans, _RESULT_SCHEMA), _RESULT_SCHEMA
    )


def _make_group_udf(func: Callable[[pa.Table], Sequence], schema: str) -> Callable:
    arrow_schema = ddl_to_arrow_schema(schema)
    return lambda group: pa.table(to_record_batch(func(group), arrow_schema))


def _make_cogroup_udf(
    func: Callable[[pa.Table, pa.Table], Sequence], schema: str
) -> Callable:
    arrow_schema = ddl_to_arrow_schema(schema)
    return lambda left, right: pa.table(
        to_record_batch(func(left, right), arrow_schema)
    )


def _compress_rows(rows: RaggedArray) -> list[bytes]:
    """Compress each row of integers with zstd, splitting it into byte planes first so small values compress well."""
    byte_planes = rows.values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(1)
    return [
        compressor.compress(byte_planes[:, start:stop].tobytes())
        for start, stop in pairwise(rows.offsets.tolist())
    ]


def _decompress_rows(column: pa.ChunkedArray) -> RaggedArray:
    decompress = zstandard.ZstdDecompressor().decompress
    rows = [
        np.frombuffer(decompress(row), np.uint8).reshape(8, -1)
        for row in column.to_pylist()
    ]
    byte_planes = np.hstack([np.empty((8, 0), np.uint8), *rows])
    return RaggedArray.from_lengths(
        byte_planes.T.ravel().view(np.uint64), [row.shape[1] for row in rows]
    )


def _delta_encode_keys(keys: RaggedArray) -> list[bytes]:
    """Delta-encode and compress each row of keys. Keys must be in ascending order, which keeps the deltas small."""
    deltas = np.diff(keys.values, prepend=np.uint64(0))
    row_starts = keys.offsets[:-1][keys.lengths > 0]
    deltas[row_starts] = keys.values[row_starts]
    return _compress_rows(RaggedArray(deltas, keys.offsets))


def _delta_decode_keys(column: pa.ChunkedArray) -> RaggedArray:
    deltas = _decompress_rows(column)
    prefix_sums = np.append(np.uint64(0), np.cumsum(deltas.values))
    return RaggedArray(
        prefix_sums[1:] - np.repeat(prefix_sums[deltas.offsets[:-1]], deltas.lengths),
        deltas.offsets,
    )


def _classify_keys(keys: np.ndarray, hits: pa.Table) -> np.ndarray:
    """Return the status of each key: 0 for a regular hit, otherwise ``_CROWDED`` or ``_NO_HIT``."""
    hit_indices = (
        pc.index_in(keys, pa.array(_delta_decode_keys(hits["keys"]).values))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(
        RaggedArray.from_arrow(hits["is_crowded"].combine_chunks(), bool).values,
        _NO_HIT,
    )[hit_indices]


def _build_responses(
    lookups: pa.Table, probes: RaggedArray, statuses: np.ndarray
) -> Sequence:
    """Build one response row per sender with its matching ``probes``, omitting senders that have no hits."""
    hits = probes.where(statuses != _NO_HIT)
    is_crowded = RaggedArray(
        statuses[statuses != _NO_HIT] == _CROWDED, hits.offsets
    ).to_binary()
    columns = (
        lookups["sender"].combine_chunks(),
        pa.array(_delta_encode_keys(hits)),
        is_crowded,
    )
    return [column.filter(hits.lengths > 0) for column in columns]


def _route_relay_responses(lookups: pa.Table, hits: pa.Table) -> Sequence:
    """Route the hits that a relay received back to the senders whose probes it merged."""
    probes = _delta_decode_keys(lookups["probes"])
    return _build_responses(lookups, probes, _classify_keys(probes.values, hits))


class _Shard:
    """The documents of one shard, sorted deterministically so that word positions are stable across steps."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.texts = RaggedArray.from_arrow(rows["text"].combine_chunks())
        self.words = Words.of(self.texts)
        self.offsets = self.words.hashes.offsets

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(self, size: int) -> tuple[RaggedArray, np.ndarray]:
        """Return the hash and start position of every sliding window of ``size`` words within a document."""
        hashes = window_hashes(self.words.hashes, size)
        return hashes, concat_ranges(self.offsets[:-1], hashes.lengths)

    def chained(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each document and return the resulting starts and lengths."""
        return find_runs(interval_mask(starts, stops, self.offsets[-1]), self.offsets)

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.words.starts[starts],
            self.words.starts[stops - 1] + self.words.sizes[stops - 1],
        )

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        data, (byte_starts, byte_stops) = self.texts.values.tobytes(), self.byte_ranges(
            starts, stops
        )
        return pa.array(
            [
                data[start:stop]
                for start, stop in zip(byte_starts.tolist(), byte_stops.tolist())
            ],
            pa.large_binary(),
        )


class _CandidateSites(NamedTuple):
    """Word spans that contain a block at offset ``n_left``. Sites with equal ``routes`` must be co-located."""

    starts: np.ndarray
    stops: np.ndarray
    n_left: np.ndarray
    routes: np.ndarray


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side search steps. Each maps the tables of one shard or bucket to the next step's input columns."""

    min_words: int
    crowd_docs: int
    n_shards: int
    fan_out: int = _FAN_OUT

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def reach(self) -> int:
        """Total number of words by which a hit must extend to qualify as a repeat."""
        return self.min_words - self.block

    @cached_property
    def n_hops(self) -> int:
        """Number of shuffles needed to route a probe to its bucket."""
        return next(
            hops
            for hops in count(1)
            if _SHARDS_PER_BUCKET * self.fan_out**hops >= self.n_shards
        )

    @cached_property
    def n_receivers(self) -> int:
        """Number of subranges into which each hop splits a bucket range."""
        return next(
            n_ranges
            for n_ranges in count(1)
            if _SHARDS_PER_BUCKET * n_ranges**self.n_hops >= self.n_shards
        )

    @property
    def n_buckets(self) -> int:
        return self.n_receivers**self.n_hops

    @property
    def first_width(self) -> int:
        """Number of buckets per range in the first hop."""
        return self.n_buckets // self.n_receivers

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Convert block hashes to keys with the bucket in the high bits and the fingerprint in the low bits."""
        return ((hashes >> 32) % self.n_buckets) << _FINGERPRINT_BITS | (
            hashes & (2**_FINGERPRINT_BITS - 1)
        )

    def lookups(self, rows: pa.Table) -> Sequence:
        """Build one row per receiver with the shard's distinct anchors, distinct probes and probe document counts."""
        shard = _Shard(rows)
        hashes = window_hashes(shard.words.hashes, self.block)
        keys = RaggedArray(self.keys(hashes.values), hashes.offsets)
        anchors = keys.values[expand_counts(keys.lengths)[1] % self.block == 0]
        probes, n_docs = np.unique(keys.distinct().values, return_counts=True)
        return self._dealt(shard.number, self.first_width, anchors, probes, n_docs)

    def relay(self, width: int, lookups: pa.Table) -> Sequence:
        """Merge several senders' lookups for one bucket range and repartition them into ranges of ``width`` buckets."""
        anchors, all_probes = (
            _delta_decode_keys(lookups[name]).values for name in ("anchors", "probes")
        )
        probes, inverse = np.unique(all_probes, return_inverse=True)
        n_docs = np.bincount(inverse, _decompress_rows(lookups["n_docs"]).values)
        return self._dealt(
            lookups["receiver"][0].as_py(), width, anchors, probes, n_docs
        )

    def _dealt(
        self,
        sender: int,
        width: int,
        anchors: np.ndarray,
        probes: np.ndarray,
        n_docs: np.ndarray,
    ) -> Sequence:
        """Partition the keys into one lookup row per range of ``width`` buckets.

        Each range has ``width`` receivers, which are assigned to senders round-robin.
        """
        keys_per_range = width << _FINGERPRINT_BITS
        anchors = np.sort(anchors)
        range_ids = probes // keys_per_range
        range_ids = range_ids[run_start_mask(range_ids)]

        def split_by_range(keys: np.ndarray) -> RaggedArray:
            return RaggedArray(
                keys,
                np.append(np.searchsorted(keys, range_ids * keys_per_range), len(keys)),
            )

        anchor_rows = split_by_range(anchors[run_start_mask(anchors)])
        probe_rows = split_by_range(probes)
        encoded = (
            _delta_encode_keys(anchor_rows),
            _delta_encode_keys(probe_rows),
            _compress_rows(RaggedArray(n_docs, probe_rows.offsets)),
        )
        return (
            range_ids * width + sender % width,
            np.full(len(range_ids), sender),
            *encoded,
        )

    def probe(self, lookups: pa.Table) -> Sequence:
        """Return each sender's probes that match an anchor occurring in more than one document."""
        index = pa.array(_delta_decode_keys(lookups["anchors"]).values).unique()
        probes = _delta_decode_keys(lookups["probes"])
        anchor_indices = (
            pc.index_in(probes.values, index).fill_null(len(index)).to_numpy()
        )
        doc_counts = np.bincount(
            anchor_indices, _decompress_rows(lookups["n_docs"]).values, len(index) + 1
        )
        doc_counts[len(index)] = 0
        statuses = np.select(
            [doc_counts <= 1, doc_counts > self.crowd_docs], [_NO_HIT, _CROWDED]
        )
        return _build_responses(
            lookups, probes, statuses.astype(np.int8)[anchor_indices]
        )

    def sites(self, rows: pa.Table, hits: pa.Table) -> Sequence:
        """Extract the context words around the hits.

        Sites that exactly match a site of an earlier document in the same shard are already resolved, so they are
        emitted as spans with null ``words``.
        """
        shard = _Shard(rows)
        sites = self._select_sites(shard, hits)
        words = shard.excerpts(sites.starts, sites.stops)
        doc_ids = shard.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[
            shard.rows_at(sites.starts)
        ]
        is_resolved = doc_ids > min_per_group(
            _refine_classes(factorize(words), sites.n_left), doc_ids
        )
        buckets = (sites.routes % np.uint64(self.n_shards)).astype(np.int64)
        unresolved = [values[~is_resolved] for values in (buckets, doc_ids, *sites[:3])]

        starts, lengths = shard.chained(
            sites.starts[is_resolved], sites.stops[is_resolved]
        )
        resolved = np.broadcast_arrays(shard.number, 0, starts, starts + lengths, 0)
        buckets, *columns = map(np.concatenate, zip(unresolved, resolved))
        words = pa.concat_arrays(
            [words.filter(~is_resolved), pa.nulls(len(starts), words.type)]
        )
        return buckets, np.full(len(buckets), shard.number), *columns, words

    def _select_sites(self, shard: _Shard, hits: pa.Table) -> _CandidateSites:
        """Select one hit per window of ``min_words`` words that has any, preferring uncrowded, then lowest hash.

        Identical windows select the same hit, so a passage needs few sites even if its copies have placed an anchor at
        every word.
        """
        hashes, positions = shard.windows(self.block)
        statuses = _classify_keys(self.keys(hashes.values), hits)
        ranks = np.zeros(shard.offsets[-1], np.uint64)
        ranks[positions] = statuses.view(np.uint64) << 62 | hashes.values >> 2

        span_hashes, span_starts = shard.windows(self.min_words)
        hit_positions = positions[statuses != _NO_HIT]
        has_hit = interval_mask(
            np.maximum(hit_positions - self.reach, 0), hit_positions + 1, len(ranks)
        )[span_starts]
        span_hashes = span_hashes.values[has_hit]
        span_starts = span_starts[has_hit]
        selected = span_starts + ranks[
            span_starts[:, None] + np.arange(self.reach + 1)
        ].argmin(axis=1)
        is_crowded = ranks[selected] >> 62 == _CROWDED
        block_starts = np.unique(selected[~is_crowded])
        span_starts = span_starts[is_crowded]
        # Emit each extension of a crowded block as a separate site, so only identical extensions must be co-located.
        crowded_sites = _CandidateSites(
            span_starts,
            span_starts + self.min_words,
            np.zeros_like(span_starts),
            span_hashes[is_crowded],
        )
        return _CandidateSites(
            *map(
                np.concatenate,
                zip(
                    self._flanked(shard, block_starts, ranks[block_starts]),
                    crowded_sites,
                ),
            )
        )

    def _flanked(
        self, shard: _Shard, block_starts: np.ndarray, routes: np.ndarray
    ) -> _CandidateSites:
        """Expand each block by up to ``reach`` context words on each side, clipped to its document."""
        rows = shard.rows_at(block_starts)
        starts = np.maximum(block_starts - self.reach, shard.offsets[rows])
        return _CandidateSites(
            starts,
            np.minimum(block_starts + self.min_words, shard.offsets[rows + 1]),
            block_starts - starts,
            routes,
        )

    def extend(self, sites: pa.Table) -> Sequence:
        """Return the span of each site that matches a site of an earlier document for at least ``min_words`` words."""
        resolved, sites = (
            sites.filter(predicate(sites["words"]))
            for predicate in (pc.is_null, pc.is_valid)
        )
        shards, doc_ids, starts, n_left = (
            sites[name].to_numpy() for name in ("shard", "doc_id", "start", "n_left")
        )
        left, right = self._extents(
            self._word_matrix(sites["words"].combine_chunks(), n_left), doc_ids
        )
        extended_spans = (
            shards,
            starts + n_left - left,
            starts + n_left + self.block + right,
        )
        resolved_spans = (
            resolved[name].to_numpy() for name in ("shard", "start", "stop")
        )
        return [
            np.concatenate([values[left >= 0], resolved_values])
            for values, resolved_values in zip(extended_spans, resolved_spans)
        ]

    def _word_matrix(self, excerpts: pa.Array, n_left: np.ndarray) -> np.ndarray:
        """Build a matrix of word ids with one column per site, aligned on the blocks.

        Missing words are padded with an id unique to the site, so padding never matches another site.
        """
        words = pc.ascii_split_whitespace(excerpts)
        site_indices, word_indices = expand_counts(words.value_lengths().to_numpy())
        matrix = np.tile(
            np.arange(len(excerpts), dtype=np.int32), (self.min_words + self.reach, 1)
        )
        matrix[self.reach - n_left[site_indices] + word_indices, site_indices] = len(
            excerpts
        ) + factorize(words.flatten())
        return matrix

    def _extents(
        self, matrix: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how many words each site's repeats extend to the left and right of its block, or -1 if it has none.

        Uses partition refinement: all sites are extended together, one word at a time, by splitting their equivalence
        classes. The ``n`` sites of an anchor therefore cost ``n`` comparisons per word rather than ``n ** 2``.
        """
        block_classes = np.zeros(len(doc_ids), np.int64)
        for word_ids in matrix[self.reach : self.min_words]:
            block_classes = _refine_classes(block_classes, word_ids)
        left_classes = [block_classes]
        right_classes = [block_classes]
        for step in range(self.reach):
            left_classes.append(
                _refine_classes(left_classes[-1], matrix[self.reach - 1 - step])
            )
            right_classes.append(
                _refine_classes(right_classes[-1], matrix[self.min_words + step])
            )

        left, right = np.full((2, len(doc_ids)), -1)
        for n_left in range(self.reach + 1):
            n_right = self.reach - n_left
            is_repeat = doc_ids > min_per_group(
                _refine_classes(left_classes[n_left], right_classes[n_right]), doc_ids
            )
            left[is_repeat], right[is_repeat] = n_left, np.maximum(
                right[is_repeat], n_right
            )
        return left, right


def _refine_classes(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Split equivalence classes so that the members of each class also have equal ``values``."""
    return factorize(classes << 32 | values)


def _remove_repeated_spans(rows: pa.Table, spans: pa.Table) -> Sequence:
    """Merge a shard's spans into maximal repeats and remove them from its texts."""
    shard = _Shard(rows)
    starts, lengths = shard.chained(spans["start"].to_numpy(), spans["stop"].to_numpy())
    repeat_offsets = np.searchsorted(starts, shard.offsets)
    relative_starts = starts - shard.offsets[shard.rows_at(starts)]
    bounds = pa.StructArray.from_arrays(
        [pa.array(relative_starts), pa.array(relative_starts + lengths)],
        ["start", "stop"],
    )

    byte_starts, byte_stops = shard.byte_ranges(starts, starts + lengths)
    remaining_bytes = shard.texts.values[
        ~interval_mask(byte_starts, byte_stops, len(shard.texts.values))
    ]
    texts = RaggedArray(
        remaining_bytes,
        shard.texts.offsets
        - lengths_to_offsets(byte_stops - byte_starts)[repeat_offsets],
    )
    n_removed = RaggedArray(lengths, repeat_offsets).sums(lengths)
    repeats = pa.ListArray.from_arrays(pa.array(repeat_offsets, pa.int32()), bounds)
    return shard.doc_ids, texts.to_binary(), np.diff(shard.offsets), n_removed, repeats
