"""Byte-level BPE encoding and decoding from a merge-rank file, vectorized with NumPy.

Texts are pre-tokenized with a regex, and pieces of similar length are bucketed into padded matrices of byte ids. Each
iteration merges the leftmost lowest-rank pair in every row and compacts it; rows with no mergeable pair drop out.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.llm.arrays import GOLDEN_RATIO_64, RaggedArray, lengths_to_offsets
from orderledger.llm.batches import (
    BATCH_BYTES,
    cache_per_worker,
    with_computed_columns,
    with_text_columns,
)
from orderledger.llm.tokenizing import WordCache, resolve_vocabulary_file

# Pre-tokenization pattern for the 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Sentinel used both as padding and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max
_BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)


class MergeTable:
    """Linear-probing hash table that maps a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._home(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._home(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys >= 0) & (stored_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._bits)).view(
            np.int64
        )


class BytePairCodec:
    """Batch BPE encoder and decoder. ``ranks`` must contain all 256 single bytes; a token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pairs = MergeTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The extra entry after the last token is empty and serves as the fallback for unknown ids.
        self._tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        self._split = regex.compile(pattern).findall
        self.encode = (
            WordCache(self._encode, np.int32)
            if pattern == SPLIT_PATTERN
            else self._encode
        )

    @classmethod
    def from_rank_lines(
        cls, lines: bytes, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Build a codec from the contents of a ``.tiktoken`` file: one Base64 token and its rank per line."""
        entries = (line.split() for line in lines.splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        tokens = RaggedArray.from_arrow(
            self._tokens.take(
                np.minimum(ids.values.view(np.uint32), len(self._tokens) - 1)
            )
        )
        return RaggedArray(tokens.values, tokens.offsets[ids.offsets])

    def _encode(self, texts: pa.Array) -> RaggedArray:
        matches = [self._split(text) for text in texts.to_pylist()]
        ids = self._encode_pieces(
            [piece.encode() for piece in chain.from_iterable(matches)]
        )
        return RaggedArray(
            ids.values,
            ids.offsets[lengths_to_offsets([len(pieces) for pieces in matches])],
        )

    def _encode_pieces(self, pieces: list[bytes]) -> RaggedArray:
        """Write each piece's ids at its byte offset, then drop the padding. A piece never has more ids than bytes."""
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        offsets = lengths_to_offsets(lengths)
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece_ranks = np.array(
            [
                self._ranks.get(piece, _NO_RANK) if piece else _NO_RANK
                for piece in pieces
            ],
            np.int32,
        )
        ids = np.full(len(byte_ids), _NO_RANK, np.int32)
        ids[offsets[:-1][piece_ranks != _NO_RANK]] = piece_ranks[
            piece_ranks != _NO_RANK
        ]
        buckets = np.where(
            piece_ranks == _NO_RANK, np.searchsorted(_BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)[:, None]
            columns = np.arange(width + 1)
            valid_mask = columns < lengths[piece_indices]
            positions = (offsets[piece_indices] + columns)[valid_mask]
            matrix = np.full(valid_mask.shape, _NO_RANK, np.int32)
            matrix[valid_mask] = byte_ids[positions]
            ids[positions] = self._merge_rows(matrix)[valid_mask]
        for piece_idx in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[piece_idx])
            ids[offsets[piece_idx] : offsets[piece_idx] + len(merged)] = merged
        return RaggedArray(ids, offsets).where(ids != _NO_RANK)

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all merges to every row. The last column is padding and acts as a sentinel for both ends of a row."""
        result, active_rows = np.full_like(matrix, _NO_RANK), np.arange(len(matrix))
        ranks = self._pairs.lookup(matrix, np.roll(matrix, -1, axis=1))
        while len(active_rows):
            width, merge_pos, min_rank = (
                matrix.shape[1],
                ranks.argmin(axis=1),
                ranks.min(axis=1),
            )
            can_merge = min_rank != _NO_RANK
            result[active_rows[~can_merge], :width] = matrix[~can_merge]
            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_pos[:, None] + 1
            )
            active_rows, merge_pos, min_rank = (
                active_rows[can_merge],
                merge_pos[can_merge],
                min_rank[can_merge],
            )
            matrix, ranks = (
                array[keep_mask].reshape(len(active_rows), width - 1)
                for array in (matrix, ranks)
            )
            rows = np.arange(len(active_rows))
            matrix[rows, merge_pos] = min_rank
            ranks[rows, merge_pos] = self._pairs.lookup(
                min_rank, matrix[rows, merge_pos + 1]
            )
            ranks[rows, merge_pos - 1] = self._pairs.lookup(
                matrix[rows, merge_pos - 1], min_rank
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece with a heap, in the same order as ``_merge_rows``, which is quadratic in piece length."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap: list[tuple[int, int, int]] = []

        def push_pair(start: int) -> None:
            end = end_by_start.get(end_by_start[start])
            if (
                end is not None
                and (rank := self._ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece)):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if end_by_start.get(middle := end_by_start.get(start)) != end:
                continue
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_pair(start)
            if start:
                push_pair(start_by_end[start])
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]


def encode_texts(
    docs: DataFrame,
    rank_file: str | None = None,
    *,
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. If ``decode`` is set, also add ``decoded``, the round-tripped bytes.

    Each match of ``pattern`` is encoded independently and there are no special tokens, as in tiktoken's
    ``encode_ordinary``. Rows are independent, so there is no shuffle and duplicates are preserved. Null or empty
    text produces no ids, and long text is not truncated. Other columns pass through unless an output column of
    the same name overwrites them. Empty input returns an empty DataFrame.
    """
    get_codec = _get_codec_factory(docs.sparkSession, rank_file, pattern)

    def encode_batch(texts: pa.Array) -> Sequence:
        ids = get_codec().encode(texts)
        return (
            (ids.to_lists(), get_codec().decode(ids).to_binary())
            if decode
            else (ids.to_lists(),)
        )

    schema = "ids array<int>, decoded binary" if decode else "ids array<int>"
    return with_text_columns(docs, encode_batch, schema, BATCH_BYTES)


def decode_ids(df: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode the ``ids`` array into a binary ``decoded`` column. Null arrays and null or unknown ids yield no bytes."""
    get_codec = _get_codec_factory(df.sparkSession, rank_file, SPLIT_PATTERN)

    def decode_batch(id_lists: pa.Array) -> Iterator[Sequence]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        yield (
            get_codec()
            .decode(
                RaggedArray.from_lengths(
                    ids, pc.list_value_length(id_lists).fill_null(0)
                )
            )
            .to_binary(),
        )

    return with_computed_columns(
        df, F.col("ids").try_cast("array<int>"), decode_batch, "decoded binary"
    )


def _get_codec_factory(
    spark: SparkSession, rank_file: str | None, pattern: str
) -> Callable[[], BytePairCodec]:
    lines = resolve_vocabulary_file(rank_file, "byte_bpe_50k.tiktoken").read_bytes()
    return cache_per_worker(
        spark, partial(BytePairCodec.from_rank_lines, lines, pattern)
    )
