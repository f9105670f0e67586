"""Block-compressed posting lists, where each block has a score upper bound and can be decoded independently.

A posting is two variable-byte integers: the delta from the previous document in its block, and the term frequency.
Its *spacing* is the document length per term occurrence. Each block stores its maximum frequency and minimum spacing,
from which its upper bound can be derived for any corpus, so lists stay valid when other documents are indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderledger.llm.arrays import (
    RaggedArray,
    expand_counts,
    lengths_to_offsets,
    concat_ranges,
)

_POSTING_COLUMN_NAMES = (
    "last_docs",
    "most_times",
    "least_spacing",
    "block_bytes",
    "blocks",
)
POSTING_COLUMNS_DDL = (
    "{} array<int>, {} array<int>, {} array<int>, {} array<int>, {} binary".format(
        *_POSTING_COLUMN_NAMES
    )
)
_LAST_BYTE_FLAG = 0x80


def encode_varbytes(numbers: np.ndarray) -> RaggedArray:
    """Encode non-negative integers at seven bits per byte, least significant first. The top bit flags the last byte."""
    n_bytes = 1 + np.searchsorted(1 << np.arange(7, 63, 7), numbers, "right")
    number_idx, byte_idx = expand_counts(n_bytes)
    encoded = RaggedArray.from_lengths(
        ((numbers[number_idx] >> 7 * byte_idx) & 0x7F).astype(np.uint8), n_bytes
    )
    encoded.values[encoded.offsets[1:] - 1] |= _LAST_BYTE_FLAG
    return encoded


def decode_varbytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode variable-byte integers and return them with their starting byte offsets."""
    bounds = np.append(0, np.flatnonzero(data >= _LAST_BYTE_FLAG) + 1)
    starts, n_bytes = bounds[:-1], np.diff(bounds)
    numbers = (data[starts] & 0x7F).astype(np.int64)
    for byte_idx in range(1, n_bytes.max(initial=0)):
        pending = np.flatnonzero(n_bytes > byte_idx)
        numbers[pending] |= (data[starts[pending] + byte_idx] & 0x7F).astype(
            np.int64
        ) << 7 * byte_idx
    return numbers, starts


def compress(
    docs: RaggedArray, frequencies: np.ndarray, spacings: np.ndarray, block_size: int
) -> Sequence[pa.Array]:
    """Compress non-empty posting lists into the columns of ``POSTING_COLUMNS_DDL``.

    ``docs`` has one row of ascending document numbers per list.
    """
    is_block_start = expand_counts(docs.lengths)[1] % block_size == 0
    bounds = np.append(np.flatnonzero(is_block_start), len(is_block_start))
    deltas = np.where(is_block_start, docs.values, np.diff(docs.values, prepend=0))
    encoded = encode_varbytes(np.column_stack([deltas, frequencies]).ravel())
    last_docs = docs.values[bounds[1:] - 1]
    block_bytes = np.diff(encoded.offsets[2 * bounds])
    block_stats = np.maximum.reduceat(frequencies, bounds[:-1]), np.minimum.reduceat(
        spacings, bounds[:-1]
    )
    first_blocks = np.searchsorted(bounds, docs.offsets)
    skip_data = (
        RaggedArray(values, first_blocks).to_lists()
        for values in (last_docs, *block_stats, block_bytes)
    )
    return (
        *skip_data,
        RaggedArray(encoded.values, encoded.offsets[2 * docs.offsets]).to_binary(),
    )


@dataclass(frozen=True)
class PostingLists:
    """Compressed posting lists with globally numbered blocks: list ``i`` starts at block ``first_blocks[i]``.

    ``ends`` packs each block's list index into the high 32 bits and its last document into the low 32, so it is
    sorted. A trailing sentinel block, with no list and an upper bound of 0, represents positions past a list's end.
    """

    first_blocks: np.ndarray
    ends: np.ndarray
    maxima: np.ndarray
    blocks: RaggedArray

    @classmethod
    def from_table(
        cls,
        table: pa.Table,
        upper_bound_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> PostingLists:
        """Load posting lists. ``upper_bound_fn`` maps each block's max frequency and min spacing to its max score."""
        last_docs, *block_stats, block_bytes, blocks = (
            table[name].combine_chunks() for name in _POSTING_COLUMN_NAMES
        )
        max_scores = upper_bound_fn(
            *(column.flatten().to_numpy().astype(np.int64) for column in block_stats)
        )
        n_blocks = last_docs.value_lengths().to_numpy()
        ends = (
            np.repeat(np.arange(len(n_blocks)), n_blocks) << 32
            | last_docs.flatten().to_numpy()
        )
        data = RaggedArray.from_lengths(
            RaggedArray.from_arrow(blocks).values, block_bytes.flatten().to_numpy()
        )
        return cls(lengths_to_offsets(n_blocks), ends, np.append(max_scores, 0), data)

    @property
    def no_block(self) -> int:
        return len(self.ends)

    def list_maxima(self) -> np.ndarray:
        return np.maximum.reduceat(self.maxima, self.first_blocks[:-1])

    def blocks_at(self, list_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return the only block that could contain each document in each list, without decoding."""
        block_ids = np.searchsorted(self.ends, list_ids[:, None] << 32 | docs)
        return np.where(
            block_ids < self.first_blocks[list_ids + 1, None], block_ids, self.no_block
        )

    def blocks_between(
        self, list_ids: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks that could contain documents in ``[start, stop)``, and their count per list."""
        starts = np.searchsorted(self.ends, list_ids << 32 | start)
        stops = np.minimum(
            np.searchsorted(self.ends, list_ids << 32 | stop - 1) + 1,
            self.first_blocks[list_ids + 1],
        )
        return concat_ranges(starts, stops - starts), stops - starts

    def decode(self, block_ids: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Decode blocks into document numbers (one row per block) and the corresponding term frequencies."""
        byte_offsets = self.blocks.offsets[block_ids]
        sizes = self.blocks.offsets[block_ids + 1] - byte_offsets
        numbers, starts = decode_varbytes(
            self.blocks.values[concat_ranges(byte_offsets, sizes)]
        )
        bounds = np.searchsorted(starts, lengths_to_offsets(sizes)) // 2
        cumsum = lengths_to_offsets(numbers[0::2])
        return (
            RaggedArray(
                cumsum[1:] - np.repeat(cumsum[bounds[:-1]], np.diff(bounds)), bounds
            ),
            numbers[1::2],
        )
