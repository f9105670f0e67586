"""Vectorized tokenization into word positions and 64-bit hashes. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderledger.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sliding_uint64,
    expand_counts,
    mix64,
    lengths_to_offsets,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes (0x09 to 0x0D and 0x20)."""
    return (data == 0x20) | (data - 0x09 < 5)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of true values in ``mask``. Runs never cross ``offsets``."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(mask & is_boundary[:-1])
    return starts, np.flatnonzero(mask & is_boundary[1:]) + 1 - starts


@dataclass(frozen=True)
class Words:
    """Tokenized texts. ``hashes`` has one row per text; ``starts`` and ``sizes`` give each word's byte span, in order."""

    hashes: RaggedArray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> Words:
        starts, sizes = find_runs(~is_space(texts.values), texts.offsets)
        hashes = RaggedArray(
            _hash_spans(texts.values, starts, sizes),
            np.searchsorted(starts, texts.offsets),
        )
        return cls(hashes, starts, sizes)


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans, eight bytes at a time."""
    uint64_windows = sliding_uint64(data)
    n_chunks = (sizes + 7) >> 3
    span_idx, chunk_idx = expand_counts(n_chunks)
    excess_bits = 8 * np.maximum(8 * (chunk_idx + 1) - sizes[span_idx], 0)
    chunks = uint64_windows[starts[span_idx] + 8 * chunk_idx] << excess_bits.view(
        np.uint64
    )
    hash_sums = np.add.reduceat(
        mix64(chunks + (chunk_idx + 1).view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_chunks)[:-1],
    )
    return mix64(hash_sums + sizes.view(np.uint64))


def window_hashes(word_hashes: RaggedArray, window_size: int) -> RaggedArray:
    """Hash each row's n-grams of ``window_size`` words, in order. Rows with fewer words produce no hashes."""
    n_windows = max(len(word_hashes.values) - window_size + 1, 0)
    rolling_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(window_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += word_hashes.values[shift : shift + n_windows]
    lengths = np.maximum(word_hashes.lengths - window_size + 1, 0)
    row_idx, window_idx = expand_counts(lengths)
    return RaggedArray.from_lengths(
        mix64(rolling_hashes[word_hashes.offsets[row_idx] + window_idx]), lengths
    )
