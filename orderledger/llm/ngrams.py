"""Sparse hashed word and character n-gram features, computed over full texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderledger.llm.arrays import RaggedArray, run_start_mask
from orderledger.llm.batches import iter_text_slices
from orderledger.llm.words import Words, is_space, window_hashes

# Odd hash multipliers with well-distributed bits.
_ROLL = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
# Lookup tables indexed by code point; the last entry covers all non-ASCII characters.
_SPACE_MASK = is_space(np.arange(129, dtype=np.uint8))
_PUNCTUATION_OR_SPACE_MASK = _SPACE_MASK | np.isin(np.arange(129), list(b'.,;:!?"()'))


@dataclass(frozen=True)
class SparseRows:
    """A sparse feature matrix: each text's distinct hash ``buckets`` and the corresponding feature ``values``."""

    buckets: RaggedArray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.buckets.sums(
            weights.take(self.buckets.values) * self.values, np.float64
        )

    def weighted_sum(self, row_weights: np.ndarray, n_buckets: int) -> np.ndarray:
        return np.bincount(
            self.buckets.values,
            np.repeat(row_weights, self.buckets.lengths) * self.values,
            n_buckets,
        )


@dataclass(frozen=True)
class NgramFeatures:
    """A feature extractor that hashes a text's n-grams into ``2 ** bits`` buckets.

    A character n-gram is two or more code points from a single word and its surrounding spaces. With ``plain_words``,
    case and sentence punctuation are ignored.

    Features are binary by default, so a few words carry the same weight in a long text as in a short one. With
    ``as_shares``, each value is the square root of the feature's relative frequency in the text, so scores reflect
    the whole text regardless of its length.
    """

    char_sizes: tuple[int, ...]
    word_sizes: tuple[int, ...] = ()
    bits: int = 18
    plain_words: bool = False
    as_shares: bool = False

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def blocks(self, texts: pa.Array) -> Iterator[SparseRows]:
        """Yield the features for consecutive slices of ``texts``."""
        # Pack the row number and bucket into one 32-bit key, so a single fast sort deduplicates buckets for all rows.
        for batch in iter_text_slices(texts, max_rows=(1 << (32 - self.bits)) - 1):
            batch = pc.utf8_lower(batch) if self.plain_words else batch
            keys = np.concatenate([*self._char_keys(batch), *self._word_keys(batch)])
            keys.sort()
            run_starts = np.flatnonzero(run_start_mask(keys))
            row_starts = np.searchsorted(
                keys, np.arange(len(batch) + 1, dtype=np.uint32) << self.bits
            )
            buckets = RaggedArray(
                (keys[run_starts] & (self.n_buckets - 1)).view(np.int32),
                np.searchsorted(run_starts, row_starts),
            )
            if self.as_shares:
                frequencies = np.diff(run_starts, append=len(keys)) / np.repeat(
                    np.diff(row_starts), buckets.lengths
                )
                yield SparseRows(buckets, np.sqrt(frequencies, dtype=np.float32))
            else:
                yield SparseRows(buckets, np.ones(len(run_starts), np.float32))

    def _char_keys(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield character n-gram keys, extending a rolling hash from each position through the word's trailing space."""
        padded = [f" {text} " for text in texts.to_pylist()]
        chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        is_separator = (
            _PUNCTUATION_OR_SPACE_MASK if self.plain_words else _SPACE_MASK
        ).take(chars, mode="clip")
        chars = np.where(is_separator, np.uint32(ord(" ")), chars)
        ends = np.flatnonzero(~is_separator[:-1] | ~is_separator[1:])
        row_bits = (
            RaggedArray.from_lengths(chars, [len(text) for text in padded])
            .row_numbers(np.uint32)
            .take(ends)
            << self.bits
        )
        hashes = chars.take(ends) + _SPREAD
        for size in range(2, max(self.char_sizes, default=0) + 1):
            ends += 1
            hashes = hashes * _ROLL + chars.take(ends)
            if size in self.char_sizes:
                yield row_bits | (hashes ^ (hashes >> 15)) * _SPREAD >> (32 - self.bits)
            active = np.flatnonzero(~is_separator.take(ends))
            ends = ends.take(active)
            row_bits = row_bits.take(active)
            hashes = hashes.take(active)

    def _word_keys(self, texts: pa.Array) -> Iterator[np.ndarray]:
        word_hashes = (
            Words.of(RaggedArray.from_arrow(texts)).hashes if self.word_sizes else None
        )
        for size in self.word_sizes:
            ngrams = window_hashes(word_hashes, size)
            yield ngrams.row_numbers(np.uint32) << self.bits | (
                ngrams.values >> (64 - self.bits)
            ).astype(np.uint32)
