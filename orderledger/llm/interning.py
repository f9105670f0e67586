"""Vectorized interning of byte spans in an open-addressing hash table keyed by xxHash64."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

from orderledger.llm.arrays import sliding_uint64, expand_counts

# The five xxHash64 primes, and the input length at which the algorithm switches to processing stripes.
_PRIME_1, _PRIME_2, _PRIME_3, _PRIME_4, _PRIME_5 = map(
    np.uint64,
    (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ),
)
_STRIPE_BYTES = 32


class ByteSpans:
    """Possibly overlapping spans of a byte buffer, where span ``i`` is ``data[starts[i] : starts[i] + sizes[i]]``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.starts, self.sizes = starts, sizes
        self._data = data.tobytes()
        self._eight_from = sliding_uint64(data)

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, selection: np.ndarray) -> list[bytes]:
        data, starts = self._data, self.starts[selection]
        return [
            data[start:stop]
            for start, stop in zip(
                starts.tolist(), (starts + self.sizes[selection]).tolist()
            )
        ]

    def are_equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of spans, given by index, contains the same bytes."""
        sizes = self.sizes[left]
        equal = sizes == self.sizes[right]
        pair_idx, word_idx = expand_counts(
            np.where(equal & (left != right), (sizes + 7) >> 3, 0)
        )
        left_words, right_words = (
            self._eight_from[self.starts[side][pair_idx] + 8 * word_idx]
            for side in (left, right)
        )
        excess_bits = 8 * np.maximum(8 * (word_idx + 1) - sizes[pair_idx], 0)
        equal[
            pair_idx[(left_words ^ right_words) << excess_bits.view(np.uint64) != 0]
        ] = False
        return equal

    def xxhash64(self) -> np.ndarray:
        """Return each span's xxHash64 with seed 0. Hashing is vectorized for short spans, the vast majority."""
        is_long = self.sizes >= _STRIPE_BYTES
        hashes = self.sizes.astype(np.uint64) + _PRIME_5
        offsets = self.starts.copy()
        remaining = np.where(is_long, 0, self.sizes)
        for width, hash_step in (
            (8, _hash_step_8_bytes),
            (4, _hash_step_4_bytes),
            (1, _hash_step_1_byte),
        ):
            while len(active := np.flatnonzero(remaining >= width)):
                hashes[active] = hash_step(
                    hashes[active], self._eight_from[offsets[active]]
                )
                offsets[active] += width
                remaining[active] -= width
        hashes = (hashes ^ (hashes >> 33)) * _PRIME_2
        hashes = (hashes ^ (hashes >> 29)) * _PRIME_3
        hashes ^= hashes >> 32
        hashes[is_long] = np.fromiter(
            map(xxh64_intdigest, self.take(is_long)), np.uint64
        )
        return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def _hash_step_8_bytes(hashes: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    return (
        _rotate_left(hashes ^ (_rotate_left(lanes * _PRIME_2, 31) * _PRIME_1), 27)
        * _PRIME_1
        + _PRIME_4
    )


def _hash_step_4_bytes(hashes: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    return (
        _rotate_left(hashes ^ ((lanes & 0xFFFFFFFF) * _PRIME_1), 23) * _PRIME_2
        + _PRIME_3
    )


def _hash_step_1_byte(hashes: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    return _rotate_left(hashes ^ ((lanes & 0xFF) * _PRIME_5), 11) * _PRIME_1


class SpanHashTable:
    """Linear-probing hash table in which two spans share a slot if and only if they are equal.

    ``slots`` maps each span to its slot. For each slot, ``keys`` holds the hash, ``counts`` the number of spans, and
    ``examples`` the index of a representative span, or -1 if the slot is empty. The load factor is at most 0.5.
    """

    def __init__(self, spans: ByteSpans):
        keys = spans.xxhash64()
        capacity = 1 << (2 * len(spans)).bit_length()
        self.keys = np.zeros(capacity, np.uint64)
        self.examples = np.full(capacity, -1, np.int32)
        self.slots = (keys & (capacity - 1)).view(np.int64)
        pending = np.arange(len(spans))
        while len(pending):
            pending = pending[~self._settle(spans, pending, keys[pending])]
            self.slots[pending] = (self.slots[pending] + 1) & (capacity - 1)
        self.counts = np.bincount(self.slots, minlength=capacity)

    def _settle(
        self, spans: ByteSpans, pending: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Assign each free slot to one span probing it, and return a mask of spans that match their slot's entry."""
        slots = self.slots[pending]
        is_free = self.examples[slots] < 0
        self.examples[slots[is_free]] = pending[is_free]
        representatives = self.examples[slots]
        is_inserted = representatives == pending
        self.keys[slots[is_inserted]] = keys[is_inserted]
        is_match = self.keys[slots] == keys
        is_match[is_match] = spans.are_equal(
            representatives[is_match], pending[is_match]
        )
        return is_match
