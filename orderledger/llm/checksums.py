"""Vectorized masked CRC-32C checksums for batches of messages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from orderledger.llm.arrays import lengths_to_offsets

# The bit-reversed Castagnoli polynomial, and the constant that TFRecord and LevelDB add when masking.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8


def _build_word_table() -> np.ndarray:
    """Build the lookup table, indexed by byte position and value, that advances the CRC register by 32 zero bits."""
    table = np.arange(256, dtype=np.uint32) << np.array(
        [[0], [8], [16], [24]], np.uint32
    )
    for _ in range(32):
        table = (table >> 1) ^ ((table & 1) * np.uint32(_POLYNOMIAL))
    return table


def _compute_init_prefix() -> bytes:
    """Return the four-byte prefix that takes a zeroed register to the CRC's initial value of all ones."""
    state = 0xFFFFFFFF
    for _ in range(32):
        state = ((state ^ _POLYNOMIAL) << 1 | 1) if state >> 31 else state << 1
    return state.to_bytes(4, "little")


_ONE_WORD = _build_word_table()
_PRIMER = _compute_init_prefix()


def _advance_crc(table: np.ndarray, states: np.ndarray) -> np.ndarray:
    state_bytes = (
        np.ascontiguousarray(states, "<u4").view(np.uint8).reshape(*states.shape, 4)
    )
    crc0, crc1, crc2, crc3 = (
        table[position].take(state_bytes[..., position]) for position in range(4)
    )
    return crc0 ^ crc1 ^ crc2 ^ crc3


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the CRC-32C checksum of each message.

    A CRC is linear and ignores leading zeros, so adjacent words can be combined by advancing the left one past
    the right and XORing them. Each round halves every message's word count and doubles the shift distance.
    """
    aligned = b"".join(
        part
        for message in messages
        for part in (bytes(-len(message) % 4), _PRIMER, message)
    )
    words = np.frombuffer(aligned, "<u4")
    table = _ONE_WORD
    word_counts = np.array([(len(message) + 7) // 4 for message in messages], np.int64)
    while len(words) > len(word_counts):
        words = np.insert(
            words, lengths_to_offsets(word_counts)[:-1][word_counts % 2 == 1], 0
        )
        words = _advance_crc(table, words[0::2]) ^ words[1::2]
        word_counts = (word_counts + 1) // 2
        table = _advance_crc(table, table)
    return ~_advance_crc(_ONE_WORD, words)


def masked_crc32c(messages: Sequence[bytes]) -> list[int]:
    """Return checksums masked by a rotation and an offset, so they stay reliable for data with embedded CRCs."""
    checksums = crc32c(messages)
    return (((checksums >> 15) | (checksums << 17)) + np.uint32(_MASK_DELTA)).tolist()
