"""Vectorized document-level counts and ratios for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderledger.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    expand_counts,
    run_start_mask,
)
from orderledger.llm.words import Words, window_hashes

REPEAT_WINDOW = 8
# Byte categories to count. Non-ASCII characters are counted by their UTF-8 lead byte.
_BYTE_KINDS = {
    "other": b"",
    "space": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "stop": b".",
    "pause": b",;:",
    "shout": b"!?",
    "wide": bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
}
_BYTE_TO_KIND = np.array(
    [
        next(
            (
                kind
                for kind, members in enumerate(_BYTE_KINDS.values())
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
N_STATISTICS = 18


@dataclass(frozen=True)
class TextCounts:
    """Metrics for a batch of texts. Each property is an array with one entry per text."""

    raw: RaggedArray
    words: Words
    kinds: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> TextCounts:
        raw = RaggedArray.from_arrow(texts)
        n_kinds = len(_BYTE_KINDS)
        flat_indices = _BYTE_TO_KIND.take(raw.values) + np.repeat(
            np.arange(len(raw)) * n_kinds, raw.lengths
        )
        counts = np.bincount(flat_indices, minlength=len(raw) * n_kinds).reshape(
            len(raw), n_kinds
        )
        return cls(raw, Words.of(raw), dict(zip(_BYTE_KINDS, counts.T)))

    @property
    def n_words(self) -> np.ndarray:
        return self.words.hashes.lengths

    @property
    def word_chars(self) -> np.ndarray:
        """Number of code points, excluding ASCII whitespace."""
        return self.raw.lengths - self.kinds["space"] - self.kinds["continuation"]

    @property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text."""
        words = self.words.hashes
        windows = window_hashes(words, REPEAT_WINDOW)
        row_indices, positions = expand_counts(windows.lengths)
        keys = windows.values + row_indices.view(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(keys)
        is_first = run_start_mask(keys[order])
        repeated = order[~(is_first & np.roll(is_first, -1))]
        starts = words.offsets[row_indices[repeated]] + positions[repeated]
        is_covered = np.zeros(len(words.values), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[starts + offset] = True
        return words.sums(is_covered)

    def line_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of non-blank lines per text, and how many of them duplicate an earlier line."""
        nonblank_lines = [
            [line for line in text.tobytes().split(b"\n") if line.strip()]
            for text in self.raw
        ]
        n_lines = np.array([len(lines) for lines in nonblank_lines], np.int64)
        return n_lines, n_lines - np.array(
            [len(set(lines)) for lines in nonblank_lines], np.int64
        )

    def statistics(self) -> np.ndarray:
        """Return ``N_STATISTICS`` length, character, word shape and repetition metrics per text (zeros if empty)."""
        words = self.words.hashes
        word_sizes = self.words.sizes
        n_words = np.maximum(self.n_words, 1)
        n_chars = np.maximum(self.word_chars, 1)
        n_lines, n_dup_lines = self.line_counts()
        is_consecutive_dup = ~run_start_mask(words.values) & ~run_start_mask(
            words.row_numbers()
        )
        metrics = [
            np.log1p(self.n_words),
            np.log1p(self.n_words / np.maximum(n_lines, 1)),
            np.log1p(self.word_chars / n_words),
            *(
                self.kinds[kind] / n_chars
                for kind in ("upper", "digit", "symbol", "shout", "other")
            ),
            (self.kinds["lower"] + self.kinds["wide"]) / n_chars,
            np.log1p(self.kinds["stop"] / n_words),
            np.log1p(self.kinds["pause"] / n_words),
            words.sums(word_sizes == 1) / n_words,
            words.sums((word_sizes > 1) & (word_sizes <= 3)) / n_words,
            words.sums(word_sizes > 20) / n_words,
            words.distinct().lengths / n_words,
            words.sums(is_consecutive_dup) / n_words,
            self.n_repeat_words / n_words,
            n_dup_lines / np.maximum(n_lines, 1),
        ]
        return np.column_stack(metrics)
