"""Vectorized term extraction. A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderledger.llm.arrays import RaggedArray, lengths_to_offsets
from orderledger.llm.words import find_runs


@dataclass(frozen=True)
class Terms:
    """The terms of a batch of texts.

    ``spellings`` holds the bytes of one term per row. Rows ``offsets[i]:offsets[i + 1]`` belong to text ``i``.
    """

    spellings: RaggedArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        lowercased = RaggedArray.from_arrow(pc.ascii_lower(texts))
        data = lowercased.values
        is_term_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        starts, lengths = find_runs(is_term_byte, lowercased.offsets)
        return cls(
            RaggedArray(data[is_term_byte], lengths_to_offsets(lengths)),
            np.searchsorted(starts, lowercased.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """Number of terms in each text."""
        return np.diff(self.offsets)

    def spaced(self) -> RaggedArray:
        """Return the terms with a space appended to each, so that an n-gram is a contiguous byte span."""
        data = self.spellings.values
        offsets = self.spellings.offsets
        return RaggedArray(
            np.insert(data, offsets[1:], ord(" ")), offsets + np.arange(len(offsets))
        )
