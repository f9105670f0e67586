"""Filter and update rows by a key set of any size, using a broadcast or Bloom filter to minimize shuffling."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.operators.groups import (
    broadcast_if_small,
    can_broadcast,
    join_lookup,
    get_max_task_rows,
)

# Each key sets one bit per word of its block. The Bloom filter is 16 MB by default, matching the broadcast limit.
_BLOOM_WORD_COLUMNS = ("_word_0", "_word_1", "_word_2", "_word_3")
_BLOCKS_PER_TASK_ROW = 2


class KeySet:
    """The set of ``keys`` in a stored DataFrame, by default all its columns. Key comparison is null-safe.

    A small DataFrame is broadcast. For a larger one, a bounded-size Bloom filter is broadcast instead, and only rows
    that pass it are shuffled for the exact join. A saturated filter has more false positives but never changes results.
    """

    def __init__(self, stored_df: DataFrame, keys: Sequence[str] | None = None):
        self.stored = stored_df
        self.keys = list(keys or stored_df.columns)
        self._blocks = _BLOCKS_PER_TASK_ROW * get_max_task_rows(stored_df.sparkSession)
        self._lock, self._filter = threading.Lock(), None

    def candidates(self, df: DataFrame) -> DataFrame:
        """Pre-filter ``df`` for a join, keeping every matching row and possibly some false positives."""
        return df if can_broadcast(self.stored) else self._sifted(df, "left_semi")

    def found_in(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._joined(self.candidates(df), "left_semi")

    def taken_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return self._changed(
            df, lambda candidates: self._joined(candidates, "left_anti")
        )

    def laid_over(self, df: DataFrame) -> DataFrame:
        """Return all rows, updating matched ones with the stored non-key columns. Stored keys must be unique."""
        value_cols = [name for name in self.stored.columns if name not in self.keys]
        updates = broadcast_if_small(self.stored).select(
            *self.keys, F.struct(*value_cols).alias("_new")
        )
        update_exprs = {
            name: F.expr(f"IF(_new IS NULL, {name}, _new.{name})")
            for name in value_cols
        }

        def apply_updates(candidates: DataFrame) -> DataFrame:
            return (
                join_lookup(candidates, updates, self.keys, "left")
                .withColumns(update_exprs)
                .drop("_new")
            )

        return self._changed(df, apply_updates)

    def _changed(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        transformed = transform(self.candidates(df))
        return (
            transformed
            if can_broadcast(self.stored)
            else self._sifted(df, "left_anti").union(transformed)
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return join_lookup(df, broadcast_if_small(self.stored), self.keys, how)

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        """Apply the Bloom filter. Must be a semi or anti join: Spark would push the exact join below any other type."""
        block, bit_masks = self._place()
        might_contain = block == F.col("_block")
        for word, mask in bit_masks.items():
            might_contain &= F.col(word).bitwiseAND(mask) != 0
        return df.join(F.broadcast(self._bloom_filter()), might_contain, how)

    def _bloom_filter(self) -> DataFrame:
        with self._lock:
            if self._filter is None:
                block, bit_masks = self._place()
                word_aggs = (
                    F.bit_or(mask).alias(word) for word, mask in bit_masks.items()
                )
                self._filter = scratch.materialize(
                    self.stored.groupBy(block.alias("_block")).agg(*word_aggs)
                )
            return self._filter

    def _place(self) -> tuple[Column, dict[str, Column]]:
        """Return a row's block index and per-word bit masks. Keys are cast to the stored types so equal keys hash alike."""
        dtypes = dict(self.stored.dtypes)
        hash_sql = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in self.keys)})"
        bit_masks = {
            word: F.expr(f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))")
            for i, word in enumerate(_BLOOM_WORD_COLUMNS)
        }
        return (
            F.expr(
                f"shiftrightunsigned({hash_sql}, {6 * len(_BLOOM_WORD_COLUMNS)}) % {self._blocks}"
            ),
            bit_masks,
        )
