"""MinHash signatures of word shingles, and candidate pair generation with an LSH forest (Bawa et al., 2005).

Each tree uses the signature from a different offset as its key. Sorting by that key flattens the tree, so documents
with a long common prefix are adjacent. Documents that share a tree's first ``min_depth`` values form a *region*.
A small region is a single leaf. A larger (*crowded*) region is split at the depth where its leaves become small
enough, so dense parts of the corpus are searched deeper than sparse ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64, run_start_mask
from orderledger.llm.batches import map_batches
from orderledger.llm.words import Words, window_hashes

# Number of tree levels below a region. Each level is keyed by one byte of its signature value.
_EXTRA_DEPTH = 8
_NEIGHBOUR_SCHEMA = "doc_id long, other_id long, depth int, crowded_region long"


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct ``shingle_size``-word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words = Words.of(RaggedArray.from_arrow(pc.ascii_lower(texts))).hashes
    padding = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    return window_hashes(
        RaggedArray.from_lengths(padded, words.lengths + padding), shingle_size
    ).distinct()


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters.

    Two sets with Jaccard similarity ``s`` share no region with probability ``(1 - s ** min_depth) ** trees``. With
    the defaults, this false negative rate is 5e-6 at a similarity of 0.75 and 5e-8 at 0.8.
    """

    trees: int = 32
    min_depth: int = 4
    leaf_size: int = 8

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return each set's MinHash signature over ``trees * min_depth`` permutations, or zeros for an empty set."""
        n_permutations = self.trees * self.min_depth
        multipliers = (
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
            | 1
        ).astype(np.uint32)
        shingles = shingle_sets.values.astype(np.uint32)
        non_empty = shingle_sets.lengths > 0
        starts = shingle_sets.offsets[:-1][non_empty]
        permuted = np.empty_like(shingles)
        minima = [
            np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
            for factor in multipliers
        ]
        signatures = np.zeros((len(shingle_sets), n_permutations), np.uint64)
        signatures[non_empty] = np.transpose(minima)
        return signatures

    def positions(self, shingle_sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the region and the path below it for each set and tree, each packed into 64 bits."""
        signatures = self.signatures(shingle_sets)
        tree_offsets = np.arange(self.trees) * self.min_depth
        regions = np.tile(
            tree_offsets.astype(np.uint64) * GOLDEN_RATIO_64, (len(shingle_sets), 1)
        )
        paths = np.zeros_like(regions)
        for level in range(self.min_depth + _EXTRA_DEPTH):
            values = signatures[:, (tree_offsets + level) % signatures.shape[1]]
            if level < self.min_depth:
                regions = mix64(regions + values)
            else:
                paths = paths << 8 | values & 0xFF
        return regions.view(np.int64), paths.view(np.int64)

    def scan(
        self, doc_ids: np.ndarray, regions: np.ndarray, paths: np.ndarray
    ) -> Iterator[Sequence]:
        """Yield the ``find_candidate_pairs`` output for one contiguous batch of sorted rows."""
        prefix_lengths = self._prefixes_shared_with_next(regions, paths)
        depths = self._leaf_depths(prefix_lengths)
        # The first and last regions may continue in another batch. Their size is unknown, so treat them as crowded.
        is_crowded = (
            (depths > self.min_depth)
            | (regions == regions[0])
            | (regions == regions[-1])
        )
        yield doc_ids[is_crowded], pa.nulls(is_crowded.sum()), depths[
            is_crowded
        ], regions[is_crowded]

        pair_depths = prefix_lengths
        for distance in range(1, min(self.leaf_size, len(doc_ids))):
            # The next row is a candidate even across a leaf boundary, because no later row shares a longer prefix.
            left = np.flatnonzero(
                pair_depths >= (self.min_depth if distance == 1 else depths[:-distance])
            )
            left_ids = doc_ids[left]
            right_ids = doc_ids[left + distance]
            crowded_region = pa.array(regions[left], mask=~is_crowded[left])
            yield np.maximum(left_ids, right_ids), np.minimum(
                left_ids, right_ids
            ), pair_depths[left], crowded_region
            pair_depths = np.minimum(pair_depths[:-1], prefix_lengths[distance:])

    def _prefixes_shared_with_next(
        self, regions: np.ndarray, paths: np.ndarray
    ) -> np.ndarray:
        differences = (paths[:-1] ^ paths[1:]).view(np.uint64)
        level_limits = np.uint64(1) << np.arange(
            0, 8 * _EXTRA_DEPTH, 8, dtype=np.uint64
        )
        prefix_lengths = (
            self.min_depth
            + _EXTRA_DEPTH
            - np.searchsorted(level_limits, differences, "right")
        )
        return np.where(run_start_mask(regions)[1:], 0, prefix_lengths)

    def _leaf_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return, for each row, the minimum depth at which its subtree has at most ``leaf_size`` rows."""
        depths = np.full(len(prefix_lengths) + 1, self.min_depth)
        n_windows = len(depths) - self.leaf_size
        if n_windows > 0:
            overflow_depths = np.minimum.reduce(
                [
                    prefix_lengths[step : step + n_windows]
                    for step in range(self.leaf_size)
                ]
            )
            for step in range(self.leaf_size + 1):
                np.maximum(
                    depths[step : step + n_windows],
                    overflow_depths + 1,
                    out=depths[step : step + n_windows],
                )
        return depths


def find_candidate_pairs(positions: DataFrame, forest: LshForest) -> DataFrame:
    """Find candidate pairs from ``doc_id``, ``regions`` and ``paths``, at most ``leaf_size`` per row and tree.

    Each pair has a ``doc_id``, a smaller ``other_id`` and the ``depth`` of their common prefix. A single-leaf region
    emits all of its pairs. In other regions, pairs are tagged with their ``crowded_region``, and each member is also
    emitted once with a null ``other_id`` and its leaf depth. All trees are sorted in one range shuffle, which
    spreads a hot region over many tasks to limit skew.
    """
    exploded = positions.select("doc_id", F.inline(F.arrays_zip("regions", "paths")))
    ordered = exploded.repartitionByRange(
        "regions", "paths", "doc_id"
    ).sortWithinPartitions("regions", "paths", "doc_id")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield from forest.scan(*(column.to_numpy() for column in batch.columns))

    return map_batches(ordered, scan_partition, _NEIGHBOUR_SCHEMA)
