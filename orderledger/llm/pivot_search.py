"""Exact top-k search by integer inner product, with a pivot table as in LAESA (Micó et al., 1994).

Every vector's distances to a few pivots are stored. By the triangle inequality, the largest difference between a
query's and a candidate's distances is a lower bound ``d`` on their distance, and so ``(|q|² + |x|² - d²) / 2`` is an
upper bound on their score. Candidates are scored in the order of that bound until none can reach the top ``k``.

The same bound holds for a whole *cell* of nearby vectors, from the ranges of their distances. A query first searches
its own cell, and takes its ``k``-th best score from there only to the cells that could beat it.

How much that saves depends on the data: nearly everything in clusters or few intrinsic dimensions, and nothing for
vectors spread evenly over many. The result is exact either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.llm.arrays import RaggedArray, from_matrix, to_matrix
from orderledger.llm.batches import (
    ddl_to_arrow_schema,
    to_record_batch,
    with_computed_columns,
)

_UNSCORED = np.iinfo(np.int64).min
# Stands, with either sign, for every score that is at least this far from zero.
_OUT_OF_RANGE = np.iinfo(np.int64).max
# Bounds are floats and scores are integers. Widening the bounds by this share covers their rounding errors.
_BOUND_TOLERANCE = 1e-9
_PAIRS_PER_BATCH = 2**20
_CANDIDATES_PER_STEP = 128
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, which has ``floor(scale * x)`` for each component ``x`` of ``embedding``.

    The components are whole numbers held as doubles, which is exact at any size. Rows without an id or a vector are
    left out, as are vectors with a null or non-finite component. Repeated rows count once, and other columns are
    ignored.
    """
    components = F.col("embedding").cast("array<double>")
    scaled = F.transform(components, lambda x: x * scale)
    # A null component makes this null, and NaN compares as larger than infinity.
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    # From 2**52 on, every double is a whole number.
    vector = F.transform(
        scaled, lambda x: F.when(F.abs(x) < 2**52, F.floor(x)).otherwise(x)
    )
    usable = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    return usable.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    ).distinct()


@dataclass(frozen=True)
class VectorBlock:
    """Vectors with their ids and their distances to the pivots."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table, pivots: np.ndarray) -> VectorBlock:
        ids, vectors, distances = (
            table[name].combine_chunks() for name in ("vec_id", "vector", "distances")
        )
        return cls(
            ids.to_numpy(),
            to_matrix(vectors, pivots.shape[1]),
            to_matrix(distances, len(pivots)),
        )

    @cached_property
    def squared_lengths(self) -> np.ndarray:
        return np.square(self.vectors, dtype=np.float64).sum(axis=1)

    @cached_property
    def integers(self) -> np.ndarray:
        """The vectors in 64 bits. Those that don't fit are so long that ``exact_scores`` doesn't rely on this."""
        return np.clip(self.vectors, -(2**62), 2**62).astype(np.int64)


@dataclass(frozen=True)
class CellStats:
    """Per cell: its ``centre``, its number of rows, and the range of their distances to each pivot."""

    centres: np.ndarray
    sizes: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, centres: np.ndarray, n_pivots: int) -> CellStats:
        ends = [
            end(F.get("distances", pivot))
            for end in (F.min, F.max)
            for pivot in range(n_pivots)
        ]
        summary = np.zeros((len(centres), 1 + len(ends)))
        for cell, *figures in table.groupBy("cell").agg(F.count("*"), *ends).collect():
            summary[cell] = figures
        return cls(
            centres, summary[:, 0].astype(np.int64), *np.hsplit(summary[:, 1:], 2)
        )

    def score_bounds(self, distances: np.ndarray) -> np.ndarray:
        """For each query, given by its distances, and each cell, a number that no score there can exceed."""
        apart = np.zeros((len(distances), len(self.centres)))
        for own, nearest, farthest in zip(distances.T, self.nearest.T, self.farthest.T):
            apart = np.maximum(
                apart, np.maximum(nearest - own[:, None], own[:, None] - farthest)
            )
        # The first pivot is the origin.
        lengths = distances[:, :1] ** 2 + self.farthest[:, 0] ** 2
        return _compute_upper_bounds(
            lengths, apart, max(distances.max(), self.farthest.max())
        )


@dataclass(frozen=True)
class PivotIndex:
    """The stored pivot table, with each vector's ``cell``. Shorter vectors count as filled up with zeros."""

    table: DataFrame
    pivots: np.ndarray
    cells: CellStats

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        n_pivots: int = 32,
        sample_rows: int = 2048,
        cell_rows: int = 2**14,
    ) -> PivotIndex:
        """Index every row of ``quantize``.

        Pivots are picked far apart among ``sample_rows`` rows drawn by hash. One of those rows for every ``cell_rows``
        of the table is the centre of a cell, so the sample also bounds what the index holds outside its table.
        """
        stored = scratch.materialize(vectors.select("vec_id", "vector"))
        n_rows, width = stored.agg(F.count("*"), F.max(F.size("vector"))).first()
        drawn = (
            stored.orderBy(F.xxhash64("vec_id", "vector"))
            .limit(sample_rows)
            .toArrow()["vector"]
        )
        sample = to_matrix(drawn.combine_chunks(), width or 1)
        pivots = _sample_farthest_first(sample, n_pivots)
        centres = (sample[: n_rows // cell_rows + 1] if n_rows else pivots).astype(
            np.float64
        )
        table = scratch.materialize(_assign_cells(stored, pivots, centres))
        return cls(table, pivots, CellStats.of(table, centres, len(pivots)))

    def search(
        self, queries: DataFrame, k: int = 10, *, block_bytes: int = 16 * 2**20
    ) -> DataFrame:
        """Each query's ``k`` highest scores, or all if there are fewer: ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``queries`` has the columns of ``quantize``. A query never finds its own id, and ties go to the smaller
        ``vec_id``. Different vectors under one query id share one ranking. An empty side gives no rows. Vectors may
        be of any length; only a score that has to be returned and doesn't fit 64 bits raises an error.

        A cell's rows and the queries that visit it are dealt by hash into blocks of about ``block_bytes``. Each task
        searches one block of rows for one block of queries, so neither side has to fit anywhere.
        """
        # Components beyond the widest indexed vector can't add to any score.
        queries = queries.select(
            "vec_id", F.slice("vector", 1, self.pivots.shape[1]).alias("vector")
        )
        queries = scratch.materialize(
            _assign_cells(queries, self.pivots, self.cells.centres)
        )
        block_rows = max(block_bytes // (8 * sum(self.pivots.shape)), 1)
        best = _rank_top_k(
            self._search_cells(
                queries.withColumn("floor", F.lit(_UNSCORED)), k, block_rows
            ),
            k,
        )
        if len(self.cells.centres) > 1:
            best = scratch.materialize(best)
            floors = best.where(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            seeded = queries.join(floors, "vec_id", "left").withColumn(
                "floor", F.ifnull("floor", F.lit(_UNSCORED))
            )
            best = _rank_top_k(
                self._search_cells(self._visits(seeded), k, block_rows).union(
                    best.drop("rank")
                ),
                k,
            )
        overflow = F.raise_error(
            F.format_string(
                "the score of %d for %d needs over 64 bits", "vec_id", "query_id"
            )
        )
        return best.withColumn(
            "score",
            F.when(F.abs("score") < _OUT_OF_RANGE, F.col("score")).otherwise(overflow),
        )

    def _visits(self, queries: DataFrame) -> DataFrame:
        """Each query once for every other ``cell`` in which a score could reach its ``floor``."""
        cells = self.cells

        def promising(batch: pa.StructArray) -> Iterator[Sequence]:
            for start in range(
                0, len(batch), step := _PAIRS_PER_BATCH // len(cells.centres) + 1
            ):
                distances, own_cells, floors = batch[start : start + step].flatten()
                bounds = cells.score_bounds(
                    to_matrix(distances, cells.nearest.shape[1])
                )
                bounds[np.arange(len(bounds)), own_cells.to_numpy()] = -np.inf
                is_promising = bounds >= floors.to_numpy()[:, None]
                yield (
                    RaggedArray.from_lengths(
                        np.nonzero(is_promising)[1], is_promising.sum(axis=1)
                    ).to_lists(),
                )

        routed = with_computed_columns(
            queries,
            F.struct("distances", "cell", "floor"),
            promising,
            "cells array<int>",
        )
        return (
            scratch.materialize(routed)
            .withColumn("cell", F.explode("cells"))
            .drop("cells")
        )

    def _search_cells(self, visits: DataFrame, k: int, block_rows: int) -> DataFrame:
        """For each query and block of the ``cell`` that it visits, the best ``k`` hits that reach its ``floor``."""
        pivots = self.pivots
        hit_types = ddl_to_arrow_schema(_HIT_SCHEMA)
        visitors = np.zeros_like(self.cells.sizes)
        for cell, count in visits.groupBy("cell").count().collect():
            visitors[cell] = count
        query_blocks = -(-visitors // block_rows)
        cores = visits.sparkSession.sparkContext.defaultParallelism
        row_blocks = np.maximum(
            self.cells.sizes // block_rows + 1, cores // max(query_blocks.sum(), 1)
        )

        def search_tile(asked: pa.Table, held: pa.Table) -> pa.Table:
            if not asked.num_rows or not held.num_rows:
                return hit_types.empty_table()
            rows = VectorBlock.from_table(held.sort_by("vec_id"), pivots)
            step = max(
                _PAIRS_PER_BATCH
                // max(len(rows.ids), _CANDIDATES_PER_STEP * pivots.shape[1]),
                1,
            )
            parts = (asked.slice(start, step) for start in range(0, len(asked), step))
            hits = (
                find_top_hits(
                    VectorBlock.from_table(part, pivots),
                    rows,
                    k,
                    part["floor"].to_numpy(),
                )
                for part in parts
            )
            return pa.Table.from_batches(
                [to_record_batch(columns, hit_types) for columns in hits]
            )

        def tiles(
            rows: DataFrame, query_block: Column, row_block: Column
        ) -> GroupedData:
            tiled = rows.select(
                "*", query_block.alias("query_block"), row_block.alias("row_block")
            )
            return tiled.groupBy("cell", "query_block", "row_block")

        asked = tiles(visits, _assign_block(query_blocks), _explode_blocks(row_blocks))
        held = tiles(
            self.table, _explode_blocks(query_blocks), _assign_block(row_blocks)
        )
        return asked.cogroup(held).applyInArrow(search_tile, _HIT_SCHEMA)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )


def score_bounds(queries: VectorBlock, rows: VectorBlock) -> np.ndarray:
    """For each query and row, a number that their score can't exceed."""
    nearest = np.zeros((len(queries.ids), len(rows.ids)))
    for to_queries, to_rows in zip(
        queries.distances.T, np.ascontiguousarray(rows.distances.T)
    ):
        np.maximum(nearest, np.abs(to_queries[:, None] - to_rows), out=nearest)
    lengths = queries.squared_lengths[:, None] + rows.squared_lengths
    return _compute_upper_bounds(
        lengths, nearest, max(queries.distances.max(), rows.distances.max())
    )


def _compute_upper_bounds(
    lengths: np.ndarray, apart: np.ndarray, farthest: float
) -> np.ndarray:
    """The most that two vectors can score if their squared ``lengths`` add up to this and they are so far ``apart``."""
    return np.nan_to_num(
        (lengths - apart**2) / 2 + _BOUND_TOLERANCE * (lengths + farthest**2),
        copy=False,
        nan=np.inf,
    )


def compute_exact_scores(
    queries: VectorBlock, rows: VectorBlock, asking: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """The score of each ``asking`` query with its row of ``candidates``. Python's integers take over where needed."""
    scores = np.einsum(
        "qcd,qd->qc", rows.integers[candidates], queries.integers[asking]
    )
    is_safe = (
        queries.squared_lengths[asking, None] * rows.squared_lengths[candidates]
        < 2.0**124
    )
    for query, nth in zip(*np.nonzero(~is_safe)):
        score = math.sumprod(
            map(int, queries.vectors[asking[query]]),
            map(int, rows.vectors[candidates[query, nth]]),
        )
        scores[query, nth] = max(-_OUT_OF_RANGE, min(score, _OUT_OF_RANGE))
    return scores


def score_in_bound_order(
    queries: VectorBlock, rows: VectorBlock, k: int, floors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The scores that had to be computed, as a matrix of queries by rows, and each query's ``k``-th best or floor."""
    bounds = score_bounds(queries, rows)
    order = np.argsort(-bounds, axis=1)
    scores = np.full(bounds.shape, _UNSCORED)
    best = np.repeat(floors[:, None], k, axis=1)
    searching = np.arange(len(bounds))
    for start in range(0, len(rows.ids), _CANDIDATES_PER_STEP):
        # A candidate that can only tie is still scored: it may have the smaller id.
        searching = searching[
            bounds[searching, order[searching, start]] >= best[searching, 0]
        ]
        if not len(searching):
            break
        candidates = order[searching, start : start + _CANDIDATES_PER_STEP]
        exact = compute_exact_scores(queries, rows, searching, candidates)
        exact[rows.ids[candidates] == queries.ids[searching, None]] = _UNSCORED
        scores[searching[:, None], candidates] = exact
        best[searching] = np.partition(np.hstack([best[searching], exact]), -k, axis=1)[
            :, -k:
        ]
    return scores, best[:, 0]


def find_top_hits(
    queries: VectorBlock, rows: VectorBlock, k: int, floors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The query ids, row ids and scores of each query's best ``k`` rows. ``rows`` must be in ascending id order."""
    scores, cut_offs = score_in_bound_order(queries, rows, k, floors)
    query, row = np.nonzero(scores >= np.maximum(cut_offs, _UNSCORED + 1)[:, None])
    order = np.lexsort((row, -scores[query, row], query))
    chosen = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
    return (
        queries.ids[query[chosen]],
        rows.ids[row[chosen]],
        scores[query[chosen], row[chosen]],
    )


def _sample_farthest_first(sample: np.ndarray, count: int) -> np.ndarray:
    """Farthest-first traversal. It starts at the origin, whose bound tells vectors of different lengths apart."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    to_nearest = np.linalg.norm(sample, axis=1)
    while len(pivots) < count and to_nearest.any():
        pivots.append(sample[to_nearest.argmax()])
        to_nearest = np.minimum(to_nearest, np.linalg.norm(sample - pivots[-1], axis=1))
    return np.array(pivots)


def _assign_cells(
    vectors: DataFrame, pivots: np.ndarray, centres: np.ndarray
) -> DataFrame:
    """Add each vector's ``distances`` to the pivots, and the ``cell`` of the nearest centre."""

    def measure(lists: pa.Array) -> Iterator[Sequence]:
        for start in range(0, len(lists), step := _PAIRS_PER_BATCH // len(centres) + 1):
            matrix = to_matrix(lists[start : start + step], pivots.shape[1])
            closeness = matrix @ centres.T - np.square(centres).sum(axis=1) / 2
            yield from_matrix(
                compute_pivot_distances(matrix, pivots)
            ), closeness.argmax(axis=1)

    return with_computed_columns(
        vectors, F.col("vector"), measure, "distances array<double>, cell int"
    )


def _assign_block(blocks_by_cell: np.ndarray) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), _lookup_by_cell(blocks_by_cell)).cast(
        "int"
    )


def _explode_blocks(blocks_by_cell: np.ndarray) -> Column:
    blocks = _lookup_by_cell(blocks_by_cell)
    return F.explode(F.when(blocks > 0, F.sequence(F.lit(0), blocks - 1)))


def _lookup_by_cell(numbers: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(map(str, numbers))})[cell]")
