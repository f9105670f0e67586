"""Test exact top-k vector search against brute-force scoring of all pairs."""

import math
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from orderledger.llm.pivot_search import (
    VectorBlock,
    PivotIndex,
    compute_pivot_distances,
    quantize,
    score_bounds,
    score_in_bound_order,
)
from tests.compare import assert_rows
from tests.llm.brute_force import top_k

_rng = np.random.default_rng(0)
CLUSTERED_VECTORS = _rng.integers(-1000, 1000, (20, 16))[
    np.arange(4000) % 20
] + _rng.integers(-20, 20, (4000, 16))
VECTORS = {
    "clusters": CLUSTERED_VECTORS[:600],
    "many ties": _rng.integers(-1, 2, (600, 3)),
    "lengths of all sizes": _rng.integers(-9, 10, (600, 8))
    * 10 ** _rng.integers(0, 8, (600, 1)),
}


def make_block(vectors):
    return VectorBlock(
        np.arange(len(vectors)), vectors, compute_pivot_distances(vectors, vectors[:20])
    )


@pytest.mark.parametrize("kind", VECTORS)
def test_tiled_search_returns_exact_top_k(spark, kind):
    rows = dict(enumerate(VECTORS[kind].tolist()))
    vectors = spark.createDataFrame(
        list(rows.items()), "vec_id long, vector array<long>"
    )
    index = PivotIndex.build(vectors, n_pivots=8, sample_rows=50, cell_rows=50)
    result_df = index.search(
        vectors.where("vec_id % 2 = 0"),
        k=5,
        block_bytes=20 * 8 * sum(index.pivots.shape),
    )
    assert_rows(
        result_df,
        top_k(
            {vec_id: vector for vec_id, vector in rows.items() if vec_id % 2 == 0},
            rows,
            5,
        ),
    )


@pytest.mark.parametrize("kind", VECTORS)
def test_scores_do_not_exceed_upper_bounds(kind):
    block = make_block(VECTORS[kind])
    assert (score_bounds(block, block) >= block.vectors @ block.vectors.T).all()


def test_prunes_most_candidates_on_clustered_data():
    unscored = np.iinfo(np.int64).min
    scores, _ = score_in_bound_order(
        make_block(CLUSTERED_VECTORS[:150]),
        make_block(CLUSTERED_VECTORS),
        10,
        np.full(150, unscored),
    )
    assert np.mean(scores[100:] != unscored) < 0.15


def test_prunes_most_cells_on_clustered_data(spark):
    rows = dict(enumerate(CLUSTERED_VECTORS.tolist()))
    vectors = spark.createDataFrame(
        list(rows.items()), "vec_id long, vector array<long>"
    )
    index = PivotIndex.build(vectors, cell_rows=40)
    with patch.object(
        PivotIndex, "_search_cells", autospec=True, side_effect=PivotIndex._search_cells
    ) as search_spy:
        assert_rows(
            index.search(vectors.where("vec_id < 40")),
            top_k({vec_id: rows[vec_id] for vec_id in range(40)}, rows, 10),
        )
    assert sum(
        call.args[1].count() for call in search_spy.call_args_list
    ) < 0.2 * 40 * len(index.cells.centres)


def test_skips_invalid_vectors_and_returns_all_rows_when_fewer_than_k(spark):
    valid_embeddings = {
        0: [1.0, -0.0001],
        1: [0.5, 0.25],
        2: [0.5],
        3: [],
        4: [0.5, 0.25, 9.0],
    }
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [1.0]),
    ]
    rows = [
        (*row, "extra", "extra")
        for row in (*valid_embeddings.items(), (1, valid_embeddings[1]), *invalid_rows)
    ]
    vectors = quantize(
        spark.createDataFrame(
            rows, "vec_id long, embedding array<float>, vector string, score string"
        )
    )
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_embeddings.items()
    }
    index = PivotIndex.build(vectors, cell_rows=2)
    assert_rows(index.search(vectors), top_k(quantized, quantized, 10))
    assert index.search(vectors.limit(0)).collect() == []
    assert PivotIndex.build(vectors.limit(0)).search(vectors).collect() == []


def test_large_norm_vectors_raise_only_when_a_returned_score_overflows(spark):
    embeddings = {
        0: [1.0, 0.0],
        1: [3e6, 0.0],
        2: [2.0, 2.0**126],
        3: [1.0, 1.0],
        4: [-(2.0**100), 0.0],
    }
    vectors = quantize(
        spark.createDataFrame(
            list(embeddings.items()), "vec_id long, embedding array<float>"
        )
    )
    index = PivotIndex.build(vectors)
    query = vectors.where("vec_id = 0")
    assert_rows(
        index.search(query, k=3),
        [(0, 1, 1, 3_000_000 * 2**20), (0, 2, 2, 2**21), (0, 3, 3, 2**20)],
    )
    with pytest.raises(
        SparkRuntimeException, match="the score of 4 for 0 needs over 64 bits"
    ):
        index.search(query, k=4).collect()
