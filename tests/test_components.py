"""Tests for connected components."""

import random
from itertools import pairwise

from orderledger.operators.components import connected_components
from tests.compare import assert_rows


def test_labels_chain_and_star_components_with_min_node(spark):
    chain = random.Random(1).sample(range(40), 40)
    leaves = range(100, 130)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in leaves),
        (999, 100),
        (500, 500),
        (501, None),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in (*leaves[1:], 999)),
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "one long, other long")),
        expected,
    )


def test_empty_edges_return_no_rows(spark):
    assert connected_components(
        spark.createDataFrame([], "one string, other string")
    ).isEmpty()
