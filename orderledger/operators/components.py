"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.operators.groups import join_lookup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given edges as two id columns, return each ``node`` with its ``component``: the smallest reachable id.

    The root node of a component has no row of its own. The edge count never increases, and the number of rounds
    grows only logarithmically with component size. Each node's neighbours are reduced to their minimum before any
    shuffle, so the edges of a high-degree node are never collected in one task.
    """
    oriented = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("parent"),
    )
    edges = scratch.materialize_coalesced(oriented.where("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = scratch.materialize_coalesced(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_lookup(edges, min_grandparents, ["parent"], "left").select(
        "node", F.least("parent", "lowest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_lookup(edges, _get_min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    nodes = endpoints.groupBy("id").agg(
        (F.bool_or("has_parent") & (F.count("*") > 1)).alias("is_inner")
    )
    return nodes.where("is_inner").count() == 0
