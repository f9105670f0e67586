"""Exact prefix-filter similarity join for groups that share a dense region of the forest (Xiao et al., 2008).

Shingles unique to one group cannot link two groups, and the rest are ordered rarest first. From a matching pair's
first common shingle onward, both documents must have enough shingles left to meet the similarity threshold. This
gives a maximum candidate size at each shingle (``reach``) and prunes documents that only share boilerplate.

For each shingle, members of its largest group are compared only with documents outside that group (*outsiders*),
not with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderledger.llm.arrays import RaggedArray
from orderledger.operators.groups import join_lookup
from orderledger.scratch import materialize_coalesced

_SHINGLES_PER_BLOCK = 2**20


def build_prefix_index(members: DataFrame, min_percent: int) -> DataFrame:
    """Index every shingle that could be the first common shingle of a matching pair.

    ``members`` holds materialized rows of ``doc_id``, ``group`` and ``shingles``. Each output row has the document's
    ``size``, its number of shingles unique to its group (``private``), and the maximum candidate size (``reach``).
    """
    shingles = members.selectExpr(
        "doc_id",
        "group",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    stats = shingles.groupBy("shingle").agg(
        F.expr("count(*) AS holders"), F.expr("min(group) < max(group) AS mixed")
    )
    doc_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    n_shared = F.count("*").over(
        doc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = join_lookup(shingles, stats.where("mixed"), ["shingle"]).withColumns(
        {"left": F.row_number().over(doc_window), "private": F.col("size") - n_shared}
    )
    max_size_expr = f"{100 + min_percent}L * left DIV {min_percent} - size AS reach"
    prefixes = ranked.where(f"100L * left >= {min_percent} * size")
    return materialize_coalesced(
        prefixes.selectExpr(
            "shingle", "doc_id", "group", "size", "private", max_size_expr
        )
    )


def find_best_candidates(prefixes: DataFrame) -> DataFrame:
    """Pair each outsider with the largest-group member with the fewest private shingles (the original, if present)."""
    best = (
        _filter_outside_largest_group(prefixes)
        .groupBy("doc_id")
        .agg(F.min("plainest").alias("plainest"))
    )
    return best.select("doc_id", F.col("plainest.doc_id").alias("other_id"))


def find_remaining_links(
    prefixes: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return enough (``group``, ``other_group``) edges to connect all groups linked by a matching document pair.

    Candidate pairs are never materialized. Each largest group's outsiders and their candidates are hash-partitioned
    into blocks of bounded size, and a task compares one block from each side using the full ``shingle_sets``.
    """
    outsiders = materialize_coalesced(_filter_outside_largest_group(prefixes))
    if outsiders.isEmpty():
        return outsiders.selectExpr("group", "largest AS other_group").limit(0)
    bounds = outsiders.groupBy("shingle", "largest").agg(
        F.expr("min(size) AS least"), F.expr("max(reach) AS most")
    )
    candidates = join_lookup(prefixes, bounds, ["shingle"]).where(
        "reach >= least AND size <= most"
    )
    columns = "largest", "doc_id", "group", "size"
    sides = outsiders.selectExpr(*columns, "true AS is_outsider").union(
        candidates.selectExpr(*columns, "false")
    )
    sides = materialize_coalesced(sides.distinct())

    grid_sizes = sides.groupBy("largest").agg(
        F.expr(
            f"sum(if(is_outsider, size, 0)) DIV {_SHINGLES_PER_BLOCK} + 1 AS n_rows"
        ),
        F.expr(
            f"sum(if(is_outsider, 0, size)) DIV {_SHINGLES_PER_BLOCK} + 1 AS n_columns"
        ),
    )
    replicated = join_lookup(
        sides.join(shingle_sets, "doc_id"), grid_sizes, ["largest"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(doc_id), if(is_outsider, n_rows, n_columns)) AS own",
        "explode(sequence(0, if(is_outsider, n_columns, n_rows) - 1)) AS other",
    )
    tile_expr = (
        "if(is_outsider, own * n_columns + other, other * n_columns + own) AS tile"
    )

    def find_tile_links(table: pa.Table) -> pa.Table:
        links = np.array(
            list(_find_spanning_links(table, min_percent)), np.int64
        ).reshape(-1, 2)
        return pa.table({"group": links[:, 0], "other_group": links[:, 1]})

    tiles = replicated.selectExpr(
        "largest", tile_expr, "is_outsider", "group", "shingles"
    ).groupBy("largest", "tile")
    return tiles.applyInArrow(find_tile_links, "group long, other_group long")


def _filter_outside_largest_group(prefixes: DataFrame) -> DataFrame:
    """Return the rows outside their shingle's ``largest`` group that pass the size filter for that shingle.

    Adds ``plainest``, the member of that group with the fewest private shingles.
    """
    per_group = prefixes.groupBy("shingle", "group").agg(
        F.expr("count(*) AS members"),
        F.expr("min(size) AS size"),
        F.expr("min(struct(private, doc_id)) AS plainest"),
    )
    per_shingle = per_group.groupBy("shingle").agg(
        F.expr("max(struct(members, group AS largest, plainest)) AS top"),
        F.expr("min(size) AS least"),
    )
    joined = join_lookup(
        prefixes,
        per_shingle.select("shingle", "top.largest", "top.plainest", "least"),
        ["shingle"],
    )
    return joined.where("group != largest AND reach >= least").drop("least")


def _find_spanning_links(tile: pa.Table, min_percent: int) -> Iterator[tuple[int, int]]:
    """Compare each outsider with all candidates. Groups are merged incrementally, so links never outnumber rows."""
    shingle_lists = tile["shingles"].combine_chunks()
    encoded = shingle_lists.flatten().dictionary_encode()
    sets = RaggedArray.from_lengths(
        encoded.indices.to_numpy(), shingle_lists.value_lengths().to_numpy()
    )
    is_outsider = tile["is_outsider"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    candidates = sets.where(np.repeat(~is_outsider, sets.lengths))
    in_doc = np.zeros(len(encoded.dictionary), bool)
    for row, shingles in enumerate(sets):
        if not is_outsider[row]:
            continue
        in_doc[shingles] = True
        overlap = candidates.sums(in_doc.take(candidates.values))
        in_doc[shingles] = False
        linked = np.unique(
            groups[
                (100 + min_percent) * overlap
                >= min_percent * (len(shingles) + sets.lengths)
            ]
        )
        yield from ((groups[row], other) for other in linked if other != groups[row])
        groups[np.isin(groups, linked)] = groups[row]
