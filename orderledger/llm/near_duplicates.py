"""Near-duplicate detection: generate candidates with an LSH forest and verify them on full shingle sets.

Documents with identical shingle sets are deduplicated first. Links are then verified in three passes. Each pass only
compares documents that are still in different groups, so a group of ``n`` copies costs about ``2 n`` comparisons
instead of ``n ** 2``:

1. Compare each document with its best neighbour and, in a crowded region, also with the region's hub.
2. Verify the remaining LSH pairs, plus one likely candidate for documents still unmatched in a crowded region.
3. Run an exact prefix filter to find any missing links in crowded regions, where the forest doesn't emit all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderledger.llm.arrays import RaggedArray, from_matrix
from orderledger.llm.batches import select_id_and_text, whole_text, with_text_columns
from orderledger.llm.lsh_forest import (
    LshForest,
    find_candidate_pairs,
    compute_shingle_sets,
)
from orderledger.llm.prefix_filter import (
    find_best_candidates,
    build_prefix_index,
    find_remaining_links,
)
from orderledger.operators.components import connected_components
from orderledger.operators.groups import broadcast_if_small, join_lookup
from orderledger.scratch import checkpoint, materialize_coalesced, short_lived


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent`` (inclusive).
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true only for that document.
    There are no false positives, and a link is missed only if the documents share no region (see ``LshForest``).

    Texts are compared in full, without truncation. Rows with no words (including null text) or a null id are never
    linked and are always kept. Duplicate rows get the same result, and different texts with the same id share their
    links. Other columns are ignored. Empty input returns an empty result.
    """
    texts = select_id_and_text(docs)
    with short_lived(docs.sparkSession):
        sketches = materialize_coalesced(
            _compute_sketches(texts, shingle_words, forest)
        )
        distinct_sets = (
            sketches.where("set_key IS NOT NULL")
            .groupBy("set_key")
            .agg(
                F.min("doc_id").alias("doc_id"),
                *(F.first(name).alias(name) for name in ("regions", "paths")),
            )
        )
        candidates = materialize_coalesced(find_candidate_pairs(distinct_sets, forest))
        pairs = candidates.where("other_id < doc_id")
        crowded_members = candidates.where("other_id IS NULL")
        shingle_sets = _materialize_shingle_sets(
            texts,
            candidates.select(F.explode(F.array("doc_id", "other_id")).alias("doc_id")),
            shingle_words,
        )

        best_pairs = _select_best_neighbours(pairs).unionByName(
            _find_hubs(crowded_members)
        )
        groups = connected_components(
            _verify_pairs(best_pairs, shingle_sets, min_percent)
        )

        unresolved = broadcast_if_small(
            materialize_coalesced(_find_unresolved_members(crowded_members, groups))
        )
        unresolved_sets = materialize_coalesced(shingle_sets.join(unresolved, "doc_id"))
        prefix_index = build_prefix_index(unresolved_sets, min_percent)
        remaining_pairs = (
            pairs.where("crowded_region IS NULL")
            .select("doc_id", "other_id")
            .union(find_best_candidates(prefix_index))
        )
        groups = _merge_groups(
            groups,
            _verify_pairs(
                _filter_cross_group_pairs(remaining_pairs, groups),
                shingle_sets,
                min_percent,
            ),
        )

        updated_index = _with_group(prefix_index.drop("group"), groups)
        groups = _merge_groups(
            groups,
            find_remaining_links(
                updated_index, unresolved_sets.drop("group"), min_percent
            ),
        )

        group_lookup = _with_group(
            distinct_sets.select("set_key", "doc_id"), groups
        ).drop("doc_id")
        result = join_lookup(sketches, group_lookup, ["set_key"], "left")
        result = result.select(
            "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id")
        )
        return checkpoint(result.withColumn("kept", F.expr("doc_id <=> component_id")))


def drop_near_duplicates(
    docs: DataFrame, *, originals: DataFrame | None = None, **options
) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id in each ``find_near_duplicate_groups`` group, with all columns.

    Removing lines or passages from a duplicate can hide the match. Pass ``originals``, the unmodified texts with the
    same ids, to compute the groups on those instead, including transitive links through documents dropped since.

    If several rows share a kept id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(
        docs if originals is None else originals, **options
    )
    duplicates = (
        groups.where("NOT kept")
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("component_id"))
    )
    id_counts = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.count("*").alias("copies"))
    )
    members = materialize_coalesced(
        id_counts.join(duplicates, "doc_id", "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
    )
    min_ids = members.groupBy("component_id").agg(F.min("doc_id").alias("smallest"))
    flagged_ids = join_lookup(members, min_ids, ["component_id"]).withColumn(
        "kept", F.expr("doc_id = smallest")
    )
    affected_ids = materialize_coalesced(
        flagged_ids.where("NOT kept OR copies > 1").select("doc_id", "kept")
    )

    def join_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    unaffected_docs = join_docs_by_id(affected_ids, "left_anti")
    repeated_ids = affected_ids.where("kept")
    if repeated_ids.isEmpty():
        return unaffected_docs
    deduplicated = (
        join_docs_by_id(repeated_ids, "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), whole_text()).alias("row"))
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    """Compute each row's LSH forest positions and 128-bit ``set_key``, which is null if the row can't be linked."""

    def sketch_batch(batch: pa.Array) -> Sequence:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        set_keys = [
            blake2b(shingles, digest_size=16).digest() if len(shingles) else None
            for shingles in shingle_sets
        ]
        return (
            shingle_sets.lengths,
            set_keys,
            *map(from_matrix, forest.positions(shingle_sets)),
        )

    schema = "n_shingles long, set_key binary, regions array<long>, paths array<long>"
    sketches = with_text_columns(texts, sketch_batch, schema).drop("text")
    return sketches.withColumn(
        "set_key", F.when(F.col("doc_id").isNotNull(), F.col("set_key"))
    )


def _materialize_shingle_sets(
    texts: DataFrame, ids: DataFrame, shingle_words: int
) -> DataFrame:
    """Materialize the full ``shingles`` for only the small subset of documents that have candidates."""

    def shingle_batch(batch: pa.Array) -> Sequence:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        return (
            RaggedArray(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            ).to_lists(),
        )

    candidate_texts = texts.join(
        broadcast_if_small(materialize_coalesced(ids.distinct())), "doc_id", "left_semi"
    ).distinct()
    return materialize_coalesced(
        with_text_columns(candidate_texts, shingle_batch, "shingles array<long>").drop(
            "text"
        )
    )


def _select_best_neighbours(pairs: DataFrame) -> DataFrame:
    """Pair each document with the lower-id candidate that shares its longest prefix in any tree."""
    return pairs.groupBy("doc_id").agg(
        F.min_by("other_id", F.struct(-F.col("depth"), "other_id")).alias("other_id")
    )


def _find_hubs(crowded_members: DataFrame) -> DataFrame:
    """Pair each document in a crowded region with its hub, the most central member of its regions.

    Centrality is total leaf depth: the original of many edited copies falls in the densest part of every tree.
    """
    centrality = F.sum("depth").over(Window.partitionBy("doc_id"))
    ranked = crowded_members.select(
        "crowded_region", F.struct((-centrality).alias("rank"), "doc_id").alias("hub")
    )
    region_hubs = ranked.groupBy("crowded_region").agg(F.min("hub").alias("hub"))
    doc_hubs = (
        join_lookup(crowded_members, region_hubs, ["crowded_region"])
        .groupBy("doc_id")
        .agg(F.min("hub").alias("hub"))
    )
    return doc_hubs.select("doc_id", F.col("hub.doc_id").alias("other_id")).where(
        "doc_id != other_id"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the distinct ``pairs`` whose full shingle sets meet the Jaccard similarity threshold.

    The hub side is joined last, when rows are large enough for adaptive query execution to detect and split the skew.
    """
    other_sets = shingle_sets.select(
        F.col("doc_id").alias("other_id"), F.col("shingles").alias("other_shingles")
    )
    joined = pairs.distinct().join(shingle_sets, "doc_id").join(other_sets, "other_id")
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles")).cast(
        "long"
    )
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return joined.where(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    ).select(*pairs.columns)


def _with_group(
    df: DataFrame, groups: DataFrame, id_col: str = "doc_id", group_col: str = "group"
) -> DataFrame:
    group_lookup = groups.select(
        F.col("node").alias(id_col), F.col("component").alias(group_col)
    )
    return df.join(group_lookup, id_col, "left").withColumn(
        group_col, F.coalesce(group_col, id_col)
    )


def _filter_cross_group_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    labelled_pairs = _with_group(
        _with_group(pairs.distinct(), groups), groups, "other_id", "other_group"
    )
    return labelled_pairs.where("group != other_group")


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups connected by ``links``."""
    group_mapping = connected_components(links.select("group", "other_group"))
    if group_mapping.isEmpty():
        return groups
    remapped = _with_group(groups, group_mapping, "component").select(
        "node", F.col("group").alias("component")
    )
    return materialize_coalesced(remapped.unionByName(group_mapping))


def _find_unresolved_members(
    crowded_members: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for all members of crowded regions that contain more than one group."""
    members = _with_group(crowded_members, groups)
    mixed_regions = (
        members.groupBy("crowded_region")
        .agg(F.expr("min(group) < max(group) AS mixed"))
        .where("mixed")
    )
    return (
        join_lookup(members, mixed_regions, ["crowded_region"])
        .select("doc_id", "group")
        .distinct()
    )
