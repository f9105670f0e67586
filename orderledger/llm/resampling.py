"""Data selection for a target distribution, using importance resampling on hashed n-grams (Xie et al., 2023).

The corpus and the target are each summarized by their n-gram frequencies over a fixed number of hash buckets. A
bucket's *gain* is the log ratio of its target frequency to its corpus frequency, and a document's *weight* is the mean
gain of its n-grams. Adding Gumbel noise and taking the top k samples without replacement, in proportion to
``exp(weight)``. Gains, weights and noise are fixed-point integers in thousandths, so results do not depend on summation
order.

Tasks intern each batch's n-grams in a ``SpanHashTable``, so a bucket is computed only once per distinct n-gram.
Counting sums the per-slot counts, and weighting looks up each occurrence's gain by slot. Texts and n-grams are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.llm.arrays import RaggedArray, expand_counts, lengths_to_offsets
from orderledger.llm.batches import (
    map_batches,
    iter_text_slices,
    whole_text,
    with_text_columns,
)
from orderledger.llm.interning import ByteSpans, SpanHashTable
from orderledger.llm.terms import Terms
from orderledger.operators.groups import OrderedGroups

_FIXED_POINT_SCALE = 1000
_WORDS_PER_TABLE = 2**14


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``max_words`` terms, hashed to buckets by CRC-32 modulo ``n_buckets``."""

    max_words: int = 2
    n_buckets: int = 10_000


class InternedNgrams:
    """The interned n-grams of a batch of texts.

    ``occurrences`` holds their hash table slots, one row per text. ``counts`` and ``buckets`` are indexed by slot.
    """

    def __init__(self, spans: ByteSpans, text_offsets: np.ndarray, n_buckets: int):
        table = SpanHashTable(spans)
        self.occurrences = RaggedArray(table.slots, text_offsets)
        self.counts = table.counts
        self.buckets = np.zeros(len(table.counts), np.int32)
        used_slots = np.flatnonzero(table.counts)
        self.buckets[used_slots] = (
            np.fromiter(map(crc32, spans.take(table.examples[used_slots])), np.uint32)
            % n_buckets
        )


def intern_ngrams(
    terms: Terms, features: HashedNgrams, words_per_table: int = _WORDS_PER_TABLE
) -> Iterator[InternedNgrams]:
    """Intern the n-grams in chunks, with each occurrence assigned to the chunk that contains its first word.

    Each chunk of ``words_per_table`` words gets its own hash table, so table size does not grow with text length.
    """
    spaced = terms.spaced()
    for chunk_start in range(0, len(spaced), words_per_table):
        chunk_offsets = np.clip(terms.offsets - chunk_start, 0, words_per_table)
        words_remaining = np.repeat(
            terms.offsets[1:] - chunk_start, np.diff(chunk_offsets)
        ) - np.arange(chunk_offsets[-1])
        n_ngrams = np.minimum(words_remaining, features.max_words)
        first_word, n_extra_words = expand_counts(n_ngrams)
        byte_offsets = spaced.offsets[
            chunk_start : chunk_start + words_per_table + features.max_words
        ]
        starts = byte_offsets[first_word]
        stops = byte_offsets[first_word + n_extra_words + 1] - 1
        spans = ByteSpans(
            spaced.values[byte_offsets[0] : byte_offsets[-1]],
            starts - byte_offsets[0],
            stops - starts,
        )
        yield InternedNgrams(
            spans, lengths_to_offsets(n_ngrams)[chunk_offsets], features.n_buckets
        )


@dataclass(frozen=True)
class ImportanceModel:
    """The log importance ratio (gain) of each bucket of ``features``, in thousandths."""

    features: HashedNgrams
    gains: np.ndarray


def bucket_counts(
    docs: DataFrame, features: HashedNgrams = HashedNgrams()
) -> np.ndarray:
    """Count the n-grams per bucket over all texts, without truncation. Each task emits one partial count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        totals = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch.column(0)):
                for ngrams in intern_ngrams(Terms.of(texts), features):
                    np.add.at(totals, ngrams.buckets, ngrams.counts)
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = map_batches(
        docs.select(whole_text()), count_partition, "bucket int, n long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(features.n_buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit the bucket gains from the ``text`` of all rows of ``target`` and ``docs``, with add-one smoothing on both.

    Duplicate rows are counted each time, and null texts have no n-grams. An empty input gives a uniform distribution.
    """
    count_jobs = (partial(bucket_counts, df, features) for df in (docs, target))
    corpus_counts, target_counts = (
        counts + 1
        for counts in scratch.run_concurrently(docs.sparkSession, *count_jobs)
    )
    ratios = (target_counts * float(corpus_counts.sum())) / (
        corpus_counts * float(target_counts.sum())
    )
    return ImportanceModel(
        features, np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)
    )


def with_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean gain, rounded down) without a shuffle.

    Texts are never truncated. Null texts and texts without terms get a weight of 0. Existing columns with these names
    are replaced, and all other columns pass through.
    """

    def compute_weights(texts: pa.Array) -> Sequence:
        terms, (n_features, gains) = Terms.of(texts), np.zeros(
            (2, len(texts)), np.int64
        )
        for ngrams in intern_ngrams(terms, model.features):
            slots = ngrams.occurrences
            n_features += slots.lengths
            gains += slots.sums(model.gains[ngrams.buckets[slots.values]])
        return terms.counts, n_features, gains // np.maximum(n_features, 1)

    return with_text_columns(
        docs, compute_weights, "n_words long, n_features long, weight long"
    )


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Sample ``percent`` percent (rounded down) of the documents that have at least ``min_words`` terms.

    Returns one row per input row with ``doc_id``, the columns added by ``with_weights``, the noisy ``score``, and the
    1-based ``rank``, which is null for rows that were not sampled. Ties are broken by the smaller id. The noise depends
    only on the seed and id, so the sample is reproducible.

    Duplicate rows are treated as separate documents and get consecutive ranks. Rows with a null id have a null score
    and are excluded from sampling. Other columns are ignored, and empty input produces empty output.
    """
    weighted = with_weights(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model
    ).drop("text")
    scored = scratch.materialize(
        weighted.withColumn("score", F.col("weight") + gumbel_noise(seed))
    )
    is_eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    candidates = scored.where(is_eligible).withColumn("urn", F.lit(0))
    sample_size = percent * candidates.count() // 100

    sort_order = [F.desc("score"), "doc_id", "n_features"]
    ranked = (
        OrderedGroups.sized_for(candidates, ["urn"], sort_order)
        .number(candidates, "rank", start=1)
        .drop("urn")
    )
    sampled = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return sampled.unionByName(scored.where(~is_eligible), allowMissingColumns=True)
