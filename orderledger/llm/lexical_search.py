"""BM25 ranked search with integer scores over a sharded inverted index.

Each task indexes its input documents into size-bounded shards, so no text is shuffled and even a term that occurs in
every document is distributed across all shards. A search shuffles only the compressed posting lists of the query terms.
Each shard computes a local top ``k`` with Block-Max MaxScore and corpus-wide term weights, and the results are merged.

Shards store no cross-shard state. The corpus is therefore read only once, and an index can be extended with *segments*
that are written independently and searched together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.llm.arrays import RaggedArray, factorize, slices_by_size
from orderledger.llm.batches import (
    ddl_to_arrow_schema,
    select_id_and_text,
    map_batches,
    iter_text_slices,
    to_record_batch,
    whole_text,
    with_text_columns,
)
from orderledger.llm.max_score import ShardSearcher
from orderledger.llm.postings import POSTING_COLUMNS_DDL, PostingLists, compress
from orderledger.llm.terms import Terms
from orderledger.operators.chunks import spread
from orderledger.operators.groups import broadcast_if_small

# Sentinel term for the row that stores a shard's document ids and lengths. The empty term never occurs in a text.
_DOCUMENTS_ROW_TERM = ""
_INDEX_SCHEMA = f"shard long, term string, n_docs long, {POSTING_COLUMNS_DDL}, doc_ids array<long>, lengths array<long>"
_HIT_SCHEMA = "query_id long, doc_id long, score long"
_SHARD_BYTES, _BLOCK_SIZE = 32 * 2**20, 64
_POSTINGS_PER_BATCH = 2**17
# Per-document overhead counted towards the shard size, in addition to the text.
_BYTES_PER_DOCUMENT = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters ``k1`` and ``b`` for a corpus of ``n_docs`` non-empty documents with ``n_terms`` total terms."""

    n_docs: int
    n_terms: int
    k1_tenths: int = 12
    b_percent: int = 25

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return ``1 - b + b * length / mean length`` in percent. Uses Python integers to avoid overflow."""
        scaled = lengths.astype(object) * (self.b_percent * self.n_docs) // self.n_terms
        return 100 - self.b_percent + scaled.astype(np.int64)

    def impacts(self, frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return ``tf / (tf + k1 * norm)`` in millionths."""
        return 10**9 * frequencies // (1000 * frequencies + self.k1_tenths * norms)

    def ceilings(self, max_tf: np.ndarray, min_spacing: np.ndarray) -> np.ndarray:
        """Return an upper bound on impact, given the maximum term frequency and minimum spacing (``length / tf``).

        Impact decreases as ``norm / tf`` increases. The fixed part of that ratio is smallest at the highest frequency,
        and the rest is proportional to the spacing. Rounding lowers a norm by less than one percentage point.
        """
        fixed = 99 - self.b_percent
        per_term = self.b_percent * self.n_docs / self.n_terms
        min_ratio = np.maximum(
            np.minimum(fixed / max_tf, fixed) + per_term * min_spacing, 0
        )
        return np.ceil(10**9 / (1000 + self.k1_tenths * min_ratio)).astype(np.int64)

    def with_weight(self, terms: DataFrame) -> DataFrame:
        """Replace each term's ``n_docs`` with its ``weight``, the inverse document frequency in thousandths."""
        weight = F.floor(
            1000 * F.ln(F.lit(2.0 * self.n_docs + 2) / (2 * F.col("n_docs") + 1))
        )
        return terms.withColumn("weight", weight).drop("n_docs")


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized posting lists, with one row per segment, shard and term."""

    table: DataFrame
    scoring: Bm25

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        *,
        k1_tenths: int = 12,
        b_percent: int = 25,
        shard_bytes: int = _SHARD_BYTES,
        block_size: int = _BLOCK_SIZE,
    ) -> LexicalIndex:
        """Index each untruncated ``text`` by ``doc_id``, in blocks of ``block_size`` postings.

        Null texts and texts without terms are excluded from corpus statistics and never match. Duplicate rows are
        indexed as separate documents. Other columns are ignored, and empty input produces an empty index.
        """
        return cls._of(
            [scratch.materialize(_build_segment(docs, shard_bytes, block_size))],
            k1_tenths,
            b_percent,
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        *folders: str,
        k1_tenths: int = 12,
        b_percent: int = 25,
    ) -> LexicalIndex:
        """Load the segments written to ``folders`` by ``write_segment`` and rank them as a single index."""
        reader = spark.read.schema(_INDEX_SCHEMA)
        return cls._of(
            [reader.parquet(str(folder)) for folder in folders] or [reader.parquet()],
            k1_tenths,
            b_percent,
        )

    @classmethod
    def _of(
        cls, segments: Sequence[DataFrame], k1_tenths: int, b_percent: int
    ) -> LexicalIndex:
        table = reduce(
            DataFrame.union,
            (df.withColumn("segment", F.lit(i)) for i, df in enumerate(segments)),
        )
        shards = table.where(F.col("term") == _DOCUMENTS_ROW_TERM)
        n_docs, n_terms = shards.selectExpr(
            "sum(n_docs)", "sum(aggregate(lengths, 0L, (sum, n) -> sum + n))"
        ).first()
        return cls(table, Bm25(n_docs or 0, n_terms or 0, k1_tenths, b_percent))

    def search(
        self, queries: DataFrame, k: int = 20, *, block_terms: int = 50_000
    ) -> DataFrame:
        """Return each query's top ``k`` positive-scoring documents as ``query_id``, ``rank``, ``doc_id``, ``score``.

        ``queries`` has an integer ``query_id`` and a ``text``, whose terms are weighted by their frequency. Ties are
        broken by ascending ``doc_id``, nulls last. A query with no indexed terms returns no rows. Input rows are
        deduplicated, and different texts with the same id (including null) form one query. Other columns are ignored.

        Queries are hash-partitioned into blocks of about ``block_terms`` terms. Each (shard, query block) tile is
        searched separately, so neither the full index nor the full query set has to fit in memory.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_terms = scratch.materialize(self._asked_terms(queries, block_terms))
        scoring = self.scoring
        hit_schema = ddl_to_arrow_schema(_HIT_SCHEMA)

        def search_tile(tile: pa.Table) -> pa.Table:
            hits = [
                to_record_batch(columns, hit_schema)
                for columns in _search_tile(tile, scoring, k)
            ]
            return pa.Table.from_batches(hits, hit_schema).combine_chunks()

        tile_keys = "segment", "shard", "query_block"
        tiles = spread(
            self.table.drop("n_docs").join(broadcast_if_small(query_terms), "term"),
            *tile_keys,
        ).groupBy(*tile_keys)
        rank_window = Window.partitionBy("query_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        ranked = tiles.applyInArrow(search_tile, _HIT_SCHEMA).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        return ranked.where(F.col("rank") <= k).select(
            "query_id", "rank", "doc_id", "score"
        )

    def _asked_terms(self, queries: DataFrame, block_terms: int) -> DataFrame:
        """Return the ``weight`` and ``askers`` (query ids and term counts) per ``query_block`` and indexed ``term``."""
        term_counts = scratch.materialize(
            _extract_query_terms(queries)
            .groupBy("query_id", "term")
            .agg(F.count("*").alias("times"))
        )
        n_blocks = term_counts.count() // block_terms + 1
        bucketed = term_counts.withColumn(
            "query_block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
        )
        postings = self.table.join(
            broadcast_if_small(term_counts.select("term")), "term", "left_semi"
        )
        weights = self.scoring.with_weight(
            postings.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))
        )
        term_queries = F.collect_list(F.struct("query_id", "times")).alias("askers")
        terms = (
            bucketed.groupBy("query_block", "term")
            .agg(term_queries)
            .join(weights, "term")
        )
        sentinel_rows = bucketed.select(
            "query_block", F.lit(_DOCUMENTS_ROW_TERM).alias("term")
        ).distinct()
        return terms.unionByName(sentinel_rows, allowMissingColumns=True)


def write_segment(
    docs: DataFrame,
    folder: str,
    *,
    shard_bytes: int = _SHARD_BYTES,
    block_size: int = _BLOCK_SIZE,
) -> None:
    """Index ``docs`` like ``LexicalIndex.build`` and write the segment to a new ``folder`` for ``LexicalIndex.open``."""
    _build_segment(docs, shard_bytes, block_size).write.parquet(str(folder))


def _build_segment(docs: DataFrame, shard_bytes: int, block_size: int) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for shard_id, shard in enumerate(
            _iter_shards(batches, shard_bytes), TaskContext.get().partitionId() << 32
        ):
            yield from _index_shard(shard_id, shard, block_size)

    return map_batches(select_id_and_text(docs), index_partition, _INDEX_SCHEMA)


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize(texts: pa.Array) -> Sequence:
        terms = Terms.of(texts)
        return (
            pa.ListArray.from_arrays(
                pa.array(terms.offsets, pa.int32()), terms.spellings.to_binary()
            ),
        )

    texts = queries.select(
        F.col("query_id").cast("long").alias("query_id"), whole_text().alias("text")
    ).distinct()
    return with_text_columns(texts, tokenize, "terms array<string>").select(
        "query_id", F.explode("terms").alias("term")
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield shards of consecutive rows up to ``shard_bytes`` (or one oversized row), sorted by id to break ties."""
    buffered, n_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _BYTES_PER_DOCUMENT
        )
        for row_slice in slices_by_size(sizes, shard_bytes):
            if buffered and n_bytes + sizes[row_slice].sum() > shard_bytes:
                yield pa.Table.from_batches(buffered).sort_by("doc_id")
                buffered, n_bytes = [], 0
            buffered.append(batch[row_slice])
            n_bytes += sizes[row_slice].sum()
    if buffered:
        yield pa.Table.from_batches(buffered).sort_by("doc_id")


def _build_inverted_index(texts: pa.Array) -> tuple[pa.Array, RaggedArray, np.ndarray]:
    """Return the vocabulary, each term's posting list of text indices, and the term frequency of each posting."""
    tables, n_texts = [], 0
    for chunk in iter_text_slices(texts, 2**20):
        terms = Terms.of(chunk)
        encoded = terms.spellings.to_binary().dictionary_encode()
        docs = np.repeat(np.arange(n_texts, n_texts + len(chunk)), terms.counts)
        pairs, frequencies = np.unique(
            encoded.indices.to_numpy().astype(np.int64) << 32 | docs, return_counts=True
        )
        posting_terms = pa.DictionaryArray.from_arrays(
            (pairs >> 32).astype(np.int32), encoded.dictionary
        )
        tables.append(
            pa.table(
                {
                    "term": posting_terms,
                    "doc": pairs.astype(np.int32),
                    "times": frequencies.astype(np.int32),
                }
            )
        )
        n_texts += len(chunk)
    posting_terms, docs, frequencies = (
        column.combine_chunks()
        for column in pa.concat_tables(tables).unify_dictionaries()
    )
    term_ids = posting_terms.indices.to_numpy()
    order = np.argsort(term_ids, kind="stable")
    postings = RaggedArray.from_lengths(docs.to_numpy()[order], np.bincount(term_ids))
    return posting_terms.dictionary, postings, frequencies.to_numpy()[order]


def _index_shard(shard_id: int, rows: pa.Table, block_size: int) -> Iterator[Sequence]:
    vocabulary, postings, frequencies = _build_inverted_index(
        rows["text"].combine_chunks()
    )
    if not len(vocabulary):
        return
    lengths = np.bincount(postings.values, frequencies, len(rows)).astype(np.int64)
    null_postings = [[None]] * 5
    yield [shard_id], [_DOCUMENTS_ROW_TERM], [
        np.count_nonzero(lengths)
    ], *null_postings, [rows["doc_id"].to_pylist()], [lengths]
    for term_slice in slices_by_size(postings.lengths, _POSTINGS_PER_BATCH):
        offsets = postings.offsets[term_slice.start : term_slice.stop + 1]
        docs, tf = (
            values[offsets[0] : offsets[-1]].astype(np.int64)
            for values in (postings.values, frequencies)
        )
        chunk = RaggedArray(docs, offsets - offsets[0])
        nulls = pa.nulls(len(offsets) - 1)
        compressed = compress(chunk, tf, lengths[docs] // tf, block_size)
        yield np.full(len(chunk), shard_id), vocabulary[
            term_slice
        ], chunk.lengths, *compressed, nulls, nulls


def _search_tile(tile: pa.Table, scoring: Bm25, k: int) -> Iterator[Sequence]:
    """Yield each query's top ``k`` hits, given a shard's documents row and its posting lists for one query block."""
    documents, term_rows = (
        tile.filter(compare(tile["term"], _DOCUMENTS_ROW_TERM))
        for compare in (pc.equal, pc.not_equal)
    )
    if not term_rows.num_rows:
        return
    doc_ids = documents["doc_ids"][0].values
    norms = scoring.norms(documents["lengths"][0].values.to_numpy())
    postings = PostingLists.from_table(term_rows, scoring.ceilings)
    searcher = ShardSearcher(
        postings,
        len(norms),
        lambda tf, doc_indices: scoring.impacts(tf, norms[doc_indices]),
    )

    term_queries = term_rows["askers"].combine_chunks()
    terms, (query_ids, query_tf) = (
        term_queries.value_parent_indices().to_numpy(),
        term_queries.flatten().flatten(),
    )
    weights = term_rows["weight"].to_numpy()[terms] * query_tf.to_numpy()
    query_codes = factorize(query_ids)
    for indices in RaggedArray.from_lengths(
        np.argsort(query_codes), np.bincount(query_codes)
    ):
        docs, scores = searcher.top(terms[indices], weights[indices], k)
        yield pa.repeat(query_ids[indices[0]], len(docs)), doc_ids.take(docs), scores
