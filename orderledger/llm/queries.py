"""Queries that apply each operator to a full table in a data directory, using production settings.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet. Where an operator's output is large,
the query returns digests instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.llm.bpe import encode_texts
from orderledger.llm.kernel_quality import fit_kernel_quality, score_kernel_quality
from orderledger.llm.lexical_search import LexicalIndex
from orderledger.llm.line_templates import drop_template_lines
from orderledger.llm.near_duplicates import find_near_duplicate_groups
from orderledger.llm.packing import pack_documents
from orderledger.llm.pivot_search import PivotIndex, quantize
from orderledger.llm.quality_rules import apply_quality_rules, fit_quality_model
from orderledger.llm.records import read_records, write_records
from orderledger.llm.repeats import drop_repeats
from orderledger.llm.resampling import fit_importance, resample
from orderledger.llm.toxicity import fit_toxicity_model, score_toxicity

# Default Parquet row group size. A row group is the smallest unit of a file that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table with few files so that the work is spread over all cores."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(docs.inputFiles()) < cores / 2
        and scratch.size_in_bytes(docs) < _ROW_GROUP_BYTES
    )
    return docs.repartition(cores, "doc_id") if needs_repartition else docs


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out from training for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read all documents and the labels that are not held out."""
    return read_documents(spark, data_dir), read_table(spark, data_dir, "labels").where(
        ~is_held_out()
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, and read back each record's token offset, length and checksum."""
    output_dir = f"{scratch.get_scratch_folder(spark)}/records-{uuid.uuid4().hex}"
    write_records(read_documents(spark, data_dir), output_dir)
    return read_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, and return digests of each document's token ids and decoded bytes."""
    return encode_texts(read_documents(spark, data_dir), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop template lines from all but the first document containing them, and return the text and line counts."""
    cleaned = drop_template_lines(read_documents(spark, data_dir), keep_first=True)
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and the results of the rules and the n-gram model."""
    docs, labels = read_training_tables(spark, data_dir)
    scored = apply_quality_rules(docs, fit_quality_model(docs, labels))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "probability")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality from its text statistics."""
    docs, labels = read_training_tables(spark, data_dir)
    return _select_predictions(
        score_kernel_quality(docs, fit_kernel_quality(docs, labels))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs, labels = read_training_tables(spark, data_dir)
    return _select_predictions(score_toxicity(docs, fit_toxicity_model(docs, labels)))


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences that each match the corpus's source mixture, and return each chunk's position."""
    return with_checksums(pack_documents(read_documents(spark, data_dir))).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by integer inner product, excluding self-matches."""
    index = PivotIndex.build(quantize(read_table(spark, data_dir, "embeddings")))
    return index.search(index.table.where(F.col("vec_id") % 100 == 0), k=10)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and return a digest of the remaining words."""
    remaining_text = F.array_join(F.array_remove(F.split("text", r"\s"), ""), " ")
    cleaned = drop_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark texts, and its rank if in the 25% sample."""
    docs = read_documents(spark, data_dir)
    model = fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    return resample(docs, model).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    queries = read_table(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), "text"
    )
    hits = LexicalIndex.build(read_documents(spark, data_dir)).search(queries, k=20)
    return hits.withColumnRenamed("query_id", "item_id")


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
