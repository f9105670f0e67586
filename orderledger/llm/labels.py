"""Build training data by joining document texts to their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.llm.batches import select_id_and_text


def hash_split(n_buckets: int, salt: str) -> Column:
    """Assign each row to one of ``n_buckets`` by hashing ``doc_id``. Different salts give independent splits."""
    return F.pmod(F.xxhash64(F.lit(salt), "doc_id"), F.lit(n_buckets)).cast("int")


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values, null ids and ids with conflicting labels."""
    typed_df = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(label_col).try_cast("double").alias("label"),
    )
    averaged_df = (
        typed_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    return averaged_df.where("label IN (0, 1)").withColumn(
        "label", F.col("label").cast("int")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Materialize ``doc_id``, ``label`` and the full ``text`` for a hash-based sample of up to ``max_rows`` documents."""
    texts_df = select_id_and_text(docs)
    matched_labels_df = get_valid_labels(labels, label_col).join(
        texts_df.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sample_df = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return scratch.materialize(sample_df)
