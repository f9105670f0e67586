"""Pipeline from raw documents to packed training sequences: filter, deduplicate, pack.

Each stage consumes the output of the previous one. All stages but the last preserve the input schema, so extra
columns pass through unchanged, even if an operator outputs a column of the same name. No stage truncates long texts,
and empty input produces empty output. The quality models are trained on the data directory's ``documents`` and
``labels`` rather than on the stage input, which has few negative examples left after upstream filtering.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.llm.kernel_quality import fit_kernel_quality, score_kernel_quality
from orderledger.llm.line_templates import drop_template_lines
from orderledger.llm.near_duplicates import drop_near_duplicates
from orderledger.llm.packing import pack_documents
from orderledger.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    fit_quality_model,
)
from orderledger.llm.queries import read_documents, read_training_tables, with_checksums


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or whose n-grams differ from high-quality text.

    Null and empty texts are dropped, documents exactly at a threshold are kept, and duplicate rows get the same result.
    """
    model = fit_quality_model(*read_training_tables(spark, sf_dir))
    return (
        apply_quality_rules(_wrap_with_original_row(docs), model)
        .where("kept")
        .select("row.*")
    )


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their text statistics.

    Null text is scored as empty, documents exactly at the threshold are kept, and duplicate rows get the same result.
    """
    model = fit_kernel_quality(*read_training_tables(spark, sf_dir))
    return (
        score_kernel_quality(_wrap_with_original_row(docs), model)
        .where("predicted = 1")
        .select("row.*")
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, and drop documents left too short.

    The first occurrence must be kept: otherwise a document with many near duplicates would lose all of its lines and
    be dropped along with them. Documents are ordered by id, nulls last, with ties broken by a hash of the text. Null
    and empty texts pass through, and duplicate rows get the same result.
    """
    cleaned_df = drop_template_lines(
        _wrap_with_original_row(docs),
        keep_first=True,
        min_words=QualityThresholds().min_words,
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return cleaned_df.select(row.alias("row")).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near duplicates: the document with the smallest id.

    Line deduplication removes the very lines that near duplicates share, so this runs in two passes: first on the
    original text from the data directory, then on the current text of the remaining documents. Rows with no words or
    no id never match another row.
    """
    first_pass_df = drop_near_duplicates(docs, originals=read_documents(spark, sf_dir))
    return drop_near_duplicates(scratch.materialize(first_pass_df))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each document segment with its token ids.

    A null or empty text yields only the EOS token. Rows with the same id are all packed, ordered by text hash.
    """
    return with_checksums(pack_documents(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus the original row as a ``row`` struct, so outputs can't overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
