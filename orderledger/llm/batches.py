"""Helpers for passing text to Python tasks in size-bounded Arrow batches and caching models per worker."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from orderledger.llm.arrays import slices_by_size

T = TypeVar("T")

BATCH_BYTES = 8 * 2**20
# Kernels allocate several arrays with one element per byte of text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 2**18
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def whole_text(col_name: str = "text") -> Column:
    """Sanitize a text column for the operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        whole_text().alias("text"),
        *extra_cols,
    )


def sort_with_text_hash(
    df: DataFrame, *keys: str, partitions: int | None = None
) -> DataFrame:
    """Sort globally by ``keys``, breaking ties by text hash, which also spreads a skewed key across partitions."""
    sort_cols = [*keys, F.xxhash64("text")]
    partitioned_df = (
        df.repartitionByRange(partitions, *sort_cols)
        if partitions
        else df.repartitionByRange(*sort_cols)
    )
    return partitioned_df.sortWithinPartitions(*sort_cols)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int | None = None
) -> Iterator[pa.Array]:
    """Yield consecutive size-bounded slices of ``texts``, never splitting an individual text."""
    return (
        texts[row_slice]
        for row_slice in slices_by_size(
            pc.binary_length(texts).to_numpy(), max_bytes, max_rows
        )
    )


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use inside tasks that lazily calls ``factory`` once per Python worker and caches the result.

    ``factory`` and its closure are broadcast, so they must be bounded in size, such as a vocabulary or a model.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]

    return get_or_create


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, casting them to the schema's types."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition through the generator ``func``, which yields the columns of ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (to_record_batch(columns, arrow_schema) for columns in func(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name. Only ``input_col`` is sent to Python workers.

    ``func`` receives a batch of ``input_col`` values and yields the new columns for consecutive slices of it.
    """
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            to_record_batch(columns, arrow_schema).to_struct_array()
            for batch in batches
            for columns in func(batch)
        )
        _release_memory()

    result_struct = compute(input_col)
    return df.withColumns({name: result_struct[name] for name in arrow_schema.names})


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``func`` to each slice of untruncated texts."""
    return with_computed_columns(
        docs,
        whole_text(),
        lambda texts: map(func, iter_text_slices(texts, slice_bytes)),
        schema,
    )


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has set it. Spark's default uses hundreds of megabytes per task."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
