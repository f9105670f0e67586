"""Helpers for the few steps that run Python code on Spark executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from orderledger import scratch

_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 * 2**20
_BYTES_PER_CORE = 128 * 2**20


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores. Decoding costs far more per byte than the scan split size assumes."""
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df
        if scratch.size_in_bytes(files_df) >= num_cores * _BYTES_PER_CORE
        else files_df.repartition(num_cores, "file_id")
    )


def _estimate_row_bytes(values: Iterable) -> int:
    """Estimate the size in bytes of a row's string, binary and array values."""
    total = 0
    for value in values:
        if isinstance(value, (str, bytes)):
            total += len(value)
        elif isinstance(value, (list, tuple)):
            total += 8 * len(value) + _estimate_row_bytes(value)
    return total


def iter_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield batches of consecutive rows, flushing once the row count or estimated size reaches its limit."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += _estimate_row_bytes(row)
        if len(batch) >= _ROWS_PER_BATCH or n_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply the generator ``func`` to each partition's rows, passed in order as tuples.

    Rows are transferred in Arrow batches and only one batch is held in memory at a time, so partitions can be any size.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for chunk in iter_batches(func(rows)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)
