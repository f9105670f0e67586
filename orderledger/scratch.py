"""Checkpoint and materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

from orderledger.files import HadoopPath

_lock = threading.RLock()
_app_folders: dict[tuple[str, str], str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def _get_app_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Return a folder under ``parent`` that is created once per application and deleted on exit."""
    cache_key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if cache_key not in _app_folders:
            _app_folders[cache_key] = (
                HadoopPath(spark, parent).subfolder_until_exit(prefix).path
            )
        return _app_folders[cache_key]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or ``setCheckpointDir``. Only a local session may do without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_app_folder(spark, f"file://{tempfile.gettempdir()}", "orderledger")


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's folder for temporary data."""
    return _get_app_folder(spark, get_shared_folder(spark), "scratch")


def _new_path(spark: SparkSession) -> str:
    return f"{_block_folder.get() or get_scratch_folder(spark)}/{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage. Use for data that several later steps read in full."""
    sc = frame.sparkSession.sparkContext
    with _lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


def materialize(
    frame: DataFrame,
    *,
    partition_by: str | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write ``frame`` to temporary Parquet files and read it back, using the ``reader`` session if given.

    Unlike ``checkpoint``, this allows column and partition pruning and gives Spark accurate size statistics:
    joins broadcast the result only if it is under the broadcast threshold, and shuffle it otherwise.
    """
    path = _new_path(frame.sparkSession)
    frame.write.parquet(path, partitionBy=partition_by)
    return (reader or frame.sparkSession).read.schema(frame.schema).parquet(path)


def materialize_coalesced(frame: DataFrame) -> DataFrame:
    """Coalesce and ``materialize``, so jobs with many small steps don't write a tiny file per shuffle partition.

    Writes at most one file per core or one per megabyte of ``frame``'s source tables, whichever is greater.
    """
    plan_leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    input_size_mb = (
        sum(
            plan_leaves.apply(i).stats().sizeInBytes()
            for i in range(plan_leaves.size())
        )
        >> 20
    )
    num_files = max(
        frame.sparkSession.sparkContext.defaultParallelism,
        min(input_size_mb, 2**31 - 1),
    )
    return materialize(frame.coalesce(num_files))


def materialize_union(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> DataFrame:
    """Build and write several DataFrames concurrently, then read them back as one.

    Missing columns are filled with null. Unlike a union, the result is a single scan, so downstream
    joins and filters aren't planned once per input.
    """
    paths = [_new_path(spark) for _ in builders]

    def build_and_write(builder: Callable[[], DataFrame], path: str) -> StructType:
        frame = builder()
        frame.write.parquet(path)
        return frame.schema

    schemas = run_concurrently(
        spark,
        *(
            partial(build_and_write, builder, path)
            for builder, path in zip(builders, paths)
        ),
    )
    fields = {field.name: field for schema in schemas for field in schema}
    return spark.read.schema(StructType(list(fields.values()))).parquet(*paths)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data materialized by the block and its ``run_concurrently`` steps, so it doesn't accumulate."""
    with HadoopPath(spark, get_scratch_folder(spark)).temporary_subfolder() as folder:
        reset_token = _block_folder.set(folder.path)
        try:
            yield
        finally:
            _block_folder.reset(reset_token)


def size_in_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For stored data it is based on file sizes."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]
