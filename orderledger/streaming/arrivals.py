"""Helpers for reading an input table as a Parquet file stream and processing it in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderledger import schemas, scratch
from orderledger.plans.upkeep import compact_partitions
from orderledger.store import Store


def read_input_stream(
    store: Store, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of new Parquet files, using its declared schema."""
    reader = store.spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = store.input_table(table_name)
    # The file source requires a directory or a glob, so convert the path of a single-file table to a glob.
    return reader.parquet(
        source.path if source.is_folder() else f"{source.path[:-1]}[{source.path[-1]}]"
    )


def run_stream(
    store: Store,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> None:
    """Run ``process_batch`` on each micro-batch with exactly-once semantics, committing its writes to the store.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, this processes the available data and
    returns. The batch ID is committed atomically with the tables, so a batch replayed after a restart is skipped.
    """
    last_batch_key = f"{stream_name}_batch"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(last_batch_key, -1):
            # A replayed batch must still be consumed so that any stateful operators update their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch.short_lived(store.spark):
            process_batch(batch_df)
        compact_partitions(store)
        store.notes[last_batch_key] = batch_id
        store.commit()

    writer = stream_df.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", f"{store.out_dir}/_streams/{stream_name}"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
