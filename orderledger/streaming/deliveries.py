"""Streaming job that deduplicates parcel events into the delivery log and maintains its daily counts."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.operators import marts
from orderledger.operators.deliveries import EVENT_KEY, complete_events
from orderledger.partitions import collect_distinct_days
from orderledger.slices import read_days
from orderledger.store import Store
from orderledger.streaming.arrivals import run_stream, read_input_stream

log = logging.getLogger(__name__)

_LOG_TABLE = "delivery_log"
_COUNTS_TABLE = "delivery_counts"
# Table of events that arrived after their day was closed. Also the ``store.notes`` key for their count.
LATE_EVENTS_TABLE = "late_events"
# ``store.notes`` keys for the stream's ``max_delay_days`` and the earliest event date it still accepts.
_DELAY_NOTE = "deliveries_max_delay"
_OPEN_FROM_NOTE = "deliveries_open_from"


def _append_events_and_update_counts(store: Store, new_events_df: DataFrame) -> None:
    counts_df = store.append(_LOG_TABLE, new_events_df).selectExpr(
        "event_date", "status", "1L AS orders"
    )
    if store.has_written(_COUNTS_TABLE):
        counts_df = counts_df.union(store.table(_COUNTS_TABLE))
    store.write(
        _COUNTS_TABLE,
        counts_df.groupBy("event_date", "status").agg(F.sum("orders").alias("orders")),
    )


def _append_new_events(store: Store, batch: DataFrame) -> None:
    events_df = batch.distinct()
    if store.has_written(_LOG_TABLE):
        events_df = scratch.materialize(events_df, reader=store.spark)
        events_df = events_df.join(
            read_days(
                store, _LOG_TABLE, collect_distinct_days(events_df, "event_date")
            ),
            list(EVENT_KEY),
            "left_anti",
        )
    _append_events_and_update_counts(store, events_df)


def _flag_first_occurrences(events_df: DataFrame, max_delay_days: int) -> DataFrame:
    """Return every row with ``is_first`` false, plus a copy with it true for each event new to the state store.

    A day's state is evicted only after ``_append_on_time_events`` has closed that day, so the watermark never drops
    a row that would have been counted.
    """
    timestamped_df = events_df.withColumn(
        "day", F.timestamp_seconds(F.unix_date("event_date").cast("bigint") * 86_400)
    )
    deduplicated_df = (
        timestamped_df.withWatermark("day", f"{max_delay_days + 1} days")
        .dropDuplicates()
        .drop("day")
    )
    return deduplicated_df.withColumn("is_first", F.lit(True)).union(
        events_df.withColumn("is_first", F.lit(False))
    )


def _append_on_time_events(store: Store, max_delay_days: int, batch: DataFrame) -> None:
    """Append on-time first occurrences to the log, route late rows to ``late_events``, and advance the cutoff."""
    events_df = scratch.materialize(batch, reader=store.spark)
    event_day = F.unix_date("event_date")
    cutoff_day = F.lit(store.notes.get(_OPEN_FROM_NOTE, -(2**31)))
    is_late = ~F.col("is_first") & (event_day < cutoff_day)
    _append_events_and_update_counts(
        store,
        events_df.where(F.col("is_first") & (event_day >= cutoff_day)).drop("is_first"),
    )
    late_count, store.notes[_OPEN_FROM_NOTE] = events_df.agg(
        F.count_if(is_late), F.greatest(cutoff_day, F.max(event_day) - max_delay_days)
    ).first()
    store.notes[LATE_EVENTS_TABLE] = store.notes.get(LATE_EVENTS_TABLE, 0) + late_count
    if late_count:
        store.append(LATE_EVENTS_TABLE, events_df.where(is_late).drop("is_first"))
        log.warning(
            "%d events came too late to be counted; see the table %s",
            late_count,
            LATE_EVENTS_TABLE,
        )


def stream_delivery_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_delay_days: int | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate events by order, date and status into the log, and maintain parcel counts per day and status.

    Events can arrive weeks late, and by default none are dropped. A state store would then grow without bound, so
    each batch is deduplicated against the log itself, reading only the dates that occur in the batch.

    With ``max_delay_days``, deduplication uses Spark's state store and a watermark, and the log is never read. A day
    is closed once an earlier batch contained an event more than that many days after it, so a single far-future date
    closes all earlier days. Rows for closed days aren't counted and go to ``late_events`` instead. This option can't
    be changed for an existing stream.
    """
    store = Store(spark, data_dir, out_dir)
    if (
        stored_max_delay := store.notes.setdefault(_DELAY_NOTE, max_delay_days)
    ) != max_delay_days:
        raise ValueError(
            f"this stream was begun with max_delay_days={stored_max_delay}"
        )
    events_df = complete_events(
        read_input_stream(store, "delivery_events", files_per_batch)
    ).select(*EVENT_KEY)
    if max_delay_days is None:
        run_stream(
            store, "deliveries", events_df, partial(_append_new_events, store), every
        )
    else:
        flagged_df = _flag_first_occurrences(events_df, max_delay_days)
        run_stream(
            store,
            "deliveries",
            flagged_df,
            partial(_append_on_time_events, store, max_delay_days),
            every,
        )
    if not store.has_written(_COUNTS_TABLE):
        return marts.delivery_counts(store.table("delivery_events").limit(0))
    return store.table(_COUNTS_TABLE)
