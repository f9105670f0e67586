"""Streaming jobs that upsert chat and warehouse exports into the order table and refresh the day-grain marts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.operators import merge
from orderledger.plans.common import PendingFiles
from orderledger.plans.merge_steps import merge_lines, merge_orders
from orderledger.plans.restatement import restate_marts
from orderledger.plans.upkeep import noting_changes
from orderledger.sources.feed import union_all
from orderledger.store import Store
from orderledger.streaming.arrivals import run_stream, read_input_stream

_FEED_KINDS = ("chat", "warehouse")


class _MicroBatch(PendingFiles):
    """The files in one micro-batch. Each source table's rows are held in a struct column named after the table."""

    def __init__(self, store: Store, batch: DataFrame, *, parse_once: bool = False):
        self._batch = scratch.materialize(batch, reader=store.spark)
        self.parse_once = parse_once
        super().__init__(store, _FEED_KINDS)

    def rows(self, table: str) -> DataFrame:
        return self._batch.where(F.isnotnull(table)).select(f"{table}.*")


def _read_input_streams(store: Store, files_per_batch: int | None) -> DataFrame:
    table_names = (f"{kind}_rows" for kind in _FEED_KINDS)
    return union_all(
        read_input_stream(store, name, files_per_batch).select(
            F.struct("*").alias(name)
        )
        for name in table_names
    )


def _merge_orders(store: Store, batch: DataFrame) -> None:
    micro_batch = _MicroBatch(store, batch)
    with noting_changes(store) as affected_dates:
        changes = merge_orders(micro_batch, micro_batch.entries(merge.ENTRY_COLUMNS))
        changes.revision.write()
        affected_dates.append(changes.dates())


def _merge_and_restate(store: Store, batch: DataFrame) -> None:
    micro_batch = _MicroBatch(store, batch, parse_once=True)
    with noting_changes(store) as affected_dates:
        changes, lines_df = scratch.run_concurrently(
            store.spark,
            lambda: merge_orders(micro_batch, micro_batch.entries(merge.ENTRY_COLUMNS)),
            micro_batch.lines,
        )
        scratch.run_concurrently(
            store.spark,
            partial(merge_lines, store, lines_df, changes),
            changes.revision.write,
        )
        affected_dates.append(changes.dates())
    restate_marts(store)


def stream_order_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming chat and warehouse files into the order table, tolerating late and duplicate files.

    Each order records the file that last wrote it, so a late-arriving older file can't overwrite newer data.
    """
    store = Store(spark, data_dir, out_dir)
    run_stream(
        store,
        "orders",
        _read_input_streams(store, files_per_batch),
        partial(_merge_orders, store),
        every,
    )
    return store.table("shop_orders").selectExpr(
        "order_id",
        "source",
        "order_date",
        "amount_inc_vat",
        "coalesce(is_cancelled, false) AS is_cancelled",
        "batch_id",
    )


def stream_mart_upkeep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refresh the nine day-grain marts as chat and warehouse files arrive, restating only the affected days.

    Each micro-batch commits its orders, lines, revenue and marts atomically, so the marts always match a full
    rebuild. An order whose date is corrected is removed from its previous day. Returns the uncancelled sales from the
    ``daily`` and ``products`` marts, with both ``reported`` and ``raw`` amounts (``raw`` includes VAT for ``daily``
    and excludes it for ``products``).
    """
    store = Store(spark, data_dir, out_dir)
    run_stream(
        store,
        "marts",
        _read_input_streams(store, files_per_batch),
        partial(_merge_and_restate, store),
        every,
    )
    with store:
        marts = restate_marts(store)
    daily_df = marts["daily"].selectExpr(
        "'daily' AS mart",
        "order_date",
        "orders - cancelled_orders AS orders",
        "raw",
        "double(net) AS reported",
    )
    products_df = marts["products"].selectExpr(
        "'products' AS mart",
        "order_date",
        "product",
        "orders",
        "units",
        "raw",
        "revenue AS reported",
    )
    return union_all([products_df, daily_df.where("orders > 0")])
