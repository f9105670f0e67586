"""Streaming job that restates reported revenue as settlements, targets and overrides arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderledger import scratch
from orderledger.operators import audits, revenue
from orderledger.partitions import collect_distinct_days
from orderledger.plans.added_files import dates_of_figures
from orderledger.plans.common import filter_figures_for_orders
from orderledger.slices import TableSlice, read_days, replace_days
from orderledger.store import Store
from orderledger.streaming.arrivals import run_stream, read_input_stream

_FIGURES_TABLE = "current_figures"
_REVENUE_TABLE = "restated_revenue"
_KEY_COLUMNS = ["kind", "report_date", "ref"]


def _reconcile_revenue(
    store: Store, orders_df: DataFrame, figures_df: DataFrame
) -> DataFrame:
    reconciled_df = revenue.reconcile(
        orders_df, figures_df, store.table("cancellations"), store.rules, store.settings
    )
    return reconciled_df.select(*revenue.REVENUE_COLUMNS)


def _restate_batch(store: Store, batch: DataFrame) -> None:
    if not store.has_written(_FIGURES_TABLE):
        figures_df = store.write(_FIGURES_TABLE, revenue.current_figures(batch))
        store.write(
            _REVENUE_TABLE,
            _reconcile_revenue(store, store.table("shop_orders"), figures_df),
        )
        return
    incoming_df = scratch.materialize(
        revenue.current_figures(batch), reader=store.spark
    )
    existing_slice = TableSlice.find(
        store, _FIGURES_TABLE, incoming_df.select(_KEY_COLUMNS)
    )
    latest_df = scratch.materialize(
        revenue.current_figures(existing_slice.rows().union(incoming_df))
    )
    changed_df = scratch.materialize(
        latest_df.join(existing_slice.rows(), "input_id", "left_anti")
    )
    existing_slice.replace(latest_df)
    if affected_days := collect_distinct_days(dates_of_figures(store, changed_df)):
        orders_df = read_days(store, "shop_orders", affected_days)
        restated_df = _reconcile_revenue(
            store,
            orders_df,
            filter_figures_for_orders(
                orders_df, affected_days, store.table(_FIGURES_TABLE), store.settings
            ),
        )
        replace_days(store, _REVENUE_TABLE, restated_df, affected_days)


def stream_revenue_restatement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``restated_revenue``, recomputing only the days affected by new figures, and return daily revenue.

    A late-arriving figure is ignored if its ``input_id`` is lower than that of the current figure for the same key.
    """
    store = Store(spark, data_dir, out_dir)
    run_stream(
        store,
        "revenue",
        read_input_stream(store, "revenue_inputs", files_per_batch),
        partial(_restate_batch, store),
        every,
    )
    if not store.has_written(_REVENUE_TABLE):
        with store:
            _restate_batch(store, store.table("revenue_inputs").limit(0))
    return audits.daily_revenue(store.table(_REVENUE_TABLE))
