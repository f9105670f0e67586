"""Steps that merge parsed files into the store, shared by standalone jobs, scheduled runs and streams.

Each step looks up the stored rows matching the incoming keys, merges them, and rewrites only the affected
partitions.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.operators import merge
from orderledger.partitions import collect_distinct_days
from orderledger.plans.common import PendingFiles, current_figures, read_if_written
from orderledger.slices import (
    StagedChanges,
    TableSlice,
    needs_rebalance,
    read_days,
    replace_keys,
)
from orderledger.sources import warehouse
from orderledger.sources.feed import accepted, union_all
from orderledger.sources.traffic import TrafficFrames
from orderledger.store import Store

log = logging.getLogger(__name__)

DAY_SHEET_OWNERS_TABLE = "day_sheet_owners"
# Tracking patches with no matching order. They are retried whenever a file references their order ID.
PENDING_PATCHES_TABLE = "waiting_patches"
_TRAFFIC_TABLES = ("traffic_files", "traffic_days", "traffic_pages")


class OrderChanges(NamedTuple):
    """The affected orders ``before`` and ``after`` a merge, and the staged ``revision`` that will write them.

    ``rewritten`` holds the IDs of orders that receive more than a tracking number update.
    """

    revision: StagedChanges
    before: DataFrame
    after: DataFrame
    rewritten: DataFrame

    def dates(self) -> DataFrame:
        """Return the ``order_date`` of each affected order, both before and after the merge."""
        return self.before.select("order_date").union(self.after.select("order_date"))


def merge_orders(
    waiting: PendingFiles, entries: DataFrame, *, patches: bool = False
) -> OrderChanges:
    """Upsert accepted entries, optionally apply tracking ``patches``, and soft-delete orders that day sheets replace."""
    store = waiting.store
    has_day_sheets = "day" in waiting.kinds
    entries = (
        entries.where("outcome IN ('accepted', 'patch')")
        if patches
        else accepted(entries)
    )

    def find_affected_orders() -> tuple[DataFrame, TableSlice, DataFrame]:
        keys = entries.selectExpr("order_id", "outcome = 'accepted' AS is_rewritten")
        if has_day_sheets:
            same_day_orders = read_days(
                store,
                "shop_orders",
                collect_distinct_days(entries.where("feed = 'day_sheet'")),
            )
            keys = keys.union(
                same_day_orders.where("source = 'day_sheet'").selectExpr(
                    "order_id", "true"
                )
            )
        affected = scratch.materialize(
            keys.groupBy("order_id").agg(
                F.bool_or("is_rewritten").alias("is_rewritten")
            )
        )
        existing = TableSlice.find(store, "shop_orders", affected.select("order_id"))
        return (
            affected.where("is_rewritten").select("order_id"),
            existing,
            scratch.materialize(existing.rows()),
        )

    def update_day_sheet_owners() -> DataFrame | None:
        owners = read_if_written(store, DAY_SHEET_OWNERS_TABLE)
        return (
            store.write(DAY_SHEET_OWNERS_TABLE, merge.day_sheet_owners(entries, owners))
            if has_day_sheets
            else owners
        )

    latest, (rewritten, existing, before), owners = scratch.run_concurrently(
        store.spark,
        partial(waiting.latest_orders, entries),
        find_affected_orders,
        update_day_sheet_owners,
    )
    upsert_inputs, extra_tasks = (before, latest), []
    if patches and store.has_written(PENDING_PATCHES_TABLE):
        entries = union_all(
            [
                entries,
                store.table(PENDING_PATCHES_TABLE).join(
                    existing.keys, "order_id", "left_semi"
                ),
            ]
        )
    if patches and "tracking_no" in entries.columns:
        resolved_patches = scratch.materialize(merge.tracking_patches(entries, before))
        # Patch before the upsert, while both inputs are still partitioned by order ID. The latest tracking
        # numbers win regardless of merge order.
        upsert_inputs, unmatched_patches = [
            merge.apply_patches(df, resolved_patches) for df in upsert_inputs
        ], merge.get_unmatched_patches(entries, resolved_patches)
        extra_tasks.append(
            partial(
                replace_keys,
                store,
                PENDING_PATCHES_TABLE,
                existing.keys,
                unmatched_patches,
            )
        )
    orders = merge.upsert_orders(*upsert_inputs)
    if owners is not None:
        orders = merge.with_retired_flag(orders, owners)
    after, *_ = scratch.run_concurrently(
        store.spark, partial(scratch.materialize, orders), *extra_tasks
    )
    return OrderChanges(
        StagedChanges(store, "shop_orders").put(existing, after),
        before,
        after,
        rewritten,
    )


def report_displaced(store: Store, changes: OrderChanges) -> None:
    """Record already reconciled orders that were overwritten or soft-deleted, and log a warning with their count."""
    reconciled = changes.before.where(merge.IS_PRE_RECONCILED).where(merge.IS_ACTIVE)
    displaced = reconciled.join(changes.rewritten, "order_id", "left_semi")
    if count := store.write(
        "displaced_orders", displaced.select("order_id", "order_date", "amount_inc_vat")
    ).count():
        log.warning(
            "%d reconciled orders were replaced by raw ones or deleted; see the table displaced_orders",
            count,
        )


def _get_orders_to_align(
    store: Store, table_name: str, changes: OrderChanges | None
) -> DataFrame:
    """Return all orders for a table's first write. After that, only rows of changed orders can change partition."""
    if changes is None:
        return store.table("shop_orders")
    return (
        changes.after
        if store.has_written(table_name)
        else changes.revision.table(with_retired=True)
    )


def merge_lines(
    store: Store, incoming: DataFrame, changes: OrderChanges | None = None
) -> None:
    """Keep each order's lines from the latest file that has any for it, aligned with the order's ``changes``."""
    order_ids = (
        changes.rewritten
        if changes
        else scratch.materialize(incoming.select("order_id").distinct())
    )
    existing = TableSlice.find(store, "order_lines", order_ids)
    orders = _get_orders_to_align(store, "order_lines", changes)
    lines = merge.get_latest_lines(existing.rows(), incoming)
    if store.has_written("order_lines"):
        existing.replace(merge.align_with_orders(lines, orders))
    else:
        aligned = merge.align_with_orders(
            existing.taken_from(store.table("order_lines")).union(lines), orders
        )
        store.write("order_lines", aligned, None, needs_rebalance(store, "shop_orders"))


def merge_links(
    store: Store, entries: DataFrame, changes: OrderChanges | None = None
) -> None:
    """Upsert the external ID crosswalk, seeding it from the stored orders' external IDs on the first write."""
    orders = _get_orders_to_align(store, "order_links", changes)
    if not store.has_written("order_links"):
        links = merge.upsert_links(
            merge.extract_stored_links(store.table("shop_orders")), entries
        )
        store.write("order_links", merge.align_with_orders(links, orders))
        return
    affected_links = [merge.extract_incoming_links(entries)]
    if changes and store.has_written(DAY_SHEET_OWNERS_TABLE):
        affected_links.append(
            TableSlice.find(store, "order_links", changes.rewritten).rows()
        )
    link_keys = scratch.materialize(
        union_all(affected_links).select("system", "external_id").distinct()
    )
    existing = TableSlice.find(store, "order_links", link_keys)
    existing.replace(
        merge.align_with_orders(merge.upsert_links(existing.rows(), entries), orders)
    )


def merge_lineage(
    waiting: PendingFiles, entries: DataFrame, changes: OrderChanges | None = None
) -> None:
    """Upsert the lineage of ``entries``, keyed by order and file."""
    store = waiting.store
    lineage = waiting.lineage(entries)
    write = partial(store.write, "source_lineage")
    if store.has_written("source_lineage"):
        order_ids = (
            changes.rewritten
            if changes
            else scratch.materialize(lineage.select("order_id").distinct())
        )
        existing = TableSlice.find(store, "source_lineage", order_ids)
        lineage = merge.upsert_lineage(existing.rows(), lineage, entries)
        write = existing.replace
    write(merge.align_with_orders(lineage, changes.after) if changes else lineage)


def merge_notices(
    waiting: PendingFiles, warehouse_entries: DataFrame | None
) -> tuple[StagedChanges, DataFrame]:
    """Stage an upsert of incoming notices into ``cancellations``. Return the staged changes and the merged notices."""
    store = waiting.store
    feeds = waiting.feeds
    notices_by_kind = {}
    if "cancel" in feeds:
        notices_by_kind["cancel"] = feeds["cancel"].notices()
    if warehouse_entries is not None:
        notices_by_kind["warehouse"] = warehouse.extract_cancellation_notices(
            warehouse_entries
        )
    versioned_notices = (
        waiting.versioned(feeds[kind].with_file_names(df), kind)
        for kind, df in notices_by_kind.items()
    )
    notices = scratch.materialize(union_all(versioned_notices))
    existing = TableSlice.find(store, "cancellations", notices.select("cancel_key"))
    merged = scratch.materialize(
        merge.upsert_cancellations(existing.rows(), notices, store.run_time)
    )
    return StagedChanges(store, "cancellations").put(existing, merged), merged


def merge_events(waiting: PendingFiles, warehouse_entries: DataFrame) -> DataFrame:
    """Append new parcel events to ``delivery_events`` and return them. Only the incoming event dates are read."""
    store = waiting.store
    incoming = waiting.versioned(
        warehouse.extract_parcel_events(warehouse_entries, store.rules), "warehouse"
    )
    deduplicated = scratch.materialize(
        waiting.feeds["warehouse"].with_file_names(merge.deduplicate_events(incoming))
    )
    new_events = merge.get_new_events(
        read_days(
            store, "delivery_events", collect_distinct_days(deduplicated, "event_date")
        ),
        deduplicated,
    )
    store.append(
        "delivery_events", merge.to_delivery_events(new_events, store.run_time)
    )
    return new_events.drop("file_name")


def merge_targets(waiting: PendingFiles) -> DataFrame:
    """Write the current targets with their source files, and upsert the ``changed`` ones into ``revenue_inputs``.

    They replace values from earlier workbooks for reconciliation. Rows from other systems are never modified.
    """
    store = waiting.store
    feed = waiting.feeds["report"]
    incoming = waiting.versioned(feed.targets(), "report")
    previous = read_if_written(store, "finance_targets")
    targets = store.write(
        "finance_targets",
        merge.merge_targets(current_figures(store), incoming, previous),
    )
    changed_inputs = merge.to_revenue_inputs(
        feed.with_file_names(targets), store.table("revenue_inputs")
    )
    keys = targets.where("changed").selectExpr(
        "'target' AS kind", "report_date", "channel AS ref"
    )
    replace_keys(store, "revenue_inputs", keys, changed_inputs)
    return targets


def merge_traffic(waiting: PendingFiles) -> TrafficFrames:
    """Write the traffic tables. A reloaded file replaces all its own rows and no others."""
    store = waiting.store
    incoming = waiting.feeds["traffic"].load()
    batch_ids = incoming.files.select("batch_id")
    if store.has_written(_TRAFFIC_TABLES[0]):
        batch_ids = scratch.materialize(batch_ids)
    tasks = (
        partial(replace_keys, store, name, batch_ids, df)
        for name, df in zip(_TRAFFIC_TABLES, incoming)
    )
    scratch.run_concurrently(store.spark, *tasks)
    return read_stored_traffic(store)


def read_stored_traffic(store: Store) -> TrafficFrames | None:
    return (
        TrafficFrames(*map(store.table, _TRAFFIC_TABLES))
        if store.has_written(_TRAFFIC_TABLES[0])
        else None
    )
