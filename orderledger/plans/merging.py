"""Jobs that each merge pending files into one stored table. The daily run uses the same steps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.operators import audits, merge
from orderledger.operators.groups import join_lookup
from orderledger.plans import merge_steps
from orderledger.plans.common import ORDER_KINDS, PendingFiles
from orderledger.plans.restatement import restate_ledger
from orderledger.plans.upkeep import noting_changes
from orderledger.slices import TableSlice
from orderledger.sources.traffic import COUNTERS
from orderledger.store import Store


def _with_change_type(
    table_df: DataFrame, merged_df: DataFrame, join_key: str
) -> DataFrame:
    """Add a ``change`` column with the merge action applied to each row, defaulting to ``kept``."""
    return table_df.join(merged_df.select(join_key, "change"), join_key, "left").fillna(
        "kept", ["change"]
    )


def upsert_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_start_hour: int | None = None,
) -> DataFrame:
    """Upsert orders, taking the columns a feed supplies from its latest file and preserving the other columns.

    Only partitions that contained a loaded order are rewritten. An overwritten order is treated as raw from then on;
    those that had already been reconciled are listed in ``displaced_orders``. An order timestamped before
    ``day_start_hour`` is assigned to the previous day.
    """
    store = Store(spark, data_dir, out_dir).with_settings(
        order_day_start_hour=day_start_hour
    )
    with store, noting_changes(store) as changed_dfs:
        pending = PendingFiles(store, ["chat", "warehouse", "legacy", "leads"])
        changes = merge_steps.merge_orders(
            pending, pending.entries(merge.ENTRY_COLUMNS)
        )
        scratch.run_concurrently(
            spark,
            changes.revision.write,
            partial(merge_steps.report_displaced, store, changes),
        )
        changed_dfs.append(changes.dates())
    return _with_change_type(
        store.table("shop_orders"), changes.after, "order_id"
    ).selectExpr(
        "order_id",
        "source",
        "order_date",
        "amount_inc_vat",
        "source_channel",
        "tracking_no",
        "is_cancelled IS true AS is_cancelled",
        "loaded_from",
        "change",
    )


def patch_tracking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set warehouse and tracking numbers on existing chat orders, and report patches that preceded their order."""
    with Store(spark, data_dir, out_dir) as store, noting_changes(store) as changed_dfs:
        entries = PendingFiles(store, ["chat", "warehouse"]).entries(
            merge.PATCH_COLUMNS
        )
        patches = store.write(
            "tracking_patches",
            merge.tracking_patches(entries, store.table("shop_orders")),
        )
        orders_slice = TableSlice.find(
            store, "shop_orders", patches.where("applied > 0").select("order_id")
        )
        changed_dfs.append(orders_slice.rows())
        orders_slice.replace(merge.apply_patches(orders_slice.rows(), patches))
    return patches.drop("version")


def replace_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace all lines of an order with those from the latest file that contains lines for it."""
    with Store(spark, data_dir, out_dir) as store:
        merge_steps.merge_lines(
            store, PendingFiles(store, ["chat", "warehouse", "legacy"]).lines()
        )
    merged_df = store.table("order_lines")
    return merged_df.select(
        "order_id", "line_seq", "sku", "product", "qty", "amount_ex_vat", "batch_id"
    )


def replace_day_sheet_scope(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload manually entered days, deleting their existing orders and dependent rows. Return a report per date."""
    with Store(spark, data_dir, out_dir) as store:
        pending = PendingFiles(store, ["day"])
        orders = store.table("shop_orders")
        lines = store.table("order_lines")
        entries, new_lines = scratch.run_concurrently(
            spark, pending.entries, pending.lines
        )
        with noting_changes(store) as changed_dfs:
            changes = merge_steps.merge_orders(pending, entries)
            steps = [
                changes.revision.write,
                partial(merge_steps.merge_lines, store, new_lines, changes),
            ]
            if store.has_written("order_links"):
                steps.append(partial(merge_steps.merge_links, store, entries, changes))
            if store.has_written("source_lineage"):
                steps.append(
                    partial(merge_steps.merge_lineage, pending, entries, changes)
                )
            scratch.run_concurrently(spark, *steps)
            changed_dfs.append(changes.dates())
        if store.has_written("order_revenue") or store.has_written("revenue_ledger"):
            restate_ledger(store)
    return merge.build_scope_report(merge.get_day_sheet_scope(entries), orders, lines)


def link_external_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the mapping from each source system's order numbers to the shop's order id."""
    with Store(spark, data_dir, out_dir) as store:
        pending = PendingFiles(store, ["chat", "warehouse", "legacy"])
        merge_steps.merge_links(
            store, pending.entries(["outcome", "order_id", "batch_id", "external_ids"])
        )
    return store.table("order_links").select(
        "system", "external_id", "order_id", "first_batch_id"
    )


def source_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record the source file, sheet, row and cell of each loaded order's raw amount."""
    with Store(spark, data_dir, out_dir) as store:
        pending = PendingFiles(store, ORDER_KINDS)
        merge_steps.merge_lineage(pending, pending.entries(merge.LINEAGE_COLUMNS))
    return store.table("source_lineage").drop(*merge.METADATA_COLUMNS)


def order_provenance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each loaded order's latest source row and whether other files have a conflicting amount.

    Reads the stored lineage, falling back to the lineage of the pending files if nothing has been loaded yet.
    """
    store = Store(spark, data_dir, out_dir)
    if store.has_written("source_lineage"):
        return merge.summarize_provenance(store.table("source_lineage"))
    pending = PendingFiles(store, ORDER_KINDS)
    return merge.summarize_provenance(
        pending.lineage(pending.entries(merge.LINEAGE_COLUMNS))
    )


def upsert_cancellations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert cancellation notices, updating their details while preserving existing order matches.

    New notices are stored with the run timestamp. The returned ``first_seen_at`` is the value from before the run,
    so that the result is deterministic.
    """
    with Store(spark, data_dir, out_dir) as store:
        pending = PendingFiles(store, ["cancel", "warehouse"])
        revision, merged_df = merge_steps.merge_notices(
            pending, pending.feeds["warehouse"].entries()
        )
        revision.write()
    return (
        _with_change_type(store.table("cancellations"), merged_df, "cancel_key")
        .withColumn(
            "first_seen_at", F.expr("IF(change = 'inserted', NULL, first_seen_at)")
        )
        .select(
            "cancel_key",
            "source",
            "cancel_date",
            "cancel_gross",
            "phone",
            "name",
            "shop_no",
            "file_name",
            "order_id",
            "match_status",
            "first_seen_at",
            "change",
        )
    )


def load_delivery_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive delivery events from warehouse timestamps and statuses, and append new ones to the event log."""
    with Store(spark, data_dir, out_dir) as store:
        pending = PendingFiles(store, ["warehouse"])
        return merge_steps.merge_events(pending, pending.feeds["warehouse"].entries())


def load_finance_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot finance's sales reports into daily targets per channel and upsert them into the stored targets."""
    with Store(spark, data_dir, out_dir) as store, noting_changes(store) as changed_dfs:
        targets = merge_steps.merge_targets(PendingFiles(store, ["report"]))
        changed_dfs.append(merge.get_changed_target_dates(targets))
    return targets.drop("version", "changed")


def load_page_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load page-traffic workbooks as counters at two grains: (file, day) and (file, page)."""
    with Store(spark, data_dir, out_dir) as store:
        traffic = merge_steps.merge_traffic(PendingFiles(store, ["traffic"]))
    days = traffic.days.selectExpr(
        "batch_id", "'day' AS grain", "CAST(stat_date AS STRING) AS label", *COUNTERS
    )
    pages = traffic.pages.selectExpr(
        "batch_id", "'page' AS grain", "page_key AS label", *COUNTERS
    )
    enriched_df = join_lookup(days.union(pages), traffic.files, ["batch_id"])
    return enriched_df.select(
        "batch_id",
        "grain",
        "label",
        F.array_join("pages", "+").alias("pages"),
        *COUNTERS,
    )


def table_fingerprint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Compute the store's row counts and monetary totals, to verify that reruns are idempotent.

    Differences from ``earlier`` (by default, the last stored fingerprint) are written to ``fingerprint_changes``.
    """
    with Store(spark, data_dir, out_dir) as store:
        if earlier is None and store.has_written("table_fingerprint"):
            earlier = store.table("table_fingerprint")
        tables = {name: store.table(name) for name in audits.FINGERPRINTED}
        current = store.write("table_fingerprint", audits.fingerprint(tables))
        if earlier is not None:
            store.write(
                "fingerprint_changes", audits.fingerprint_changes(earlier, current)
            )
    return current
