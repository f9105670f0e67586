"""Jobs that load one kind of pending file. Jobs that reject input record it, with the reason, in ``load_rejects``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.functions.money import sum_money
from orderledger.functions.text import cell, prevent_pushdown, upper_ascii
from orderledger.operators import conform
from orderledger.plans.common import ORDER_KINDS, PendingFiles, open_feed
from orderledger.sources import warehouse
from orderledger.sources.feed import (
    REJECT_SOURCE_COLUMNS,
    accepted,
    select_rejects,
    union_all,
)
from orderledger.store import Store


def _read_entries_and_write_rejects(
    store: Store, entries: DataFrame, columns: list[str]
) -> DataFrame:
    """Checkpoint a feed's entries, write the rejects, and return all entries with ``outcome`` and ``columns``."""
    checkpointed = scratch.checkpoint(
        entries.select(*dict.fromkeys([*REJECT_SOURCE_COLUMNS, *columns]))
    )
    store.write("load_rejects", select_rejects(checkpointed))
    return checkpointed


def load_chat_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse chat exports into orders with the amount actually collected."""
    columns = [
        "batch_id",
        "order_id",
        "order_ts",
        "shipping",
        "amount_inc_vat",
        "amount_ex_vat",
        "is_free",
        "item_count",
    ]
    with Store(spark, data_dir, out_dir) as store:
        return accepted(
            _read_entries_and_write_rejects(
                store, open_feed(store, "chat").entries(), columns
            )
        ).select(columns)


def load_chat_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate each chat order's amount and discount across its lines, and standardize product names."""
    lines = open_feed(Store(spark, data_dir, out_dir), "chat").lines()
    return lines.select(
        "batch_id",
        "order_id",
        "line_seq",
        "sku",
        "product",
        "qty",
        "amount_ex_vat",
        "discount",
    )


def load_warehouse_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group warehouse rows and route each group: tracking patch, marketplace order, direct order, or skipped."""
    columns = [
        "batch_id",
        "group_key",
        "route",
        "order_id",
        "cancelled",
        "order_ts",
        "amount_inc_vat",
        "amount_ex_vat",
        "mc_order_no",
        "tracking_no",
    ]
    with Store(spark, data_dir, out_dir) as store:
        groups = _read_entries_and_write_rejects(
            store, open_feed(store, "warehouse").entries(), columns
        )
    return groups.where("group_key IS NOT NULL").select(columns)


def load_warehouse_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate the amount paid for each warehouse order across its SKUs."""
    lines = open_feed(Store(spark, data_dir, out_dir), "warehouse").lines()
    return lines.select(
        "batch_id",
        "group_key",
        "line_seq",
        "order_id",
        "sku",
        "product",
        "qty",
        "amount_ex_vat",
        "amount_inc_vat",
    )


def load_legacy_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the legacy shop system's exports as orders."""
    columns = [
        "batch_id",
        "order_id",
        "order_date",
        "source_channel",
        "staff",
        "amount_ex_vat",
        "amount_inc_vat",
        "is_free",
        "returned",
        "item_count",
    ]
    with Store(spark, data_dir, out_dir) as store:
        orders = accepted(
            _read_entries_and_write_rejects(
                store, open_feed(store, "legacy").entries(), columns
            )
        )
    return orders.select(columns).withColumnRenamed("staff", "owner")


def load_legacy_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build product lines for legacy orders, excluding shipping and inferring missing SKUs from product names."""
    lines = open_feed(Store(spark, data_dir, out_dir), "legacy").lines()
    return lines.select(
        "batch_id",
        "order_id",
        "line_seq",
        "sku",
        "sku_guessed",
        "product",
        "qty",
        "amount_ex_vat",
    )


def load_day_sheet_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load manually entered monthly workbooks as orders. Files named without a month or year go to ``undated_files``."""
    columns = [
        "batch_id",
        "sheet_no",
        "source_row",
        "order_id",
        "order_ts",
        "amount_ex_vat",
        "amount_inc_vat",
        "is_free",
        "owner",
    ]
    with Store(spark, data_dir, out_dir) as store:
        feed = open_feed(store, "day")
        entries = _read_entries_and_write_rejects(
            store, conform.with_owner(feed.entries(), store.rules), columns
        )
        undated = (
            entries.where("outcome = 'no_month_or_year'")
            .selectExpr("batch_id", "outcome AS reason")
            .distinct()
        )
        store.write("undated_files", feed.with_file_names(undated))
    return accepted(entries).select(columns).withColumnRenamed("source_row", "row_no")


def load_day_sheet_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the day sheets' free-text promotion cells into lines, allocating the order amount by quantity."""
    lines = open_feed(Store(spark, data_dir, out_dir), "day").lines()
    return lines.selectExpr(
        "batch_id",
        "order_id",
        "line_seq",
        "product_raw AS piece",
        "sku",
        "qty",
        "amount_ex_vat",
    )


def load_leads_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover raw amounts from leads re-exports, and write their product lines to ``lead_lines``."""
    columns = [
        "batch_id",
        "order_id",
        "source",
        "order_date",
        "amount_ex_vat",
        "amount_inc_vat",
        "was_adjusted",
        "name_raw",
        "address",
        "item_count",
        "lines_ex_vat",
    ]
    with Store(spark, data_dir, out_dir) as store:
        feed = open_feed(store, "leads")
        read_leads = partial(
            _read_entries_and_write_rejects, store, feed.entries(), columns
        )
        entries, _ = scratch.run_concurrently(
            spark, read_leads, lambda: store.write("lead_lines", feed.lines())
        )
    return accepted(entries).select(columns).withColumnRenamed("name_raw", "name")


def load_cancellations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union cancellation notices from manual lists and warehouse statuses into one schema, with match keys."""
    store = Store(spark, data_dir, out_dir)
    warehouse_notices = warehouse.extract_cancellation_notices(
        open_feed(store, "warehouse").entries()
    )
    return open_feed(store, "cancel").notices().unionByName(warehouse_notices)


def ingest_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run the chat and warehouse feeds, counting what a load would accept or skip by file and reason."""
    store = Store(spark, data_dir, out_dir)
    chat_entries = open_feed(store, "chat").entries()
    warehouse_entries = (
        open_feed(store, "warehouse").entries().withColumn("outcome", F.col("route"))
    )
    group_keys = ("feed", "batch_id", "outcome")
    entries = union_all(
        df.select(*group_keys, "row_count", "rows_without_sku")
        for df in (chat_entries, warehouse_entries)
    )
    return entries.groupBy(*group_keys).agg(
        F.sum("row_count").alias("row_count"),
        F.expr("count_if(outcome NOT IN ('no_product', 'no_key')) AS order_count"),
        F.sum("rows_without_sku").alias("rows_without_sku"),
    )


def unknown_statuses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List warehouse statuses that match no rule and therefore count as sales."""
    store = Store(spark, data_dir, out_dir)
    return warehouse.find_unknown_statuses(
        open_feed(store, "warehouse").entries(), store.rules
    )


def unmapped_skus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List chat and warehouse SKUs that have no standard name yet, each with a sample product name."""
    store = Store(spark, data_dir, out_dir)
    sku_by_feed = {
        "chat": cell("sku"),
        "warehouse": F.ifnull(cell("shop_sku"), cell("warehouse_sku")),
    }
    lines = union_all(
        store.table(f"{feed}_rows").select(
            F.lit(feed).alias("feed"),
            "batch_id",
            prevent_pushdown(upper_ascii(sku)).alias("sku"),
            "product",
        )
        for feed, sku in sku_by_feed.items()
    )
    return (
        lines.where(F.isnotnull("sku") & ~store.rules.fits("sku_name", "sku"))
        .groupBy("feed", "sku")
        .agg(
            F.count("*").alias("row_count"),
            F.min("batch_id").alias("first_batch_id"),
            F.min(cell("product")).alias("sold_as"),
        )
    )


def load_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each pending order file: accepted and dropped counts, plus the accepted date range and amount."""
    pending_files = PendingFiles(Store(spark, data_dir, out_dir), ORDER_KINDS)
    entries = pending_files.entries(
        ["feed", "batch_id", "outcome", "order_date", "amount_inc_vat"]
    )
    batches = entries.groupBy("feed", "batch_id").agg(
        F.expr("count_if(outcome = 'accepted') AS orders"),
        F.expr("count_if(outcome NOT IN ('accepted', 'patch')) AS dropped"),
        F.expr("min(order_date) FILTER (WHERE outcome = 'accepted') AS date_from"),
        F.expr("max(order_date) FILTER (WHERE outcome = 'accepted') AS date_to"),
        sum_money(F.expr("IF(outcome = 'accepted', amount_inc_vat, NULL)")).alias(
            "amount_inc_vat"
        ),
    )
    return pending_files.file_names.join(batches, ["feed", "batch_id"])
