"""Jobs that build the sales dashboard's marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderledger import scratch
from orderledger.files import HadoopPath
from orderledger.functions.money import round_to_money
from orderledger.operators import audits, decisions, marts, revenue
from orderledger.partitions import days_between
from orderledger.plans.common import (
    current_figures,
    get_current_orders,
    read_order_lines,
    get_reported_revenue,
)
from orderledger.sinks import json_marts
from orderledger.store import Store


def get_dashboard_folder(store: Store) -> HadoopPath:
    return HadoopPath(store.spark, f"{store.export_dir}/dashboard")


def export_marts(
    store: Store,
    reported: DataFrame,
    stored_marts: Mapping[str, DataFrame] | None = None,
) -> None:
    """Export all marts except conversion as JSON.

    ``reported`` must be materialized and include ``marts.ORDER_COLUMNS``. The daily marts are aggregated here
    unless the store's precomputed ones are passed as ``stored_marts``.
    Marts contain only aggregates by day, product, channel and staff, never customer names, phones or addresses.
    """
    settings = store.settings
    folder = get_dashboard_folder(store)

    def write_mart(name: str, mart: DataFrame, is_stored: bool = False) -> None:
        rounded = (
            mart.withColumn("revenue", round_to_money("revenue"))
            if "revenue" in mart.columns
            else mart
        )
        json_marts.write_mart(rounded, folder, name, is_stored=is_stored)

    def write_daily_marts() -> None:
        daily_marts = stored_marts or marts.build_daily_marts(
            reported, read_order_lines(store), settings
        )
        tasks = (
            partial(write_mart, name, mart.drop("raw"), is_stored=bool(stored_marts))
            for name, mart in daily_marts.items()
        )
        scratch.run_concurrently(store.spark, *tasks)

    def write_monthly_marts() -> None:
        monthly = scratch.checkpoint(marts.monthly(reported, get_current_orders(store)))
        write_mart("monthly", monthly.where("month != 'all'"))
        write_mart(
            "summary",
            monthly.where("month = 'all'")
            .drop("month")
            .withColumn("generated_at", store.run_time),
        )

    def write_audit() -> None:
        sections = {
            "monthly": audits.monthly_audit(reported, current_figures(store)),
            "by_rule": revenue.by_rule(revenue.build_ledger(reported)),
        }
        cutoff_dates = {
            "settled_until": settings.settle_until,
            "calibrated_until": settings.calibrate_until,
        }
        json_marts.write_report(sections, folder, "revenue_audit", **cutoff_dates)

    scratch.run_concurrently(
        store.spark,
        write_daily_marts,
        write_monthly_marts,
        write_audit,
        partial(
            write_mart,
            "delivery",
            marts.delivery_counts(store.table("delivery_events")),
        ),
        partial(
            write_mart,
            "reconciliation",
            marts.summarize_matches(store.table("cancellations")),
        ),
    )


def dashboard_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the JSON marts from reported revenue, applying manual free-order flags, and return the daily mart."""
    store = Store(spark, data_dir, out_dir)
    flagged = decisions.with_free_flags(
        get_reported_revenue(store, *marts.ORDER_COLUMNS), store.table("order_flags")
    )
    reported = scratch.materialize(flagged)
    export_marts(store, reported)
    return marts.daily(reported)


def daily_channel_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate net reported sales by day and channel, using the finance channel for calibrated orders."""
    return marts.aggregate_daily_by_channel(
        get_reported_revenue(Store(spark, data_dir, out_dir), "is_cancelled", "channel")
    )


def daily_breakdown_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate daily net reported sales separately by team, payment method and staff member."""
    store = Store(spark, data_dir, out_dir)
    return marts.aggregate_daily_breakdowns(
        get_reported_revenue(store, "is_cancelled", "team", "owner", "payment_method"),
        store.settings,
    )


def daily_product_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate units, reported revenue and order counts by day and product."""
    store = Store(spark, data_dir, out_dir)
    return marts.aggregate_daily_by_product(
        get_reported_revenue(store, "is_cancelled"), store.table("order_lines")
    )


def item_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the dashboard's main fact table: line sales by day, channel, payment, owner, team and product."""
    store = Store(spark, data_dir, out_dir)
    reported = get_reported_revenue(
        store, "is_cancelled", "channel", "payment_method", "owner", "team"
    )
    return marts.build_item_facts(reported, store.table("order_lines"), store.settings)


def promotion_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by day, seller and promotion (product, quantity and price type)."""
    store = Store(spark, data_dir, out_dir)
    reported = get_reported_revenue(store, "is_cancelled", "owner", "team")
    return marts.promotions(reported, store.table("order_lines"), store.settings)


def price_point_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count orders by day, seller and exact reported amount."""
    store = Store(spark, data_dir, out_dir)
    return marts.price_points(
        get_reported_revenue(store, "is_cancelled", "owner", "team"), store.settings
    )


def monthly_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate orders, customers and reported sales by month, with a grand total row."""
    store = Store(spark, data_dir, out_dir)
    return marts.monthly(
        get_reported_revenue(store, "is_cancelled", "cancel_gross", "customer_key"),
        get_current_orders(store),
    )


def period_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Roll up the key metrics by day, week and month: overall, per team and per owner.

    Given an inclusive date range, only those days are read, and their total is added at the ``range`` grain.
    """
    if (date_from is None) != (date_to is None):
        raise ValueError("give both ends of the date range, or neither")
    store = Store(spark, data_dir, out_dir)
    days = date_from and days_between(date_from, date_to)
    reported = get_reported_revenue(store, "is_cancelled", "owner", "team", days=days)
    return marts.build_period_rollup(
        reported, read_order_lines(store, days), store.settings, date_from
    )


def delivery_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count parcels by day and delivery status."""
    return marts.delivery_counts(
        Store(spark, data_dir, out_dir).table("delivery_events")
    )


def compact_json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the price-point mart as dictionary-encoded JSON, and return its rows with their dictionary codes."""
    folder = get_dashboard_folder(Store(spark, data_dir, out_dir))
    encoded = json_marts.write_coded_mart(
        price_point_counts(spark, data_dir, out_dir), folder, "sets"
    )
    return encoded.withColumnRenamed("order_date_code", "date_code")
