"""Jobs that reconcile revenue and report on the adjustments."""

from __future__ import annotations

import re
from calendar import monthrange
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.functions.dates import is_in_date_range
from orderledger.operators import audits, merge, revenue
from orderledger.operators.calibration import Calibration, bucket_name
from orderledger.operators.checks import LARGE_MOVE
from orderledger.partitions import days_between, collect_distinct_days
from orderledger.plans.common import (
    current_figures,
    get_current_orders,
    get_reported_revenue,
)
from orderledger.plans.restatement import restate_ledger, restate_revenue
from orderledger.store import Store


def _build_calibration(store: Store) -> Calibration:
    """Build a calibration restricted to the orders in scope for it."""
    orders = get_current_orders(store).where(
        is_in_date_range("order_date", None, store.settings.calibrate_until)
    )
    return revenue.calibrate(
        orders, current_figures(store), store.rules, store.settings, covered_only=True
    )


def reconcile_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reconcile: bool = True,
) -> DataFrame:
    """Recompute each order's reported revenue from its raw amount and rebuild the adjustment ledger.

    ``reconcile=False`` disables all automatic adjustment layers; use the settings to toggle them individually.
    """
    with Store(spark, data_dir, out_dir) as store:
        if not reconcile:
            store.settings = store.settings.without_reconciliation()
        restated_df = restate_revenue(store, whole=True)
        restate_ledger(store, whole=True)
    return restated_df.select(*revenue.REVENUE_COLUMNS)


def reported_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every order with its attribution, reported amounts, and the ratio used to scale its lines."""
    store = Store(spark, data_dir, out_dir)
    dimensions = (
        "source",
        "channel",
        "team",
        "owner",
        "payment_method",
        "is_cancelled",
    )
    amounts = (
        "raw_inc_vat",
        "reported_inc_vat",
        "reported_ex_vat",
        "total_delta",
        "total_ratio",
        "bucket_used",
    )
    orders = revenue.with_undated_orders(
        get_reported_revenue(store, *dimensions),
        get_current_orders(store),
        "order_id",
        "order_date",
        *dimensions,
        *amounts,
    )
    return orders.fillna(1.0, ["total_ratio"])


def figures_in_force(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the effective targets, settlements, factors and overrides after all reissues and corrections."""
    return current_figures(Store(spark, data_dir, out_dir))


def settle_marketplace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace marketplace order amounts with the platform payout, falling back to a monthly factor."""
    store = Store(spark, data_dir, out_dir)
    return revenue.apply_settlements(
        get_current_orders(store), current_figures(store), store.settings
    )


def assign_report_buckets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each order to a finance report channel. Unmatched orders go to the one with the largest shortfall."""
    assigned_df = _build_calibration(Store(spark, data_dir, out_dir)).placed_orders()
    return assigned_df.selectExpr(
        "order_id",
        "order_date",
        "settled AS amount",
        "bucket_raw",
        "bucket_used",
        "pooled",
    )


def calibrate_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale orders to match the target for each day and channel. Also write ``orphan_targets`` and ``large_moves``."""
    with Store(spark, data_dir, out_dir) as store:
        calibration = _build_calibration(store)
        scaled_df = calibration.scaled_orders()
        orphan_buckets = calibration.buckets().where("orphan")
        summary, *_ = store.write_all(
            daily_calibration=calibration.summary(scaled_df),
            orphan_targets=orphan_buckets.select(
                "order_date", bucket_name("bucket_no").alias("bucket"), "target"
            ),
            large_moves=scaled_df.where(LARGE_MOVE).select(
                "order_id", "order_date", "bucket_used", "settled", "calibrated"
            ),
        )
    return summary


def calibrate_guarded(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ratio_cap: float = 5.0,
) -> DataFrame:
    """Calibrate partially loaded history, preserving settled amounts and writing outliers to ``capped_buckets``."""
    with Store(spark, data_dir, out_dir) as store:
        store.settings = replace(
            store.settings, ratio_cap=ratio_cap, keep_settled_amounts=True
        )
        calibration = _build_calibration(store)
        capped_df = calibration.buckets().where("capped")
        store.write(
            "capped_buckets",
            capped_df.select(
                "order_date",
                bucket_name("bucket_no").alias("bucket"),
                "sales",
                "target",
                "ratio",
            ),
        )
    return calibration.scaled_orders().selectExpr(
        "order_id",
        "bucket_used",
        "settled AS amount_before",
        "ratio",
        "outcome",
        "calibrated AS amount_after",
    )


def adjustment_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the revenue audit trail: one entry per adjustment to an order's amount, with its source reference."""
    with Store(spark, data_dir, out_dir) as store:
        return store.write(
            "revenue_ledger", revenue.build_ledger(get_reported_revenue(store))
        ).drop("order_date")


def adjustments_by_rule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank revenue rules by the magnitude of their total adjustment."""
    return revenue.by_rule(
        revenue.build_ledger(get_reported_revenue(Store(spark, data_dir, out_dir)))
    )


def monthly_revenue_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare raw revenue, reported revenue and the finance report by month."""
    store = Store(spark, data_dir, out_dir)
    return audits.monthly_audit(
        get_reported_revenue(store, "data_state"), current_figures(store)
    )


def daily_target_variance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the daily variance between reported revenue and the finance total."""
    store = Store(spark, data_dir, out_dir)
    return audits.daily_variance(get_reported_revenue(store), current_figures(store))


def bucket_target_variance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the variance between reported revenue and target by month and finance channel."""
    store = Store(spark, data_dir, out_dir)
    return audits.bucket_variance(get_reported_revenue(store), current_figures(store))


def order_trace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trace each order's reported amount to its source and the adjustments applied to it."""
    store = Store(spark, data_dir, out_dir)
    return audits.trace(
        get_reported_revenue(store, "source", "loaded_from"), get_current_orders(store)
    )


def revenue_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    subject: str | None = None,
    by_channel: bool = False,
) -> DataFrame:
    """Return a read-only revenue drill-down for all months, one month (``yyyy-MM``) by day, or one order id.

    Once files have been loaded, an order's report includes its latest source row and the number of files containing it.
    """
    if subject is None:
        return (bucket_target_variance if by_channel else monthly_revenue_audit)(
            spark, data_dir, out_dir
        )
    store = Store(spark, data_dir, out_dir)
    if not re.fullmatch(r"[1-9]\d{3}-(0[1-9]|1[0-2])", subject):
        order_filter = F.col("order_id") == subject
        order_df = get_current_orders(store).where(order_filter)
        day_revenue = get_reported_revenue(
            store, "source", "loaded_from", days=collect_distinct_days(order_df)
        )
        trace_df = audits.trace(day_revenue.where(order_filter), order_df)
        if not store.has_written("source_lineage"):
            return trace_df
        return trace_df.join(
            merge.summarize_provenance(
                store.table("source_lineage").where(order_filter)
            ),
            "order_id",
            "left",
        )
    start = date.fromisoformat(f"{subject}-01")
    month_revenue = get_reported_revenue(
        store,
        days=days_between(
            start, start.replace(day=monthrange(start.year, start.month)[1])
        ),
    )
    if by_channel:
        return audits.bucket_variance(month_revenue, current_figures(store)).where(
            F.col("month") == subject
        )
    return audits.daily_variance(month_revenue, current_figures(store))
