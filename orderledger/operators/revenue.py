"""Derive reported revenue from raw order amounts through four adjustment layers, each with an audit trail.

1. The actual marketplace settlement.
2. The platform's monthly factor, as a fallback when there is no settlement.
3. Calibration to finance's daily targets.
4. Manual amounts: the amount from a cancellation list, then an override.

Raw amounts are never overwritten; everything here is derived and can be rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.functions.dates import date_literal, format_month
from orderledger.functions.money import (
    round_to_money,
    to_money,
    sum_money,
    ratio,
    exclude_vat,
)
from orderledger.functions.text import (
    prevent_pushdown,
    null_if_empty,
    normalize_whitespace,
)
from orderledger.operators.calibration import IS_RAW_SQL, Calibration, with_raw_buckets
from orderledger.operators.groups import broadcast_if_small
from orderledger.rules import RuleBook
from orderledger.settings import DAY_TOTAL, Settings

REVENUE_COLUMNS = (
    "order_id",
    "order_date",
    "raw_inc_vat",
    "reported_inc_vat",
    "reported_ex_vat",
    "total_delta",
    "total_ratio",
    "rules_applied",
    "n_adjustments",
    "is_locked",
    "bucket_used",
)
_ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "amount_inc_vat",
    "data_state",
    "source_channel",
    "lead_intro",
    "channel",
    "external_ids",
)


class _LedgerStep(NamedTuple):
    """SQL expressions that define one adjustment step's ledger entry, evaluated on the output of ``reconcile``."""

    applies: str
    rule: str
    layer: str
    amount_before: str
    amount_after: str
    source_kind: str
    source_ref: str


_LEDGER_STEPS = (
    _LedgerStep(
        applies="settled != raw_inc_vat",
        rule="settle_rule",
        layer="IF(settle_rule = 'mkp_settled', 1, 2)",
        amount_before="raw_inc_vat",
        amount_after="settled",
        source_kind="'platform_report'",
        source_ref="settle_ref",
    ),
    _LedgerStep(
        applies="calibrated != settled",
        rule="'daily_calibration'",
        layer="3",
        amount_before="settled",
        amount_after="calibrated",
        source_kind="'sales_report'",
        source_ref="concat(order_date, '|', bucket_used)",
    ),
    _LedgerStep(
        applies="listed != calibrated",
        rule="'manual_cancel_amount'",
        layer="4",
        amount_before="calibrated",
        amount_after="listed",
        source_kind="'cancel_file'",
        source_ref="cancel_file",
    ),
    _LedgerStep(
        applies="override IS NOT NULL",
        rule="'manual_override'",
        layer="4",
        amount_before="coalesce(listed, calibrated)",
        amount_after="override",
        source_kind="'operator'",
        source_ref="CAST(NULL AS STRING)",
    ),
)


def current_figures(inputs: DataFrame) -> DataFrame:
    """Return the latest valid figure for each kind and ref (and date, for targets).

    Figures are ordered by ``input_id``. A target from a workbook has an id from a separate sequence, so it sorts
    immediately after its ``after_input_id``. A later correction therefore wins regardless of its ingestion path.
    """
    valid_inputs = inputs.where(
        "amount IS NOT NULL AND (kind != 'target' OR report_date IS NOT NULL)"
    )
    load_order = F.expr("coalesce(after_input_id + 0.5, input_id)")
    return valid_inputs.groupBy(
        "kind", "ref", F.expr("IF(kind = 'target', report_date, NULL) AS report_date")
    ).agg(
        *(
            F.max_by(name, load_order).alias(name)
            for name in ("input_id", "amount", "after_input_id")
        )
    )


def day_totals(figures: DataFrame) -> DataFrame:
    """Return finance's total for each day, as ``order_date`` and ``target``."""
    totals = figures.where(f"kind = 'target' AND ref = '{DAY_TOTAL}'")
    return totals.selectExpr("report_date AS order_date", "amount AS target")


def _platform() -> Column:
    return F.ifnull(
        null_if_empty(normalize_whitespace("source_channel")),
        normalize_whitespace("channel"),
    )


def _is_settlement_eligible(settings: Settings) -> Column:
    in_period = F.lit(settings.use_settlements) & (
        F.col("order_date") <= date_literal(settings.settle_until)
    )
    return in_period & F.expr(f"{IS_RAW_SQL} AND amount_inc_vat > 0")


def _lookup_keys() -> list[Column]:
    """Return an order's join keys: ``refs`` for its settlement and ``factor_ref`` for its ``platform`` and month."""
    refs_sql = """array_append(coalesce(external_ids.external_id, array()),
                           IF(startswith(order_id, 'MKP-'), substr(order_id, 5), order_id)) AS refs"""
    return [
        F.expr(refs_sql),
        F.concat("platform", F.lit("|"), format_month("order_date")).alias(
            "factor_ref"
        ),
    ]


def get_settlement_candidates(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return orders eligible for marketplace settlement, with their ``refs`` and ``factor_ref`` join keys."""
    eligible = orders.where(_is_settlement_eligible(settings)).withColumn(
        "platform", prevent_pushdown(_platform())
    )
    return eligible.where(F.col("platform").isin(*settings.settled_platforms)).select(
        "order_id",
        "order_date",
        "platform",
        F.expr("amount_inc_vat AS amount_before"),
        *_lookup_keys(),
    )


def get_figure_lookup_keys(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``order_date``, ``kind`` and ``ref`` of every non-target figure that a dated order depends on."""
    dated_orders = orders.where("order_date IS NOT NULL").withColumn(
        "platform", _platform()
    )
    is_candidate = _is_settlement_eligible(settings) & F.col("platform").isin(
        *settings.settled_platforms
    )
    keys_by_kind = dated_orders.select(
        "order_id", "order_date", is_candidate.alias("settles"), *_lookup_keys()
    ).selectExpr(
        "order_date",
        """stack(3, 'override', array(order_id), 'settlement', IF(settles, refs, NULL),
                    'factor', IF(settles, array(factor_ref), NULL)) AS (kind, keys)""",
    )
    return keys_by_kind.selectExpr("order_date", "kind", "explode(keys) AS ref")


def get_target_dates(figures: DataFrame) -> DataFrame:
    """Return the ``order_date`` of each target in ``figures``."""
    return figures.where("kind = 'target'").selectExpr("report_date AS order_date")


def get_affected_dates(
    orders: DataFrame, figures: DataFrame, settings: Settings
) -> DataFrame:
    """Return every ``order_date`` that the given stored figures can affect. Dates are independent of each other.

    Targets carry their own date. Other figures require one scan of the orders, which is skipped if there are none.
    """
    target_dates = get_target_dates(figures)
    non_target_figures = figures.where("kind != 'target'")
    if non_target_figures.isEmpty():
        return target_dates
    lookup_keys = get_figure_lookup_keys(orders, settings)
    return target_dates.union(
        lookup_keys.join(
            broadcast_if_small(non_target_figures), ["kind", "ref"], "left_semi"
        ).select("order_date")
    )


def apply_settlements(
    orders: DataFrame, figures: DataFrame, settings: Settings
) -> DataFrame:
    """Apply layers 1 and 2, returning one row per eligible order. The first ref with a settlement takes precedence."""
    settlements = figures.where("kind = 'settlement'").selectExpr(
        "ref", "amount AS paid"
    )
    # Small enough to broadcast: one row per platform and calendar month.
    factors = F.broadcast(
        figures.where(r"kind = 'factor' AND ref RLIKE r'\|\d{4}-\d\d$'")
        .where(F.expr("left(ref, length(ref) - 8)").isin(*settings.settled_platforms))
        .selectExpr("ref AS factor_ref", "double(amount) AS factor")
    )
    group_keys = ["order_id", "platform", "amount_before", "factor_ref"]
    order_refs = get_settlement_candidates(orders, settings).selectExpr(
        *group_keys, "posexplode_outer(refs) AS (place, ref)"
    )
    first_matches = (
        order_refs.where("ref IS NOT NULL")
        .join(settlements, "ref", "left")
        .groupBy(*group_keys)
        .agg(F.expr("min_by(struct(ref, paid), nvl2(paid, place, NULL)) AS first"))
    )
    is_settled = F.expr("first.paid > 0")
    estimated_amount = F.ifnull(
        round_to_money(F.expr("amount_before * factor")), "amount_before"
    )
    return first_matches.join(factors, "factor_ref", "left").select(
        "order_id",
        "platform",
        "amount_before",
        F.when(is_settled, F.col("first.paid"))
        .otherwise(estimated_amount)
        .alias("amount_after"),
        F.expr(
            "IF(first.paid > 0, 'mkp_settled', nvl2(factor, 'mkp_factor', NULL)) AS rule"
        ),
        F.expr("IF(first.paid > 0, first.ref, nvl2(factor, factor_ref, NULL)) AS ref"),
    )


def get_stated_cancel_amounts(register: DataFrame) -> DataFrame:
    """Return matched manual cancellation notices with a positive amount. No other cancellations affect revenue."""
    notices_with_amount = register.where(
        "source = 'manual' AND cancel_gross > 0 AND order_id IS NOT NULL"
    )
    return notices_with_amount.select(
        "order_id", "cancel_key", "cancel_gross", "file_name"
    )


def _with_manual_amounts(
    orders: DataFrame, figures: DataFrame, register: DataFrame, settings: Settings
) -> DataFrame:
    """Add the layer 4 inputs: the ``listed`` cancellation amount, its ``cancel_file``, and the ``override``."""
    cancel_amounts = (
        get_stated_cancel_amounts(register)
        .where(F.lit(settings.use_cancel_amounts))
        .groupBy("order_id")
        .agg(
            F.max_by("cancel_gross", "cancel_key").alias("listed"),
            F.max_by("file_name", "cancel_key").alias("cancel_file"),
        )
    )
    overrides = figures.where("kind = 'override'").selectExpr(
        "ref AS order_id", "amount AS override"
    )
    return orders.join(cancel_amounts, "order_id", "left").join(
        overrides, "order_id", "left"
    )


def calibrate(
    orders: DataFrame,
    figures: DataFrame,
    rules: RuleBook,
    settings: Settings,
    *,
    register: DataFrame | None = None,
    carry: Sequence[str] = (),
    covered_only: bool = False,
) -> Calibration:
    """Apply settlements to dated orders and plan their calibration. ``carry`` lists order columns to pass through.

    If ``register`` is given, manual amounts are joined here too, so that all joins on order id share one shuffle of
    the orders. The result is checkpointed because calibration makes two passes over it.
    """
    dated_orders = orders.select(*dict.fromkeys([*_ORDER_COLUMNS, *carry])).where(
        "order_date IS NOT NULL"
    )
    settled_amounts = apply_settlements(dated_orders, figures, settings).selectExpr(
        "order_id", "amount_after", "rule AS settle_rule", "ref AS settle_ref"
    )
    bucketed = with_raw_buckets(dated_orders, figures, rules, settings).select(
        *dict.fromkeys(
            [
                "order_id",
                "order_date",
                *carry,
                "bucket_raw",
                "bucket_no",
                "pooled",
                "targets",
            ]
        ),
        to_money("amount_inc_vat").alias("raw_inc_vat"),
    )
    prepared = bucketed.join(settled_amounts, "order_id", "left").selectExpr(
        "* EXCEPT (amount_after)",
        "coalesce(amount_after, raw_inc_vat) AS settled",
        "settle_rule IS NOT NULL AS is_locked",
    )
    if covered_only:
        prepared = prepared.where("pooled IS NOT NULL")
    if register is not None:
        prepared = _with_manual_amounts(prepared, figures, register, settings)
    return Calibration(scratch.checkpoint(prepared), settings)


def reconcile(
    orders: DataFrame,
    figures: DataFrame,
    register: DataFrame,
    rules: RuleBook,
    settings: Settings,
    *,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per dated order: ``REVENUE_COLUMNS``, the amount after each layer, and the ``carry`` columns."""
    scaled = calibrate(
        orders, figures, rules, settings, register=register, carry=carry
    ).scaled_orders()
    applied_rules_sql = ", ".join(
        f"IF({step.applies}, {step.rule}, NULL)" for step in _LEDGER_STEPS
    )
    adjustment_count_sql = " + ".join(
        f"IF({step.applies}, 1, 0)" for step in _LEDGER_STEPS
    )
    reported = scaled.selectExpr(
        "*",
        "coalesce(override, listed, calibrated) AS reported_inc_vat",
        "CAST(reported_inc_vat - raw_inc_vat AS DECIMAL(18,2)) AS total_delta",
        f"concat_ws('>', {applied_rules_sql}) AS rules_applied",
        f"{adjustment_count_sql} AS n_adjustments",
    )
    return reported.withColumns(
        {
            "reported_ex_vat": exclude_vat("reported_inc_vat", settings.vat_factor),
            "total_ratio": ratio("reported_inc_vat", "raw_inc_vat"),
        }
    )


def with_undated_orders(
    revenue: DataFrame, orders: DataFrame, *columns: str
) -> DataFrame:
    """Return ``columns`` for all orders. Undated orders are never reconciled, so they report their raw amounts."""
    raw_amount = to_money("amount_inc_vat")
    unadjusted_columns = {
        "raw_inc_vat": raw_amount,
        "reported_inc_vat": raw_amount,
        "reported_ex_vat": to_money("amount_ex_vat"),
        "total_delta": to_money(F.lit(0)),
    }
    undated_orders = orders.where("order_date IS NULL").withColumns(unadjusted_columns)
    available_columns = [name for name in columns if name in undated_orders.columns]
    return revenue.select(*columns).unionByName(
        undated_orders.select(available_columns), allowMissingColumns=True
    )


def build_ledger(revenue: DataFrame) -> DataFrame:
    """Build one ledger entry per order and applied step. An order's deltas sum exactly to reported minus raw."""
    stack_args = ", ".join(expr for step in _LEDGER_STEPS for expr in step)
    column_names = ", ".join(_LedgerStep._fields)
    entries = revenue.selectExpr(
        "order_id",
        "order_date",
        f"stack({len(_LEDGER_STEPS)}, {stack_args}) AS ({column_names})",
    )
    return entries.where("applies").selectExpr(
        "order_id",
        "rule",
        "layer",
        "amount_before",
        "amount_after",
        "CAST(amount_after - amount_before AS DECIMAL(18,2)) AS delta",
        "try_divide(double(amount_after), double(amount_before)) AS ratio",
        "source_kind",
        "source_ref",
        "order_date",
    )


def with_audit_trail(revenue: DataFrame) -> DataFrame:
    """Add ``trail``: the order's ledger entries as one line of text, such as ``daily_calibration 300.00>408.16``."""
    entry_exprs = (
        f"IF({step.applies}, concat({step.rule}, ' ', {step.amount_before}, '>', {step.amount_after}), NULL)"
        for step in _LEDGER_STEPS
    )
    return revenue.withColumn(
        "trail", F.expr(f"concat_ws('; ', {', '.join(entry_exprs)})")
    )


def by_rule(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger by rule and rank the rules by absolute net delta, largest first."""
    totals = ledger.groupBy("rule", "source_kind").agg(
        F.count("*").alias("orders"),
        sum_money("delta").alias("total_delta"),
        F.min("order_date").alias("date_from"),
        F.max("order_date").alias("date_to"),
    )
    # There are only five rules, so rank them by sorting a single array.
    ranked = totals.agg(
        F.expr(
            "sort_array(collect_list(struct(-abs(total_delta) AS size, *))) AS rules"
        )
    )
    return ranked.selectExpr("posexplode(rules) AS (place, it)").selectExpr(
        "it.rule",
        "place + 1 AS position",
        "it.source_kind",
        "it.orders",
        "it.total_delta",
        "it.date_from",
        "it.date_to",
    )
