"""Exports from the legacy shop system, where order-level values may appear on any of an order's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.dates import with_order_timestamp
from orderledger.functions.money import round_to_money, number, with_vat
from orderledger.functions.text import (
    prevent_pushdown,
    add_prefix,
    normalize_whitespace,
)
from orderledger.operators.allocation import (
    add_remainder_to_last_line,
    prorate_or_default,
    with_line_weights,
)
from orderledger.sources.feed import accepted, external_ids, named, parsed_rows
from orderledger.sources.sheets import SheetFeed, sheet_position

_ORDER_TEXT_FIELDS = (
    "status",
    "order_date",
    "paid_date",
    "channel",
    "staff",
    "payment",
    "name",
    "phone",
    "address",
)
_ORDER_AMOUNT_FIELDS = ("pre_tax", "grand_total", "order_total")
_LINE_TEXT_FIELDS = ("sku", "product")
_LINE_NUMERIC_FIELDS = ("qty", "unit_price", "line_total")


def _first_value_aggs() -> dict[str, Column]:
    """Build aggregates that take the first non-null value of each order field, in sheet order."""
    return {
        name: F.expr(f"min_by({name}, IF({name} IS NULL, NULL, position))")
        for name in (*_ORDER_TEXT_FIELDS, *_ORDER_AMOUNT_FIELDS)
    }


class LegacyFeed(SheetFeed):
    layouts = ("legacy",)

    def entries(self) -> DataFrame:
        """Return one row per order in each file and one per record with no order number. Returns count as sales."""
        orders = self._records.groupBy(
            "batch_id", "order_no", F.expr("IF(order_no IS NULL, position, NULL)")
        ).agg(
            *named(_first_value_aggs()),
            F.min("sheet_no").alias("sheet_no"),
            F.min_by("row_no", "position").alias("source_row"),
            F.count("*").cast("int").alias("item_count"),
        )
        return self._judged(orders).select(
            F.lit("legacy").alias("feed"),
            "batch_id",
            "sheet_no",
            "source_row",
            "outcome",
            "order_id",
            "order_ts",
            "item_count",
            "staff",
            "phone",
            "address",
            F.expr("order_no AS source_key"),
            F.lit("legacy").alias("source"),
            "order_date",
            F.expr("order_ex_vat AS amount_ex_vat"),
            with_vat("base", self.settings.vat_factor).alias("amount_inc_vat"),
            F.expr("order_ex_vat = 0 AS is_free"),
            F.expr("state <=> 'returned' AS returned"),
            F.expr("channel AS source_channel"),
            F.expr("name AS name_raw"),
            F.expr("nullif(concat_ws(', ', channel, payment), '') AS lead_intro"),
            external_ids((F.lit("legacy"), "order_no")).alias("external_ids"),
            F.expr(
                "nvl2(pre_tax, 'pre_tax', nvl2(grand_total, 'grand_total', 'order_total')) AS raw_field"
            ),
            F.expr(
                """CAST(map('pre_tax', pre_tax, 'grand_total', grand_total, 'order_total', order_total)
                        AS MAP<STRING, STRING>) AS raw_values"""
            ),
        )

    def lines(self) -> DataFrame:
        """Return non-shipping product lines with prorated order amounts. Missing SKUs are inferred from the name."""
        records = self._records.where("order_no IS NOT NULL")
        order_groups = self.groups_in_file(records, ["order_no"], ["position"])
        accepted_lines = accepted(
            self._judged(order_groups.with_totals(records, **_first_value_aggs()))
        )
        product_lines = accepted_lines.where(
            F.expr("product IS NOT NULL AND qty > 0")
            & ~self.rules.fits("shipping", "product")
        )
        weight = F.expr(
            "CASE WHEN line_total >= 0 THEN line_total WHEN unit_price >= 0 THEN unit_price * qty ELSE 0 END"
        )
        weighted = with_line_weights(
            product_lines.withColumnRenamed("product", "product_raw"),
            order_groups,
            weight=weight,
        )
        prorated_amount = prorate_or_default(
            "base", "weight", round_to_money(F.expr("base / line_count"))
        )
        allocated = add_remainder_to_last_line(
            weighted.withColumn("amount_ex_vat", prorated_amount),
            order_groups,
            amount_ex_vat="order_ex_vat",
        )
        return self.with_families(
            self.rules.with_labels(allocated, guess=("sku_guess", "product_raw"))
        ).select(
            F.lit("legacy").alias("feed"),
            "batch_id",
            "order_id",
            "line_seq",
            "product",
            "product_raw",
            "qty",
            "amount_ex_vat",
            F.expr("coalesce(sku, guess) AS sku"),
            F.expr("sku IS NULL AND guess IS NOT NULL AS sku_guessed"),
            F.expr("CAST(0 AS DECIMAL(18,2)) AS discount"),
            with_vat("amount_ex_vat", self.settings.vat_factor).alias("amount_inc_vat"),
        )

    @parsed_rows
    def _records(self) -> DataFrame:
        text_fields = ("order_no", *_ORDER_TEXT_FIELDS, *_LINE_TEXT_FIELDS)
        numeric_fields = (*_ORDER_AMOUNT_FIELDS, *_LINE_NUMERIC_FIELDS)
        parsed = self.records([*text_fields, *numeric_fields]).select(
            "batch_id",
            "sheet_no",
            "row_no",
            sheet_position().alias("position"),
            *[normalize_whitespace(name).alias(name) for name in text_fields],
            *[number(name).alias(name) for name in numeric_fields],
        )
        return parsed.withColumn("pre_tax", F.expr("IF(pre_tax > 0, pre_tax, NULL)"))

    def _judged(self, orders: DataFrame) -> DataFrame:
        """Add the order's timestamp, its unrounded amount excluding VAT (``base``) and its outcome."""
        with_timestamp = with_order_timestamp(
            orders, self.settings.order_day_start_hour, "order_date", "paid_date"
        )
        with_base_amount = self.rules.with_labels(
            with_timestamp, state=("legacy_status", "status")
        ).withColumns(
            {
                "order_id": add_prefix("GS-", "order_no"),
                "base": F.ifnull(
                    "pre_tax",
                    F.expr("coalesce(grand_total, order_total, 0)")
                    / self.settings.vat_factor,
                ),
            }
        )
        outcome = F.expr(
            """CASE WHEN order_no IS NULL THEN 'no_key' WHEN state = 'cancelled' THEN 'cancelled'
                    WHEN order_ts IS NULL THEN 'no_date' ELSE 'accepted' END"""
        )
        return with_base_amount.withColumns(
            {
                "order_ex_vat": round_to_money("base"),
                "outcome": prevent_pushdown(outcome),
            }
        )
