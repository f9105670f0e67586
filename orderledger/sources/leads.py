"""Lead re-exports: one sheet of orders and one of order lines, each with both original and adjusted amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.functions.dates import with_order_timestamp
from orderledger.functions.money import (
    round_to_money,
    parse_decimal,
    to_money,
    number,
    with_vat,
)
from orderledger.functions.text import (
    prevent_pushdown,
    fill_null,
    normalize_whitespace,
    null_if_masked,
)
from orderledger.operators.groups import join_lookup
from orderledger.sources.feed import accepted, parsed_rows
from orderledger.sources.sheets import SheetFeed, sheet_position

_LEAD_FIELDS = (
    "lead_value",
    "orig_value",
    "source",
    "intro",
    "staff",
    "name",
    "phone",
    "address",
)


class LeadsFeed(SheetFeed):
    """Feed for lead re-exports. Unlike in other feeds, the source amounts exclude VAT."""

    layouts = ("leads", "lead_lines")

    def entries(self) -> DataFrame:
        """Return one row per lead in each file, with its pre-adjustment amount, and one per rejected record."""
        line_totals = self._line_records.groupBy("batch_id", "order_id").agg(
            F.count("*").alias("item_count"),
            F.sum("amount_ex_vat").alias("lines_ex_vat"),
        )
        leads = join_lookup(
            self._leads, line_totals, ["batch_id", "order_id"], "left"
        ).withColumns(
            {
                "original": parse_decimal("orig_value"),
                "shown": fill_null(parse_decimal("lead_value"), 0),
            }
        )
        base_amount = F.ifnull("original", "shown")
        return leads.select(
            F.lit("leads").alias("feed"),
            "batch_id",
            "sheet_no",
            "outcome",
            "order_id",
            "order_ts",
            F.expr("row_no AS source_row"),
            F.expr("order_id AS source_key"),
            fill_null(normalize_whitespace("source"), "legacy").alias("source"),
            "order_date",
            round_to_money(base_amount).alias("amount_ex_vat"),
            with_vat(base_amount, self.settings.vat_factor).alias("amount_inc_vat"),
            (round_to_money(base_amount) == 0).alias("is_free"),
            F.expr("coalesce(abs(original - shown) > 0.005, false) AS was_adjusted"),
            F.expr("CAST(coalesce(item_count, 0) AS INT) AS item_count"),
            to_money("lines_ex_vat").alias("lines_ex_vat"),
            normalize_whitespace("staff").alias("staff"),
            normalize_whitespace("intro").alias("lead_intro"),
            normalize_whitespace(null_if_masked("name")).alias("name_raw"),
            normalize_whitespace(null_if_masked("phone")).alias("phone"),
            normalize_whitespace(null_if_masked("address")).alias("address"),
            F.expr("nvl2(original, 'orig_value', 'lead_value') AS raw_field"),
            F.expr(
                "map('orig_value', orig_value, 'lead_value', lead_value) AS raw_values"
            ),
        )

    def lines(self) -> DataFrame:
        """Return the product lines of accepted leads, with their pre-adjustment amounts."""
        accepted_keys = accepted(self._leads).select("batch_id", "order_id")
        lines = join_lookup(
            self._line_records, accepted_keys, ["batch_id", "order_id"], "left_semi"
        )
        numbered = self.groups_in_file(lines, ["order_id"], ["position"]).number(
            lines, "line_seq"
        )
        return self.with_products(numbered).select(
            F.lit("leads").alias("feed"),
            "batch_id",
            "order_id",
            "sku",
            "product",
            "product_raw",
            "qty",
            "amount_ex_vat",
            "amount_inc_vat",
            F.expr("CAST(line_seq AS INT) AS line_seq"),
            F.expr("CAST(0 AS DECIMAL(18,2)) AS discount"),
        )

    @parsed_rows
    def _leads(self) -> DataFrame:
        """Leads deduplicated by file and ID, keeping the last valid record. Rejected records are not deduplicated."""
        records = self.records(
            ["lead_id", "purchase_date", "created_at", *_LEAD_FIELDS], "leads"
        )
        with_timestamp = with_order_timestamp(
            records, self.settings.order_day_start_hour, "purchase_date", "created_at"
        ).withColumns(
            {"order_id": normalize_whitespace("lead_id"), "position": sheet_position()}
        )
        outcome_sql = "CASE WHEN order_id IS NULL THEN 'no_key' WHEN order_ts IS NULL THEN 'no_date' ELSE 'accepted' END"
        with_outcome = with_timestamp.withColumn(
            "outcome", prevent_pushdown(F.expr(outcome_sql))
        )
        grouped = with_outcome.groupBy(
            "batch_id",
            "order_id",
            "outcome",
            F.expr("IF(outcome = 'accepted', NULL, position)"),
        )
        value_columns = ("sheet_no", "row_no", "order_ts", "order_date", *_LEAD_FIELDS)
        return grouped.agg(
            *[F.max_by(name, "position").alias(name) for name in value_columns]
        )

    @parsed_rows
    def _line_records(self) -> DataFrame:
        records = self.records(
            ["lead_id", "line_value", "orig_value", "sku", "product", "qty"],
            "lead_lines",
        )
        with_base_amount = records.where("lead_id IS NOT NULL").withColumn(
            "base", F.coalesce(number("orig_value"), number("line_value"), F.lit(0.0))
        )
        return with_base_amount.select(
            "batch_id",
            normalize_whitespace("lead_id").alias("order_id"),
            sheet_position().alias("position"),
            normalize_whitespace("sku").alias("sku"),
            normalize_whitespace("product").alias("product"),
            number("qty").alias("qty"),
            round_to_money("base").alias("amount_ex_vat"),
            with_vat("base", self.settings.vat_factor).alias("amount_inc_vat"),
        )
