"""Reader for chat system exports: one row per order line, with order-level fields on each order's first row only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.dates import with_order_timestamp
from orderledger.functions.money import (
    round_to_money,
    parse_decimal,
    to_money,
    number,
    zero_if_null,
    round_to_long,
    with_vat,
    exclude_vat,
)
from orderledger.functions.text import cell, has_value, fill_null, add_prefix
from orderledger.operators.allocation import (
    add_remainder_to_last_line,
    prorate_or_default,
    with_line_weights,
)
from orderledger.operators.groups import forward_fill
from orderledger.sources.feed import (
    Feed,
    external_ids,
    first_row_aggs,
    named,
    parsed_rows,
)

_AMOUNT_COLUMNS = ("total", "list_value", "net", "cod")
_CONTACT_COLUMNS = (
    "staff",
    "source",
    "recipient",
    "phone",
    "address",
    "province",
    "postcode",
)
# Raw columns that are no longer needed after parsing.
_CONSUMED_COLUMNS = (
    "file_name",
    "status",
    "confirmed_date",
    "confirmed_time",
    "created_date",
    "created_time",
    "discount",
    "qty",
    "price",
    "unit_price",
)

# A non-blank ``net`` <= 0 means cash on delivery or free; only a blank one falls back to list value or price.
_AMOUNT_SOURCE_SQL = """
    CASE WHEN net_n > 0 THEN 'net' WHEN has_net OR cod_n > 0 THEN 'cod'
         WHEN list_value_n + shipping > 0 THEN 'list_value' ELSE 'price' END"""
_STATED_AMOUNT_SQL = """
    CASE raw_field WHEN 'net' THEN net_n + shipping WHEN 'cod' THEN greatest(cod_n, 0)
                   WHEN 'list_value' THEN list_value_n + shipping END"""
_OUTCOME_SQL = """
    CASE WHEN NOT is_line THEN 'no_product' WHEN order_no IS NULL THEN 'no_key' WHEN cancelled THEN 'cancelled'
         WHEN order_ts IS NULL THEN 'no_date' ELSE 'accepted' END"""


def concat_date_time(event: str) -> Column:
    """Concatenate the date and time columns of the ``confirmed`` or ``created`` event into a timestamp string."""
    return F.when(
        has_value(f"{event}_date"),
        F.concat_ws(" ", f"{event}_date", cell(f"{event}_time")),
    )


def lead_intro() -> Column:
    """Format a chat row's channel and payment method as other feeds do, e.g. ``Facebook : Page, COD``."""
    channel = F.regexp_replace(cell("source"), r"^([^/]*?) ?/ ?", "$1 : ")
    return F.concat_ws(
        ", ", channel, F.when(number("cod") > 0, "COD").otherwise("transfer")
    )


class ChatFeed(Feed):
    table = "chat_rows"

    def entries(self) -> DataFrame:
        """Return one row per file and order, with the amount actually collected, plus one per rejected row."""
        rejected_row_no = F.expr("IF(is_line AND order_no IS NOT NULL, NULL, row_no)")
        first_row_cols = [
            "is_line",
            "order_ts",
            "order_date",
            "cancelled",
            "shipping",
            "raw_field",
            "stated",
            "is_free",
        ]
        orders_df = self._keyed_rows.groupBy(
            "batch_id", "order_no", rejected_row_no
        ).agg(
            *named(
                first_row_aggs(
                    [*first_row_cols, *_AMOUNT_COLUMNS, *_CONTACT_COLUMNS], "row_no"
                )
            ),
            F.min("row_no").alias("source_row"),
            F.sum("price_n").alias("lines_price"),
            F.count("*").alias("row_count"),
            F.expr("count_if(sku IS NULL) AS rows_without_sku"),
        )
        return self._priced(orders_df).select(
            F.lit("chat").alias("feed"),
            "batch_id",
            F.lit(1).alias("sheet_no"),
            "source_row",
            F.expr("order_no AS source_key"),
            F.expr(_OUTCOME_SQL).alias("outcome"),
            "order_id",
            F.lit("chat").alias("source"),
            "order_ts",
            "order_date",
            "shipping",
            "amount_inc_vat",
            "amount_ex_vat",
            "is_free",
            "row_count",
            "rows_without_sku",
            "raw_field",
            F.expr("CAST(row_count AS INT) AS item_count"),
            F.expr(
                "map('total', total, 'list_value', list_value, 'net', net, 'cod', cod) AS raw_values"
            ),
            lead_intro().alias("lead_intro"),
            cell("recipient").alias("name_raw"),
            *[
                cell(name).alias(name)
                for name in ("staff", "phone", "address", "province", "postcode")
            ],
            external_ids((F.lit("chat"), "order_no")).alias("external_ids"),
        )

    def lines(self) -> DataFrame:
        """Return the lines of accepted orders, with each order's amount and discount prorated across them.

        Shipping lines are filtered out after allocation, so ``line_seq`` may have gaps.
        """
        vat_factor = self.settings.vat_factor
        first_row_cols = ["order_ts", "cancelled", "stated", "discount_n"]
        rows_df = self._keyed_rows.where("is_line AND order_no IS NOT NULL").select(
            "batch_id",
            "order_no",
            "row_no",
            "sku",
            "product",
            "price_n",
            "qty_n",
            "unit_price_n",
            *first_row_cols,
        )
        order_groups = self.groups_in_file(rows_df, ["order_no"], ["row_no"])
        lines_df = order_groups.with_totals(
            rows_df,
            lines_price=F.sum("price_n"),
            **first_row_aggs(first_row_cols, "row_no"),
        )
        weight = F.expr(
            "IF(price_n > 0, CAST(price_n AS DOUBLE), unit_price_n * IF(qty_n = 0, 1, qty_n))"
        )
        weighted_df = with_line_weights(
            lines_df.where("NOT cancelled AND order_ts IS NOT NULL"),
            order_groups,
            weight=weight,
        )
        priced_df = self._priced(weighted_df).withColumn(
            "order_discount", exclude_vat("discount_n", vat_factor)
        )
        prorated_df = priced_df.withColumnRenamed(
            "amount_ex_vat", "order_ex_vat"
        ).withColumns(
            {
                "amount_ex_vat": prorate_or_default(
                    "order_ex_vat", "weight", to_money(F.lit(0))
                ),
                "discount": prorate_or_default(
                    "order_discount", "weight", to_money(F.lit(0))
                ),
            }
        )
        allocated_df = add_remainder_to_last_line(
            prorated_df,
            order_groups,
            amount_ex_vat="order_ex_vat",
            discount="order_discount",
        )
        product_lines_df = self.with_products(allocated_df).where(
            ~self.rules.fits("shipping", "product_raw")
        )
        return product_lines_df.select(
            F.lit("chat").alias("feed"),
            "batch_id",
            "order_id",
            "line_seq",
            "sku",
            "product",
            "product_raw",
            fill_null(F.nullifzero(round_to_long("qty_n")), 1).alias("qty"),
            F.expr("IF(discount < 0, 0, discount) AS discount"),
            "amount_ex_vat",
            with_vat("amount_ex_vat", vat_factor).alias("amount_inc_vat"),
        )

    @parsed_rows
    def _keyed_rows(self) -> DataFrame:
        """Parse the raw rows and forward-fill ``order_no`` within each file."""
        timestamp_candidates = concat_date_time("confirmed"), concat_date_time(
            "created"
        )
        timestamped_df = with_order_timestamp(
            self.rows, self.settings.order_day_start_hour, *timestamp_candidates
        )
        parsed_df = timestamped_df.withColumns(
            {
                **{name: cell(name) for name in ("order_no", "sku", "product")},
                **{
                    f"{name}_n": zero_if_null(parse_decimal(name))
                    for name in (*_AMOUNT_COLUMNS, "price")
                },
                **{
                    f"{name}_n": zero_if_null(number(name))
                    for name in ("discount", "qty", "unit_price")
                },
                "has_net": fill_null(has_value("net"), False),
                "cancelled": self.rules.fits("chat_cancel", "status"),
            }
        )
        shipping = F.when(
            F.expr("list_value_n > 0 AND total_n > list_value_n"),
            round_to_money(F.expr("total_n - list_value_n")),
        )
        enriched_df = parsed_df.withColumn("shipping", to_money(shipping)).selectExpr(
            "*",
            f"{_AMOUNT_SOURCE_SQL} AS raw_field",
            f"{_STATED_AMOUNT_SQL} AS stated",
            "has_net AND net_n <= 0 AND cod_n <= 0 AS is_free",
            "sku IS NOT NULL OR product IS NOT NULL AS is_line",
        )
        return forward_fill(
            enriched_df.drop(*_CONSUMED_COLUMNS),
            "order_no",
            "batch_id",
            "row_no",
            split=self.has_large_file,
        )

    def _priced(self, orders_df: DataFrame) -> DataFrame:
        gross_df = orders_df.withColumns(
            {
                "order_id": add_prefix("PK-", "order_no"),
                "amount_inc_vat": round_to_money(F.ifnull("stated", "lines_price")),
            }
        )
        return gross_df.withColumn(
            "amount_ex_vat", exclude_vat("amount_inc_vat", self.settings.vat_factor)
        )
