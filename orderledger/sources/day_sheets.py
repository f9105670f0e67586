"""Manually entered workbooks: one file per month, one sheet per day, one row per order, and no order numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.contacts import (
    extract_recipient_name,
    extract_phone,
    nullify_deleted_account,
)
from orderledger.functions.dates import BUDDHIST_ERA_OFFSET
from orderledger.functions.money import number, zero_if_null, with_vat, exclude_vat
from orderledger.functions.text import (
    WHITE_SPACE,
    prevent_pushdown,
    extract_first_match,
    matches,
    null_if_empty,
    fill_null,
    normalize_whitespace,
)
from orderledger.operators.allocation import (
    add_remainder_to_last_line,
    prorate,
    with_line_weights,
)
from orderledger.operators.groups import OrderedGroups, join_lookup
from orderledger.settings import Settings
from orderledger.sources.feed import accepted, file_names, parsed_rows
from orderledger.sources.sheets import SheetFeed

_FIELDS = (
    "promo",
    "product",
    "qty",
    "sale",
    "payment",
    "channel",
    "delivery_text",
    "social_name",
    "staff",
)
# Matches a quantity at the end of an item, with an optional unit: pieces, boxes, bottles or jars.
_TRAILING_QTY_PATTERN = r"(?i)\D(\d+) ?(?:pcs?|ชิ้น|กล่อง|ขวด|กระปุก|กป)?\z"
# Sheets have no time of day, so orders get synthetic timestamps one minute apart, starting at this hour.
_OPENING_HOUR = 8

_OUTCOME_SQL = """
    CASE WHEN month IS NULL OR year IS NULL THEN 'no_month_or_year' WHEN order_date IS NULL THEN 'no_date'
         WHEN sale_n < 0 THEN 'negative_sale' WHEN NOT has_goods THEN 'no_product' ELSE 'accepted' END"""


def _split_cell(column_name: str) -> Column:
    """Split a cell on commas and line feeds into non-empty, whitespace-normalized items."""
    return F.array_remove(
        F.transform(
            F.split(fill_null(column_name, ""), r"[,\n]"),
            lambda item: normalize_whitespace(item),
        ),
        "",
    )


def _build_lead_intro() -> Column:
    """Combine the channel, payment and promotion in the format other feeds use, such as ``Line, COD - Tea 2``."""
    return null_if_empty(
        F.concat_ws(
            " - ",
            F.concat_ws(
                ", ", normalize_whitespace("channel"), normalize_whitespace("payment")
            ),
            normalize_whitespace("promo"),
        )
    )


def _parse_recipient(settings: Settings) -> list[Column]:
    """Extract the recipient's name, phone and address from the delivery text and the social media name."""
    return [
        nullify_deleted_account(
            F.ifnull(
                extract_recipient_name("delivery_text"),
                normalize_whitespace("social_name"),
            )
        ).alias("name_raw"),
        extract_phone(
            normalize_whitespace("delivery_text"), strict=settings.strict_country_code
        ).alias("phone"),
        normalize_whitespace("delivery_text").alias("address"),
    ]


class DaySheetFeed(SheetFeed):
    layouts = ("day",)

    def entries(self) -> DataFrame:
        """Return one row per record. Accepted records get an ID and a timestamp derived from their position."""
        orders = self._numbered
        sheet_groups = self.groups_in_file(orders, ["outcome", "sheet_no"], ["row_no"])
        time_offset_sql = f"""make_dt_interval(0, CAST(least(23, {_OPENING_HOUR} + in_sheet DIV 60) AS INT),
                                     CAST(in_sheet % 60 AS INT))"""
        return sheet_groups.number(orders, "in_sheet").select(
            F.lit("day_sheet").alias("feed"),
            "batch_id",
            "sheet_no",
            "outcome",
            "order_id",
            "order_date",
            F.expr("row_no AS source_row"),
            F.expr("sheet_name AS source_key"),
            F.lit("day_sheet").alias("source"),
            F.expr(
                f"CAST(order_date AS TIMESTAMP_NTZ) + {time_offset_sql} AS order_ts"
            ),
            F.expr("order_ex_vat AS amount_ex_vat"),
            with_vat("order_ex_vat", self.settings.vat_factor).alias("amount_inc_vat"),
            F.expr("order_ex_vat = 0 AS is_free"),
            normalize_whitespace("staff").alias("staff"),
            _build_lead_intro().alias("lead_intro"),
            *_parse_recipient(self.settings),
            F.lit("sale").alias("raw_field"),
            F.expr("map('sale', sale, 'promo', promo) AS raw_values"),
        )

    def lines(self) -> DataFrame:
        """Return one line per item in the promotion cell (or else the product cell), prorating amounts by quantity."""
        with_promo_items = accepted(self._numbered).withColumn(
            "promo_pieces", _split_cell("promo")
        )
        with_items = with_promo_items.withColumn(
            "from_promo", F.size("promo_pieces") > 0
        ).withColumn(
            "pieces",
            F.when(F.col("from_promo"), F.col("promo_pieces")).otherwise(
                _split_cell("product")
            ),
        )
        items = with_items.select(
            "batch_id",
            "outcome",
            "order_id",
            "order_ex_vat",
            "from_promo",
            F.when(F.size("pieces") == 1, F.floor(number("qty"))).alias("row_qty"),
            F.posexplode_outer("pieces").alias("piece_no", "product_raw"),
        )
        qty_text = F.ifnull(
            extract_first_match("product_raw", _TRAILING_QTY_PATTERN, 1),
            extract_first_match("product_raw", r"\d+"),
        )
        qty = F.when(
            F.col("from_promo"),
            extract_first_match(qty_text, r"^\d{1,9}\z").cast("bigint"),
        ).otherwise(F.col("row_qty"))
        # An order's lines come from a single cell, so they always fit in one task.
        order_groups = OrderedGroups(["batch_id", "outcome", "order_id"], ["piece_no"])
        weighted = with_line_weights(
            items.withColumn("qty", F.greatest(qty, F.lit(1))),
            order_groups,
            units=F.col("qty"),
        )
        prorated = weighted.withColumn(
            "amount_ex_vat", prorate("order_ex_vat", "units")
        )
        allocated = add_remainder_to_last_line(
            prorated, order_groups, amount_ex_vat="order_ex_vat"
        )
        return self.with_families(
            self.rules.with_labels(allocated, sku=("sku_guess", "product_raw"))
        ).select(
            F.lit("day_sheet").alias("feed"),
            "batch_id",
            "order_id",
            "line_seq",
            "sku",
            "product",
            "product_raw",
            "qty",
            "amount_ex_vat",
            F.expr("CAST(0 AS DECIMAL(18,2)) AS discount"),
            with_vat("amount_ex_vat", self.settings.vat_factor).alias("amount_inc_vat"),
        )

    def recipients(self) -> DataFrame:
        """Return the name, phone and address of every record that has delivery text or a social media name."""
        records = self.records(["delivery_text", "social_name"])
        with_recipient = records.where(
            "delivery_text IS NOT NULL OR social_name IS NOT NULL"
        )
        return with_recipient.select(
            "batch_id", "sheet_no", "row_no", *_parse_recipient(self.settings)
        )

    def _file_months(self) -> DataFrame:
        """Parse the month and year from each file name."""
        buddhist_year, gregorian_year = (
            extract_first_match("file_name", century + r"\d\d").cast("int")
            for century in ("25", "20")
        )
        return self.rules.with_labels(
            file_names(self.rows), month=("month", "file_name")
        ).select(
            "batch_id",
            F.expr("try_cast(month AS INT) AS month"),
            F.ifnull(buddhist_year - BUDDHIST_ERA_OFFSET, gregorian_year).alias("year"),
        )

    @parsed_rows
    def _numbered(self) -> DataFrame:
        """Records with their outcome, numbered per outcome so that the accepted sequence has no gaps."""
        records = join_lookup(
            self.records(_FIELDS), self._file_months(), ["batch_id"], "left"
        )
        day = extract_first_match(normalize_whitespace("sheet_name"), r"^\d{1,2}").cast(
            "int"
        )
        midnight = [F.lit(0)] * 3
        with_outcome = records.withColumns(
            {
                "order_date": F.to_date(
                    F.try_make_timestamp_ntz("year", "month", day, *midnight)
                ),
                "sale_n": zero_if_null(number("sale")),
                "has_goods": matches(
                    F.concat_ws("", "promo", "product"), f"[^,{WHITE_SPACE}]"
                ),
            }
        ).withColumn("outcome", prevent_pushdown(F.expr(_OUTCOME_SQL)))
        numbered = self.groups_in_file(
            with_outcome, ["outcome"], ["sheet_no", "row_no"]
        ).number(with_outcome, "in_file", start=1)
        order_id_sql = "'OLD-' || replace(CAST(order_date AS STRING), '-') || IF(in_file < 10, '-0', '-') || in_file"
        return numbered.withColumns(
            {
                "order_id": F.expr(order_id_sql),
                "order_ex_vat": exclude_vat("sale_n", self.settings.vat_factor),
            }
        )
