"""Fulfilment warehouse exports: one row per SKU, with the order-level fields repeated on each row.

A single file contains marketplace orders, the warehouse's own orders, tracking numbers for chat orders,
cancellations and parcel events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.contacts import match_name, match_phone
from orderledger.functions.dates import with_order_timestamp, with_parsed_timestamps
from orderledger.functions.money import (
    round_to_money,
    number,
    zero_if_null,
    round_to_long,
    with_vat,
    exclude_vat,
)
from orderledger.functions.text import (
    cell,
    prevent_pushdown,
    extract_first_match,
    fill_null,
    to_sql_list,
    upper_ascii,
)
from orderledger.operators.allocation import (
    add_remainder_to_last_line,
    prorate,
    with_line_weights,
)
from orderledger.rules import RuleBook
from orderledger.schemas import WAREHOUSE_CELLS
from orderledger.sources.feed import (
    Feed,
    external_ids,
    first_row_aggs,
    named,
    parsed_rows,
)

STATUS_COLUMNS = ("order_status", "mkp_status", "shipment_status")
ORDER_TIME_COLUMNS = ("created_at", "paid_at", "instructed_at")
_EVENT_TIME_COLUMNS = ("updated_at", "delivered_at", "shipped_at", "created_at")
_SHIPPING_COLUMN_MAP = {
    "name_raw": "ship_name",
    "phone": "ship_phone",
    "address": "ship_address",
    "postcode": "ship_postcode",
}
# The first non-blank value among these columns is the group key.
_ORDER_NUMBER_COLUMNS = ("chan_no", "shop_no", "order_no")
_ROUTING_COLUMNS = (
    *_ORDER_NUMBER_COLUMNS,
    *STATUS_COLUMNS,
    *ORDER_TIME_COLUMNS,
    "channel_name",
    "total_price",
)
_RAW_LINE_COLUMNS = ("shop_sku", "warehouse_sku", "product", "qty", "unit_price")
_TERMINAL_FAILURE_STATUSES = ("cancelled", "returned", "refused", "lost")
_CHANNELS_WITH_PAGES = ("Facebook Main", "Instagram")

_ROUTE_SQL = """
    CASE WHEN group_key IS NULL THEN 'no_key' WHEN shop_no RLIKE '^[Pp][Kk]-' THEN 'patch'
         WHEN cancelled THEN 'cancelled' WHEN order_ts IS NULL THEN 'no_date'
         WHEN marketplace IS NOT NULL THEN 'marketplace'
         WHEN coalesce(shop_no, chan_no) IS NOT NULL THEN 'warehouse' ELSE 'no_number' END"""
_ORDER_ID_SQL = """
    CASE route WHEN 'patch' THEN upper_shop_no WHEN 'marketplace' THEN 'MKP-' || group_key
               WHEN 'warehouse' THEN 'MC-' || coalesce(shop_no, chan_no) END"""
_IS_ORDER_SQL = "route IN ('marketplace', 'warehouse')"


def _build_lead_intro() -> Column:
    """A ``channel_name`` such as ``Garden Shop - Facebook`` in the form other feeds use: ``Facebook : Garden Shop``."""
    channel_name = cell("channel_name")
    platform = F.substring_index("channel", " ", 1)
    page_label = F.concat_ws(
        " : ",
        platform,
        F.ifnull(extract_first_match(channel_name, "^(.+) - ", 1), platform),
    )
    default_label = F.coalesce(
        "channel", F.substring_index(channel_name, " - ", -1), F.lit("unknown")
    )
    return F.when(F.col("channel").isin(*_CHANNELS_WITH_PAGES), page_label).otherwise(
        default_label
    )


class WarehouseFeed(Feed):
    table = "warehouse_rows"

    def entries(self) -> DataFrame:
        """Return one row per file and order number, with its ``route``. Rows without a number stay ungrouped."""
        order_columns = [
            name for name in WAREHOUSE_CELLS if name not in _RAW_LINE_COLUMNS
        ]
        groups_df = self._keyed_rows.groupBy(
            "batch_id", "group_key", F.expr("IF(group_key IS NULL, row_no, NULL)")
        ).agg(
            *named(first_row_aggs(order_columns, "row_no")),
            F.min("row_no").alias("source_row"),
            F.count("*").alias("row_count"),
            F.expr("count_if(sku IS NULL) AS rows_without_sku"),
        )
        external_ids_col = external_ids(
            (F.lit("warehouse"), "order_no"),
            (
                F.lit("shop_order_no"),
                F.expr(
                    f"IF({_IS_ORDER_SQL} AND NOT shop_no <=> order_no, shop_no, NULL)"
                ),
            ),
            (
                fill_null("marketplace", "other"),
                F.expr(f"IF({_IS_ORDER_SQL}, chan_no, NULL)"),
            ),
        )
        return self.rules.with_labels(
            self._routed(groups_df), channel=("warehouse_channel", "channel_name")
        ).select(
            F.lit("warehouse").alias("feed"),
            "batch_id",
            F.lit(1).alias("sheet_no"),
            "source_row",
            F.expr("group_key AS source_key"),
            F.expr(f"IF({_IS_ORDER_SQL}, 'accepted', route) AS outcome"),
            "group_key",
            "route",
            "order_id",
            "cancelled",
            "order_ts",
            "amount_inc_vat",
            "shop_no",
            "chan_no",
            *("row_count", "rows_without_sku", *_EVENT_TIME_COLUMNS),
            F.expr("route AS source"),
            "order_date",
            exclude_vat("amount_inc_vat", self.settings.vat_factor).alias(
                "amount_ex_vat"
            ),
            F.lit(False).alias("is_free"),
            F.expr("order_no AS mc_order_no"),
            *[cell(name).alias(name) for name in ("tracking_no", *STATUS_COLUMNS)],
            *[
                cell(source_name).alias(name)
                for name, source_name in _SHIPPING_COLUMN_MAP.items()
            ],
            F.lit("Marketplace").alias("staff"),
            fill_null("channel", "unknown").alias("notice_channel"),
            _build_lead_intro().alias("lead_intro"),
            external_ids_col.alias("external_ids"),
            F.lit("total_price").alias("raw_field"),
            F.expr(
                "map('total_price', total_price, 'channel_name', channel_name) AS raw_values"
            ),
        )

    def lines(self) -> DataFrame:
        """Return each order's SKU lines with the amount paid prorated across them. List prices are only weights."""
        rows_df = self._keyed_rows.where("group_key IS NOT NULL").select(
            "batch_id",
            "group_key",
            "row_no",
            "sku",
            "product",
            "qty",
            "unit_price",
            *_ROUTING_COLUMNS,
        )
        order_groups = self.groups_in_file(rows_df, ["group_key"], ["row_no"])
        routed_df = self._routed(
            order_groups.with_totals(
                rows_df, **first_row_aggs(_ROUTING_COLUMNS, "row_no")
            )
        )
        lines_df = routed_df.where(f"{_IS_ORDER_SQL} AND sku IS NOT NULL").withColumns(
            {
                "order_ex_vat": exclude_vat("amount_inc_vat", self.settings.vat_factor),
                "qty": round_to_long(zero_if_null(number("qty"))),
            }
        )
        weighted_df = with_line_weights(
            lines_df,
            order_groups,
            listed=F.col("qty") * zero_if_null(number("unit_price")),
            units=F.col("qty"),
            equal=F.lit(1),
        )
        prorated_amount = (
            F.when(F.col("listed_sum") > 0, prorate("order_ex_vat", "listed"))
            .when(F.col("units_sum") > 0, prorate("order_ex_vat", "units"))
            .otherwise(prorate("order_ex_vat", "equal"))
        )
        allocated_df = add_remainder_to_last_line(
            weighted_df.withColumn("amount_ex_vat", prorated_amount),
            order_groups,
            amount_ex_vat="order_ex_vat",
        )
        return self.with_products(allocated_df).select(
            F.lit("warehouse").alias("feed"),
            "batch_id",
            "group_key",
            "order_id",
            "line_seq",
            "sku",
            "product",
            "product_raw",
            "qty",
            F.expr("CAST(0 AS DECIMAL(18,2)) AS discount"),
            "amount_ex_vat",
            with_vat("amount_ex_vat", self.settings.vat_factor).alias("amount_inc_vat"),
        )

    @parsed_rows
    def _keyed_rows(self) -> DataFrame:
        return self.rows.withColumns(
            {
                "group_key": prevent_pushdown(
                    F.coalesce(*map(cell, _ORDER_NUMBER_COLUMNS))
                ),
                "sku": upper_ascii(F.ifnull(cell("shop_sku"), cell("warehouse_sku"))),
            }
        )

    def _routed(self, groups_df: DataFrame) -> DataFrame:
        """Parse the values taken from each group's first row, and add the group's ``route`` and ``order_id``."""
        labelled_df = self.rules.with_labels(
            with_order_timestamp(
                groups_df, self.settings.order_day_start_hour, *ORDER_TIME_COLUMNS
            ),
            marketplace=("marketplace", "channel_name"),
            **{f"{name}_ends": ("warehouse_cancel", name) for name in STATUS_COLUMNS},
        )
        parsed_df = labelled_df.withColumns(
            {
                **{name: cell(name) for name in _ORDER_NUMBER_COLUMNS},
                "cancelled": F.isnotnull(
                    F.coalesce(*[f"{name}_ends" for name in STATUS_COLUMNS])
                ),
                "amount_inc_vat": round_to_money(zero_if_null(number("total_price"))),
            }
        )
        routed_df = parsed_df.withColumns(
            {
                "route": prevent_pushdown(F.expr(_ROUTE_SQL)),
                "upper_shop_no": upper_ascii("shop_no"),
            }
        )
        return routed_df.withColumn("order_id", F.expr(_ORDER_ID_SQL))


def extract_cancellation_notices(entries_df: DataFrame) -> DataFrame:
    """Return cancelled groups, including parcels of chat orders, in the cancellation register's schema."""
    return entries_df.where(
        "route = 'cancelled' OR route = 'patch' AND cancelled"
    ).select(
        F.lit("warehouse").alias("source"),
        "batch_id",
        F.expr("group_key AS cancel_key"),
        F.expr("notice_channel AS channel"),
        F.expr("order_date AS cancel_date"),
        F.expr("amount_inc_vat AS cancel_gross"),
        match_phone("phone").alias("phone"),
        match_name("name_raw").alias("name"),
        F.expr("mc_order_no AS mc_no"),
        "shop_no",
        "chan_no",
    )


def extract_parcel_events(entries_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Return up to three events per group with an ``order_id``: shipped, delivered and any terminal failure."""
    labelled_df = rules.with_labels(
        entries_df.where("order_id IS NOT NULL"),
        ending=("delivery", F.concat_ws(" ", *STATUS_COLUMNS)),
    )
    has_failed = F.col("ending").isin(*_TERMINAL_FAILURE_STATUSES)
    parsed_df = with_parsed_timestamps(
        labelled_df,
        delivered_at="delivered_at",
        shipped_at="shipped_at",
        updated_at=F.when(has_failed, F.col("updated_at")),
        created_at=F.when(has_failed, F.col("created_at")),
    )
    events_df = parsed_df.selectExpr(
        "order_id",
        "batch_id",
        f"""stack(3, 'delivered', delivered_at, 'in_transit', shipped_at,
                  IF(ending IN {to_sql_list(_TERMINAL_FAILURE_STATUSES)}, ending, NULL), coalesce({", ".join(_EVENT_TIME_COLUMNS)})
            ) AS (status, happened_at)""",
    )
    valid_events_df = events_df.where("status IS NOT NULL AND happened_at IS NOT NULL")
    return valid_events_df.select(
        "order_id", F.to_date("happened_at").alias("event_date"), "status", "batch_id"
    )


def find_unknown_statuses(entries_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Count unrecognised statuses per file. Their orders count as sales until the status is added to the rules."""
    eligible_df = entries_df.where("route NOT IN ('patch', 'cancelled', 'no_key')")
    statuses_df = eligible_df.select(
        "batch_id", F.explode(F.array(*STATUS_COLUMNS)).alias("status")
    )
    unknown_df = statuses_df.where(
        F.isnotnull("status") & ~rules.fits("known_status", "status")
    )
    return unknown_df.groupBy("batch_id", "status").agg(
        F.count("*").alias("occurrences")
    )
