"""Jobs that preview how raw values are parsed and cleaned, for validating an export before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.functions.contacts import (
    customer_key,
    match_name,
    match_phone,
    extract_phone,
)
from orderledger.functions.dates import business_date, with_parsed_timestamps
from orderledger.functions.text import cell, has_value
from orderledger.operators import allocation, conform
from orderledger.plans.common import ORDER_KINDS, PendingFiles, open_feed
from orderledger.sources import chat
from orderledger.sources.feed import accepted, union_all
from orderledger.store import Store

_ROW_KEY = ("batch_id", "row_no")


def _get_order_first_rows(store: Store, *columns: str) -> DataFrame:
    """Return the first row of each chat order, with the given columns normalized."""
    return (
        store.table("chat_rows")
        .where(has_value("order_no"))
        .withColumns({name: cell(name) for name in columns})
    )


def clean_amounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse text amounts, distinguish missing, zero and invalid values, and round-trip the VAT conversion."""
    store = Store(spark, data_dir, out_dir)
    return conform.parse_amounts(
        store.table("chat_rows"),
        _ROW_KEY,
        ("total", "net", "cod", "price"),
        store.settings.vat_factor,
    )


def business_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the feeds' dates as local timestamps and assign each to a business day, which starts after midnight."""
    store = Store(spark, data_dir, out_dir)
    chat_rows = store.table("chat_rows").where(has_value("confirmed_date"))
    warehouse_rows = store.table("warehouse_rows").where(has_value("created_at"))
    cancel_rows = (
        open_feed(store, "cancel")
        .records(["order_date"])
        .where("order_date IS NOT NULL")
    )
    raw_dates = union_all(
        [
            chat_rows.withColumn("raw", chat.concat_date_time("confirmed")).selectExpr(
                "'chat' AS feed", "1 AS sheet_no", *_ROW_KEY, "raw"
            ),
            warehouse_rows.selectExpr(
                "'warehouse' AS feed", "1 AS sheet_no", *_ROW_KEY, "created_at AS raw"
            ),
            cancel_rows.selectExpr(
                "'cancel' AS feed", "sheet_no", *_ROW_KEY, "order_date AS raw"
            ),
        ]
    )
    business_day = business_date(
        "local_ts", "raw", store.settings.business_day_start_hour
    )
    return with_parsed_timestamps(raw_dates, local_ts="raw").select(
        "feed",
        "batch_id",
        "sheet_no",
        "row_no",
        "local_ts",
        business_day.alias("business_date"),
    )


def clean_phones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract a valid phone number from each chat order's phone field or address, and derive the customer key."""
    store = Store(spark, data_dir, out_dir)
    cleaned = conform.with_clean_phone(
        _get_order_first_rows(store, "address"),
        strict=store.settings.strict_country_code,
    )
    return cleaned.select(*_ROW_KEY, "phone_clean", "found_in", "customer_key")


def extract_phones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the phone number from each chat order's contact text with both loose and strict country code parsing.

    Rows that differ show the effect of toggling the ``strict_country_code`` setting.
    """
    contacts = _get_order_first_rows(Store(spark, data_dir, out_dir)).withColumn(
        "text", F.concat_ws(", ", cell("phone"), cell("address"))
    )
    phones = contacts.select(
        *_ROW_KEY,
        extract_phone("text").alias("loose"),
        extract_phone("text", strict=True).alias("strict"),
    )
    return phones.withColumn("differs", F.expr("NOT loose <=> strict"))


def identity_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each stored order's customer key, and the phone and name keys used to match cancellations to it."""
    return (
        Store(spark, data_dir, out_dir)
        .table("shop_orders")
        .select(
            "order_id",
            customer_key("phone_clean").alias("customer_key"),
            match_phone("phone_clean").alias("match_phone"),
            match_name("name_raw").alias("match_name"),
        )
    )


def resolve_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each chat order's province and postcode, and append them to the address text where missing."""
    store = Store(spark, data_dir, out_dir)
    resolved = conform.with_resolved_address(
        _get_order_first_rows(store, "address", "province", "postcode"), store.rules
    )
    return resolved.select(
        *_ROW_KEY, "province", "province_source", "postcode", "full_address"
    )


def split_delivery_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the day sheets' free-text delivery details into name, phone and address."""
    return (
        open_feed(Store(spark, data_dir, out_dir), "day")
        .recipients()
        .withColumnRenamed("name_raw", "name")
    )


def attribute_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attribute chat orders to an owner, channel, page, team and payment method using the shop's rules."""
    store = Store(spark, data_dir, out_dir)
    entry_columns = {
        "feed": F.lit("chat"),
        "source": F.lit("chat"),
        "lead_intro": chat.lead_intro(),
    }
    attributed = conform.with_attribution(
        _get_order_first_rows(store, "staff").withColumns(entry_columns), store.rules
    )
    return attributed.select(*_ROW_KEY, *conform.ATTRIBUTION_COLUMNS)


def source_channel_intro(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert non-chat feeds' channel text to ``lead_intro`` and return the attribution that merges derive from it."""
    store = Store(spark, data_dir, out_dir)
    key_columns = ("feed", "batch_id", "sheet_no", "source_row", "order_id")
    pending_files = PendingFiles(store, set(ORDER_KINDS) - {"chat"})
    orders = accepted(
        pending_files.entries(
            [*key_columns, "outcome", "source", "staff", "lead_intro"]
        )
    )
    return conform.with_attribution(orders, store.rules).select(
        *key_columns, *conform.ATTRIBUTION_COLUMNS
    )


def classify_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map chat lines' marketing names to product families, infer missing SKUs, and flag special lines."""
    store = Store(spark, data_dir, out_dir)
    lines = store.table("chat_rows").where(has_value("sku") | has_value("product"))
    return conform.with_line_classification(lines, store.rules).select(
        *_ROW_KEY,
        "sku",
        "sku_guessed",
        "product_raw",
        "product",
        "line_kind",
        "approved",
        "preorder",
        "fixed_price",
    )


def whole_unit_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each stored line's total into at most two integer unit prices, for systems that do not accept decimals."""
    return allocation.split_whole_unit_prices(
        Store(spark, data_dir, out_dir).table("order_lines")
    )
