"""Standardize contact, attribution and product fields across feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.functions import contacts
from orderledger.functions.money import (
    round_to_money,
    to_money,
    number,
    with_vat,
    exclude_vat,
)
from orderledger.functions.text import (
    cell,
    extract_first_match,
    has_value,
    fill_null,
    upper_ascii,
)
from orderledger.rules import RuleBook

ATTRIBUTION_COLUMNS = (
    "owner",
    "lead_intro",
    "channel",
    "page_key",
    "team",
    "payment_method",
)


def with_owner(orders: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``owner``, the canonical name for ``staff``. Nicknames only occur in manually entered feeds."""
    nickname = F.expr("IF(feed IN ('chat', 'day_sheet'), staff, NULL)")
    return rules.with_labels(orders, owner=("staff", nickname)).withColumn(
        "owner", F.ifnull("owner", "staff")
    )


def with_attribution(orders: DataFrame, rules: RuleBook) -> DataFrame:
    """Derive the ``ATTRIBUTION_COLUMNS`` from ``feed``, ``source``, ``staff`` and ``lead_intro``.

    Sales by telesales staff are attributed to Telesales regardless of ``lead_intro``. For other sales, a null
    ``lead_intro`` falls back to the owner's default channel.
    """
    labelled = rules.with_labels(
        with_owner(orders, rules),
        _own_team=("staff_team", "owner"),
        _own_channel=("owner_channel", "owner"),
        _channel=("channel", "lead_intro"),
        _page=("page", "lead_intro"),
        _marketplace=("marketplace", "lead_intro"),
        _payment=("payment", "lead_intro"),
    )
    channel_sql = "IF(_own_team = 'telesales', 'Telesales', coalesce(nvl2(lead_intro, _channel, _own_channel), 'unknown'))"
    is_marketplace_sql = "owner = 'Marketplace' OR source IN ('warehouse', 'marketplace') OR _marketplace IS NOT NULL"
    with_channel = rules.with_labels(
        labelled.withColumn("channel", F.expr(channel_sql)),
        _team=("channel_team", "channel"),
    )
    attributed = with_channel.withColumns(
        {
            "page_key": fill_null("_page", "none"),
            "team": F.expr("coalesce(_team, _own_team, 'other')"),
            "payment_method": F.expr(
                f"IF({is_marketplace_sql}, 'marketplace', coalesce(_payment, 'unknown'))"
            ),
        }
    )
    return attributed.drop(
        "_own_team",
        "_own_channel",
        "_channel",
        "_page",
        "_marketplace",
        "_payment",
        "_team",
    )


def with_clean_phone(orders: DataFrame, *, strict: bool = False) -> DataFrame:
    """Derive ``phone_clean``, its source ``found_in``, and ``customer_key`` from ``phone`` and the cleaned ``address``.

    In order of precedence: a valid phone field, a number in the address, a mobile number within the field's digits.
    """
    national_digits = contacts.normalize_phone_digits("phone")
    with_field_match = orders.withColumn(
        "_field",
        extract_first_match(
            national_digits,
            rf"^(?:{contacts.MOBILE_PATTERN}|{contacts.LANDLINE_PATTERN})\z",
        ),
    )
    needs_fallback = F.isnull("_field")
    with_fallbacks = with_field_match.withColumns(
        {
            "_address": F.when(
                needs_fallback, contacts.extract_phone("address", strict=strict)
            ),
            "_digits": F.when(
                needs_fallback,
                extract_first_match(national_digits, contacts.MOBILE_PATTERN),
            ),
        }
    )
    clean_phone = F.coalesce("_field", "_address", "_digits")
    return with_fallbacks.withColumns(
        {
            "phone_clean": clean_phone,
            "found_in": F.expr(
                "nvl2(_field, 'field', nvl2(_address, 'address', nvl2(_digits, 'digits', NULL)))"
            ),
            "customer_key": F.ifnull(clean_phone, contacts.customer_key("phone")),
        }
    ).drop("_field", "_address", "_digits")


def with_resolved_address(orders: DataFrame, rules: RuleBook) -> DataFrame:
    """Fill null ``province`` and ``postcode`` from the cleaned ``address``, and add ``full_address`` including both."""
    parsed = rules.with_labels(
        orders, _parsed=("province", F.expr("IF(province IS NULL, address, NULL)"))
    )
    resolved = parsed.withColumns(
        {
            "province": F.ifnull("province", "_parsed"),
            "province_source": F.expr(
                "nvl2(province, 'field', nvl2(_parsed, 'parsed', 'unknown'))"
            ),
            "postcode": F.ifnull("postcode", contacts.extract_postcode("address")),
        }
    )
    full_address_sql = """nullif(concat_ws(' ', address,
                                       IF(contains(address, province), NULL, 'จ.' || province),
                                       IF(contains(address, postcode), NULL, postcode)), '')"""
    return resolved.withColumn("full_address", F.expr(full_address_sql)).drop("_parsed")


def with_line_classification(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Derive the SKU (inferred if missing), product family and flags from the raw ``sku`` and ``product`` cells."""
    cleaned = lines.withColumns(
        {"sku": upper_ascii(cell("sku")), "product": cell("product")}
    )
    labelled = rules.with_labels(
        cleaned,
        _name=("sku_name", "sku"),
        _guess=("sku_guess", F.expr("IF(sku IS NULL, product, NULL)")),
    )
    product_without_tag = extract_first_match("product", r"^(?:\([^)]*\) ?)?+(.+)", 1)
    resolved = labelled.withColumns(
        {
            "sku": F.ifnull("sku", "_guess"),
            "sku_guessed": F.isnotnull("_guess"),
            "product_raw": F.coalesce("_name", product_without_tag, "sku"),
        }
    )
    classified = rules.with_labels(
        resolved,
        product=("product", "product_raw"),
        _shipping=("shipping", "product_raw"),
        _bill=("bill_level", "product_raw"),
    )
    return classified.withColumns(
        {
            "product": fill_null("product", "unknown"),
            "line_kind": F.expr(
                "nvl2(_shipping, 'shipping', nvl2(_bill, 'bill_level', 'product'))"
            ),
            **{
                flag: rules.fits(flag, "sku")
                for flag in ("approved", "preorder", "fixed_price")
            },
        }
    ).drop("_name", "_guess", "_shipping", "_bill")


def parse_amounts(
    df: DataFrame, keys: Sequence[str], amount_cols: Sequence[str], vat_factor: float
) -> DataFrame:
    """Unpivot non-null money cells, classify each as ``blank``, ``junk`` or ``number``, and add ex/inc-VAT amounts."""
    unpivoted = df.unpivot(list(keys), list(amount_cols), "field", "raw").where(
        "raw IS NOT NULL"
    )
    parsed = unpivoted.withColumn("amount", round_to_money(number("raw"))).withColumn(
        "amount_or_zero", to_money("amount")
    )
    state = (
        F.when(F.isnotnull("amount"), "number")
        .when(has_value("raw"), "junk")
        .otherwise("blank")
    )
    return parsed.withColumn(
        "ex_vat", exclude_vat("amount_or_zero", vat_factor)
    ).select(
        *keys,
        "field",
        state.alias("state"),
        "amount",
        "amount_or_zero",
        "ex_vat",
        with_vat("ex_vat", vat_factor).alias("with_vat"),
    )
