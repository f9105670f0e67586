"""Manual overrides for orders. They are stored separately from the orders so that they survive reloads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.contacts import customer_key
from orderledger.functions.dates import is_in_date_range
from orderledger.functions.text import (
    WHITE_SPACE,
    is_null_or_empty,
    normalize_whitespace,
)
from orderledger.operators import merge
from orderledger.operators.groups import join_lookup
from orderledger.rules import RuleBook
from orderledger.sources.inbox import file_text

IS_FREE = "is_free"


def read_customer_keys(files: DataFrame) -> DataFrame:
    """Parse distinct customer keys from text files of phone numbers. Lines that start with ``#`` are comments."""
    lines = files.select(
        F.explode(
            F.split(F.regexp_replace(file_text(), r"^\x{feff}", ""), r"[\r\n]")
        ).alias("line")
    )
    tokens = lines.where(~normalize_whitespace("line").startswith("#")).select(
        F.explode(F.split("line", f"[{WHITE_SPACE},;]+")).alias("token")
    )
    return (
        tokens.select(customer_key("token").alias("customer_key")).dropna().distinct()
    )


def select_orders(
    orders: DataFrame,
    *,
    order_ids: Sequence[str] = (),
    customers: DataFrame | None = None,
    zero_amount_only: bool = False,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Return the orders that match all given filters. At least one of ``order_ids`` and ``customers`` is required."""
    if not order_ids and customers is None:
        raise ValueError("choose orders by id, by customer, or both")
    filtered = orders.where(is_in_date_range("order_date", date_from, date_to))
    if order_ids:
        filtered = filtered.where(F.col("order_id").isin(*order_ids))
    if zero_amount_only:
        filtered = filtered.where("amount_inc_vat = 0")
    return (
        filtered
        if customers is None
        else join_lookup(filtered, customers, ["customer_key"], "left_semi")
    )


def set_flag(
    flags: DataFrame,
    orders: DataFrame,
    flag: str,
    value: str,
    *,
    reason: str,
    set_by: str,
    set_at: Column,
) -> DataFrame:
    """Upsert ``flag`` for ``orders`` into the flag table. The result includes a ``change`` column."""
    literals = {"flag": flag, "value": value, "reason": reason, "set_by": set_by}
    updates = orders.select(
        "order_id", *[F.lit(literal).alias(name) for name, literal in literals.items()]
    )
    return merge.upsert(
        flags, updates.withColumn("set_at", set_at), ["order_id", "flag"]
    )


def clear_flag(flags: DataFrame, orders: DataFrame, flag: str) -> DataFrame:
    """Return the flag table with ``flag`` removed for ``orders``."""
    return flags.join(
        orders.select("order_id", F.lit(flag).alias("flag")),
        ["order_id", "flag"],
        "left_anti",
    )


def with_free_flags(orders: DataFrame, flags: DataFrame) -> DataFrame:
    """Override ``is_free`` for orders that have a manual flag."""
    free_flags = flags.where(F.col("flag") == IS_FREE).selectExpr(
        "order_id", "value <=> '1' AS _is_free"
    )
    flagged = orders.join(free_flags, "order_id", "left").withColumn(
        "is_free", F.ifnull("_is_free", "is_free")
    )
    return flagged.select(orders.columns)


def apply_overrides(orders: DataFrame, flags: DataFrame, rules: RuleBook) -> DataFrame:
    """Apply manual flags and owners' default channels to the orders.

    A default applies only when the channel is unknown and ``lead_intro`` is blank. Stored values are not modified,
    so removing an override restores them.
    """
    needs_default_channel = F.equal_null(
        "channel", F.lit("unknown")
    ) & is_null_or_empty(normalize_whitespace("lead_intro"))
    labelled = rules.with_labels(
        orders, _usual=("owner_channel", F.when(needs_default_channel, F.col("owner")))
    )
    return with_free_flags(
        labelled.withColumn("channel", F.ifnull("_usual", "channel")).drop("_usual"),
        flags,
    )


def get_override_changes(
    orders: DataFrame, flags: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return the orders whose ``channel`` or ``is_free`` is changed by an override, with old and new values."""
    with_old_values = orders.selectExpr(
        "*", "channel AS old_channel", "is_free IS true AS old_is_free"
    )
    comparison = apply_overrides(with_old_values, flags, rules).selectExpr(
        "order_id",
        "old_channel",
        "channel",
        "old_is_free",
        "is_free IS true AS is_free",
        "order_date",
    )
    return comparison.where("NOT (channel <=> old_channel AND is_free = old_is_free)")
