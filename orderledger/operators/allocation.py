"""Allocate order amounts across lines so that the shares sum exactly to the total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.money import (
    MONEY_TYPE,
    round_to_money,
    double,
    to_exact_decimal,
    zero_if_null,
    ratio,
    round_to_long,
)
from orderledger.functions.text import ColumnOrName
from orderledger.operators.groups import OrderedGroups


def with_line_weights(
    lines: DataFrame, order_groups: OrderedGroups, **weights: Column
) -> DataFrame:
    """Add a zero-based ``line_seq``, ``line_count``, each weight, and its per-order sum as ``<weight>_sum``."""
    weighted = lines.withColumns(
        {name: to_exact_decimal(weight) for name, weight in weights.items()}
    )
    weight_sums = {f"{name}_sum": F.try_sum(name) for name in weights}
    numbered = order_groups.number(
        order_groups.with_totals(weighted, line_count=F.count("*"), **weight_sums),
        "line_seq",
    )
    return numbered.withColumn("line_seq", F.col("line_seq").cast("int"))


def prorate(amount: ColumnOrName, weight_col: str) -> Column:
    """Return a line's weighted share of ``amount``, rounded to cents, or null if the order's weights sum to 0.

    Mixed-sign weights can make a share overflow the money type. Such amounts become null, here and in the
    functions below.
    """
    return round_to_money(double(amount) * ratio(weight_col, f"{weight_col}_sum"))


def prorate_or_default(
    amount: ColumnOrName, weight_col: str, default: Column
) -> Column:
    """Like ``prorate``, but return ``default`` for orders whose weights sum to 0."""
    return F.when(F.isnull(ratio(weight_col, f"{weight_col}_sum")), default).otherwise(
        prorate(amount, weight_col)
    )


def add_remainder_to_last_line(
    lines: DataFrame, order_groups: OrderedGroups, **totals: str
) -> DataFrame:
    """For each ``share=total`` column pair, adjust an order's last line so that its shares sum to the total."""
    with_sums = order_groups.with_totals(
        lines, **{f"_{share}_sum": F.sum(share) for share in totals}
    )
    is_last = F.expr("line_seq = line_count - 1")
    adjusted_shares = {
        share: F.when(
            is_last, F.expr(f"{share} + {total} - _{share}_sum").try_cast(MONEY_TYPE)
        ).otherwise(F.col(share))
        for share, total in totals.items()
    }
    return with_sums.withColumns(adjusted_shares).drop(
        *[f"_{share}_sum" for share in totals]
    )


def allocate_largest_remainder(
    lines: DataFrame, order_groups: OrderedGroups, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the decimal ``value_col`` rounded to integers that sum to the order's rounded total.

    Each value is floored, then the remaining units go one each to the lines with the largest fractional parts.
    Ties go to the earlier line.
    """
    floored = lines.withColumn(
        output_col, F.floor(value_col).cast("bigint")
    ).withColumn("_fraction", F.col(value_col) - F.col(output_col))
    by_fraction = order_groups.ordered_by(F.desc("_fraction"), *order_groups.order)
    ranked = by_fraction.number(
        by_fraction.with_totals(
            floored, _value=F.sum(value_col), _floors=F.sum(output_col)
        ),
        "_rank",
    )
    rounds_up = F.col("_rank") < F.bround("_value") - F.col("_floors")
    return ranked.withColumn(
        output_col, F.col(output_col) + rounds_up.cast("int")
    ).drop("_fraction", "_value", "_floors", "_rank")


def split_whole_unit_prices(lines: DataFrame) -> DataFrame:
    """Split each line into at most two consecutive integer unit prices, preserving its rounded total."""
    rounded = lines.select(
        "item_id",
        zero_if_null(round_to_long("amount_inc_vat")).alias("total"),
        zero_if_null(round_to_long("qty")).alias("n"),
    )
    base_prices = rounded.selectExpr(
        "item_id",
        "n",
        "IF(n > 0, pmod(total, n), 0) AS dearer",
        "IF(n > 0, (total - dearer) DIV n, total) AS price",
    )
    unit_prices = base_prices.selectExpr(
        "item_id",
        "price",
        "stack(2, price, n - dearer, price + 1, dearer) AS (unit_price, units)",
    )
    return unit_prices.where("unit_price = price OR units > 0").drop("price")
