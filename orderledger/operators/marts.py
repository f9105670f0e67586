"""Sales marts built from reported revenue.

``revenue`` is always the output of ``revenue.reconcile``, including the order columns that the mart references.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.functions.dates import explode_periods, format_month
from orderledger.functions.money import double, sum_money, zero_if_null, to_quantity
from orderledger.functions.text import lower_ascii, fill_null
from orderledger.operators.deliveries import complete_events
from orderledger.operators.groups import OrderedGroups, has_large_group
from orderledger.operators.revenue import with_undated_orders
from orderledger.settings import Settings

# All order columns read by any mart or audit.
ORDER_COLUMNS = (
    "is_cancelled",
    "is_free",
    "cancel_gross",
    "channel",
    "team",
    "owner",
    "payment_method",
    "customer_key",
    "data_state",
)

_NOT_CANCELLED = "is_cancelled IS NOT true"
_NET_AMOUNT = "IF(is_cancelled, NULL, reported_inc_vat)"
# cancel_gross is a raw amount, so net may differ from gross minus cancelled.
_CANCELLED_AMOUNT = "IF(is_cancelled, coalesce(cancel_gross, reported_inc_vat), NULL)"
# For calibrated orders, the finance channel is more informative than the order's own channel.
_CHANNEL = "coalesce(bucket_used, channel) AS channel"
_SELLER_COLUMNS = ("owner", "team")
_ATTRIBUTION_COLUMNS = ("channel", "payment_method", *_SELLER_COLUMNS)


def normalize_team(settings: Settings) -> Column:
    """Normalize the stored team to its canonical reporting name, mapping unknown teams to ``other``."""
    known_teams = F.lit(list(settings.teams))
    return fill_null(
        F.try_element_at(
            F.map_from_arrays(known_teams, known_teams), lower_ascii("team")
        ),
        "other",
    ).alias("team")


def _order_measures() -> list[Column]:
    return [
        F.expr("count(*) AS orders"),
        F.expr("count_if(is_cancelled) AS cancelled_orders"),
        sum_money(F.expr(_NET_AMOUNT)).alias("net"),
    ]


def _money_measures() -> list[Column]:
    amounts = {
        "gross": "reported_inc_vat",
        "cancelled": _CANCELLED_AMOUNT,
        "net": _NET_AMOUNT,
    }
    return [sum_money(F.expr(amount)).alias(name) for name, amount in amounts.items()]


def daily(revenue: DataFrame, *extra_measures: Column) -> DataFrame:
    return revenue.groupBy("order_date").agg(
        F.expr("count(*) AS orders"),
        F.expr("count_if(is_cancelled) AS cancelled_orders"),
        F.expr("count_if(is_free) AS free_orders"),
        *_money_measures(),
        *extra_measures,
    )


def aggregate_daily_by_channel(revenue: DataFrame) -> DataFrame:
    return revenue.groupBy("order_date", F.expr(_CHANNEL)).agg(*_order_measures())


def aggregate_daily_breakdowns(revenue: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate daily sales by team, payment method and owner in one pass; ``dimension`` identifies the breakdown."""
    base_agg = revenue.groupBy(
        "order_date", normalize_team(settings), "payment_method", "owner"
    ).agg(*_order_measures())
    unpivoted = base_agg.selectExpr(
        "order_date",
        "orders",
        "cancelled_orders",
        "net",
        """stack(3, 'team', CAST(NULL AS STRING), team, 'payment', payment_method, NULL, 'owner', owner, team)
           AS (dimension, member, team)""",
    )
    return (
        unpivoted.where("dimension != 'owner' OR member != ''")
        .groupBy("dimension", "order_date", "member", "team")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("cancelled_orders").alias("cancelled_orders"),
            sum_money("net").alias("net"),
        )
    )


def price_points(revenue: DataFrame, settings: Settings) -> DataFrame:
    """Count orders per exact reported amount. A fixed price usually corresponds to a fixed bundle."""
    keys = [
        "order_date",
        "owner",
        normalize_team(settings),
        F.expr("reported_inc_vat AS value"),
    ]
    return (
        revenue.where(_NOT_CANCELLED).groupBy(*keys).agg(F.expr("count(*) AS orders"))
    )


def _get_sold_lines(
    revenue: DataFrame, lines: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Return the lines of non-cancelled orders, with their promotion ``label`` and the requested order columns.

    The first line per product and per label is flagged within each order, so distinct order counts become plain row
    counts. The flagging and the join share one shuffle, unless an order is too large for a single task.
    """
    valid_lines = lines.where("order_id IS NOT NULL")
    has_large_order = has_large_group(valid_lines, "order_id")
    suffix = F.expr(
        "IF(discount > 0, IF(amount_ex_vat > 0, ' (discounted)', ' (free)'), ' (regular)')"
    )
    label = F.concat(
        "product", F.lit(" x"), F.round(to_quantity("qty")).cast("string"), suffix
    )
    flagged = (
        valid_lines if has_large_order else valid_lines.repartition("order_id")
    ).select(
        "order_id",
        "product",
        label.alias("label"),
        "qty",
        "amount_inc_vat",
        "amount_ex_vat",
    )
    # Both groupings require the same sort order.
    for keys, order_by in (
        (["product"], ["label", "qty"]),
        (["product", "label"], ["qty"]),
    ):
        flag_column = f"opens_{keys[-1]}"
        numbered = OrderedGroups(["order_id", *keys], order_by, has_large_order).number(
            flagged, flag_column
        )
        flagged = numbered.withColumn(flag_column, F.col(flag_column) == 0)
    orders = revenue.where(_NOT_CANCELLED).select(
        "order_id", "total_ratio", "order_date", *order_columns
    )
    return orders.join(flagged, "order_id").drop("order_id")


def _aggregate_line_sales(
    sold_lines: DataFrame,
    order_keys: Sequence[str],
    line_key: str,
    *extra_measures: Column,
) -> DataFrame:
    """Aggregate units, revenue and orders from ``_get_sold_lines``, scaling revenue by the order's ``total_ratio``."""
    return sold_lines.groupBy("order_date", *order_keys, line_key).agg(
        F.round(F.sum(to_quantity("qty"))).try_cast("bigint").alias("units"),
        F.sum(
            double(zero_if_null("amount_inc_vat")) * fill_null("total_ratio", 1)
        ).alias("revenue"),
        F.count_if(f"opens_{line_key}").alias("orders"),
        *extra_measures,
    )


def _get_attributed_lines(
    revenue: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    return _get_sold_lines(
        revenue,
        lines,
        F.expr(_CHANNEL),
        "payment_method",
        "owner",
        normalize_team(settings),
    )


def aggregate_daily_by_product(revenue: DataFrame, lines: DataFrame) -> DataFrame:
    return _aggregate_line_sales(_get_sold_lines(revenue, lines), [], "product")


def build_item_facts(
    revenue: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    return _aggregate_line_sales(
        _get_attributed_lines(revenue, lines, settings), _ATTRIBUTION_COLUMNS, "product"
    )


def promotions(revenue: DataFrame, lines: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate line sales by promotion label, e.g. ``Tea x2 (discounted)``."""
    return _aggregate_line_sales(
        _get_sold_lines(revenue, lines, "owner", normalize_team(settings)),
        _SELLER_COLUMNS,
        "label",
    )


def build_daily_marts(
    revenue: DataFrame, lines: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Build all marts at ``order_date`` grain, keyed by name. Any subset of dates can be built independently.

    ``daily`` and ``products`` also include the ``raw`` amount of non-cancelled orders: the order amount including VAT
    for ``daily``, and the line amount excluding VAT for ``products``.
    """
    breakdowns, sold_lines = scratch.run_concurrently(
        revenue.sparkSession,
        lambda: scratch.checkpoint(aggregate_daily_breakdowns(revenue, settings)),
        lambda: scratch.materialize(_get_attributed_lines(revenue, lines, settings)),
    )
    by_team, by_payment, by_owner = (
        breakdowns.where(breakdowns.dimension == dim).drop("dimension")
        for dim in ("team", "payment", "owner")
    )
    return {
        "items": _aggregate_line_sales(sold_lines, _ATTRIBUTION_COLUMNS, "product"),
        "promotions": _aggregate_line_sales(sold_lines, _SELLER_COLUMNS, "label"),
        "sets": price_points(revenue, settings),
        "products": _aggregate_line_sales(
            sold_lines, [], "product", sum_money("amount_ex_vat").alias("raw")
        ),
        "daily_channel": aggregate_daily_by_channel(revenue),
        "daily": daily(
            revenue,
            sum_money(F.expr("IF(is_cancelled, NULL, raw_inc_vat)")).alias("raw"),
        ),
        "owners": by_owner.withColumnRenamed("member", "owner"),
        "payments": by_payment.drop("team").withColumnRenamed(
            "member", "payment_method"
        ),
        "daily_team": by_team.drop("member"),
    }


def monthly(revenue: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sales and customers by month, with a grand total row whose month is ``all``.

    Undated orders are excluded from the monthly rows, but their raw amounts and customers count in the grand total.
    """
    all_orders = with_undated_orders(
        revenue,
        orders,
        "order_date",
        "customer_key",
        "is_cancelled",
        "cancel_gross",
        "reported_inc_vat",
    )
    with_month = all_orders.withColumn("month", format_month("order_date"))
    # Add an all-null row so that empty input still produces the grand total row.
    padded = with_month.unionByName(
        orders.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    return (
        padded.withColumn("month", F.expr("explode(array(month, 'all'))"))
        .where("month IS NOT NULL")
        .groupBy("month")
        .agg(
            F.min("order_date").alias("date_from"),
            F.max("order_date").alias("date_to"),
            F.count("order_date").alias("orders"),
            F.count_distinct("customer_key").alias("customers"),
            *_money_measures(),
        )
    )


def build_period_rollup(
    revenue: DataFrame,
    lines: DataFrame,
    settings: Settings,
    range_from: date | None = None,
) -> DataFrame:
    """Roll up orders, net sales and units by day, week and month at the overall, team and owner levels.

    If ``range_from`` is set, add a period with grain ``range`` that starts on that date and covers all of ``revenue``.
    """
    units = lines.groupBy("order_id").agg(F.sum(to_quantity("qty")).alias("units"))
    base_agg = (
        revenue.where(_NOT_CANCELLED)
        .join(units, "order_id", "left")
        .groupBy("order_date", normalize_team(settings), "owner")
        .agg(
            F.count("*").alias("orders"),
            F.sum("reported_inc_vat").alias("net"),
            F.sum("units").alias("units"),
        )
    )
    levels_expr = "stack(3, 'all', CAST(NULL AS STRING), 'team', team, 'owner', owner) AS (level, member)"
    periods = base_agg.select(
        "*", explode_periods("order_date", "day", "week", "month")
    )
    if range_from:
        periods = periods.union(
            base_agg.select(
                "*", F.lit("range"), F.lit(range_from.isoformat()).cast("date")
            )
        )
    return (
        periods.selectExpr("*", levels_expr)
        .where("level != 'owner' OR member != ''")
        .groupBy("grain", "period_start", "level", "member")
        .agg(
            F.sum("orders").alias("orders"),
            sum_money("net").alias("net"),
            double(zero_if_null(F.sum("units"))).alias("units"),
        )
    )


def delivery_counts(events: DataFrame) -> DataFrame:
    """Count distinct orders per event date and status."""
    return (
        complete_events(events)
        .groupBy("event_date", "status")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def summarize_matches(register: DataFrame) -> DataFrame:
    """Count cancellation notices and sum their gross amount per match status and method."""
    return register.groupBy(
        "match_status",
        F.expr("IF(match_method = '', NULL, match_method) AS match_method"),
    ).agg(F.count("*").alias("records"), sum_money("cancel_gross").alias("gross"))
