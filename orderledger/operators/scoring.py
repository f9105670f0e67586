"""Recency, frequency and monetary (RFM) customer scoring, and call queue ranking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.functions.dates import date_literal, max_order_date
from orderledger.functions.money import sum_money
from orderledger.operators import customers
from orderledger.operators.groups import OrderedGroups, join_lookup

_RFM_MEASURES = ("recency_days", "frequency", "monetary")

# A product qualifies for a call from 7 days before its estimated reorder date until 90 days after.
CALL_DAYS_AHEAD = 7
CALL_DAYS_OVERDUE = 90
# Fallback repurchase cycle for products with no repeat purchases yet.
DEFAULT_CYCLE_DAYS = 30
# A parcel counts as in transit for this many days; after that, its arrival is assumed to have gone unreported.
_TRANSIT_DAYS = 7
_HALF_LIFE_DAYS = 30


def compute_rfm_measures(orders: DataFrame) -> DataFrame:
    totals = (
        customers.purchases(orders)
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("frequency"),
            sum_money("amount_inc_vat").alias("monetary"),
        )
    )
    recency = F.datediff(max_order_date(orders), "last_order").alias("recency_days")
    return totals.select("customer_key", recency, "frequency", "monetary")


def compute_quintile_boundaries(measures: DataFrame) -> DataFrame:
    """Return one row with each measure's quintile boundaries, from a mergeable sketch with rank error within 0.01%."""
    return measures.selectExpr(
        *[
            f"percentile_approx({name}, array(0.2, 0.4, 0.6, 0.8), 10000) AS {name}_cuts"
            for name in _RFM_MEASURES
        ]
    )


def compute_rfm_scores(measures: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Score each measure from 1 to 5 by counting the boundaries below its value, so ties always get the same score."""
    recency_sql, frequency_sql, monetary_sql = (
        " + ".join(f"IF(cuts.{name}_cuts[{i}] < {name}, 1, 0)" for i in range(4))
        for name in _RFM_MEASURES
    )
    return measures.withColumn(
        "cuts", boundaries.select(F.struct("*")).scalar()
    ).selectExpr(
        *measures.columns,
        f"5 - ({recency_sql}) AS r_score",
        f"1 + {frequency_sql} AS f_score",
        f"1 + {monetary_sql} AS m_score",
    )


def _estimate_reorder_dates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the next reorder date for each customer and product.

    The expected interval is the customer's mean, smoothed with the product's median as one extra observation.
    """
    purchases = scratch.checkpoint(customers.product_purchases(orders, lines))
    purchase_stats = purchases.groupBy("customer_key", "product").agg(
        F.max("order_date").alias("last_bought"),
        F.zeroifnull(F.sum("gap")).alias("gap_days"),
        F.count("gap").alias("gaps"),
    )
    median_gaps = customers.repurchase_cycles(purchases).select(
        "product", "median_gap_days"
    )
    expected_gap = f"CAST(round((gap_days + coalesce(median_gap_days, {DEFAULT_CYCLE_DAYS})) / (gaps + 1)) AS INT)"
    return join_lookup(purchase_stats, median_gaps, ["product"]).selectExpr(
        "customer_key",
        "product",
        "last_bought",
        f"date_add(last_bought, {expected_gap}) AS due_date",
    )


def build_call_queue(
    orders: DataFrame, lines: DataFrame, events: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Rank the customers to call on ``as_of`` (default: the latest order date), each with a product to offer.

    A customer qualifies when a product's estimated reorder date is near or recently passed. Customers who ordered
    within the last week or have a parcel in transit are excluded. ``priority`` is the mean RFM score scaled to a
    maximum of 1, halved for every 30 days from the due date, and halved again if the last delivery failed.
    """
    if as_of:
        orders = orders.where(F.col("order_date") <= date_literal(as_of))
        events = events.where(F.col("event_date") <= date_literal(as_of))
    reference_date = date_literal(as_of) if as_of else max_order_date(orders)
    reorder_dates = _estimate_reorder_dates(orders, lines).withColumn(
        "days_overdue", F.datediff(reference_date, "due_date")
    )
    offers = (
        reorder_dates.where(
            F.col("days_overdue").between(-CALL_DAYS_AHEAD, CALL_DAYS_OVERDUE)
        )
        .groupBy("customer_key")
        .agg(
            F.expr(
                "min(struct(abs(days_overdue), product, last_bought, due_date, days_overdue)) AS offer"
            )
        )
    )
    measures = scratch.checkpoint(compute_rfm_measures(orders))
    has_valid_name = "name_raw != '' AND name_raw NOT RLIKE '(?i)deleted|[*]'"
    contacts = (
        customers.purchases(orders)
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order"),
            F.expr(
                f"max(struct(order_date, name_raw)) FILTER (WHERE {has_valid_name}) AS named"
            ),
        )
    )
    candidates = (
        offers.join(
            compute_rfm_scores(measures, compute_quintile_boundaries(measures)),
            "customer_key",
        )
        .join(contacts, "customer_key")
        .join(customers.last_deliveries(orders, events), "customer_key", "left")
        .withColumn("today", reference_date)
        .fillna({"last_delivery_status": "unknown"})
        .where(
            f"customer_key != '' AND datediff(today, last_order) >= {CALL_DAYS_AHEAD}"
        )
        .where(
            f"last_delivery_status != 'in_transit' OR datediff(today, last_delivery_date) > {_TRANSIT_DAYS}"
        )
    )
    delivery_failed = "last_delivery_status IN ('returned', 'refused', 'lost')"
    queue = scratch.checkpoint(
        candidates.selectExpr(
            "customer_key",
            "named.name_raw AS name",
            f"CASE WHEN {delivery_failed} THEN 'failed_delivery' WHEN offer.days_overdue <= {CALL_DAYS_AHEAD} THEN 'running_out'"
            " ELSE 'win_back' END AS reason",
            *[
                f"offer.{name}"
                for name in ("product", "last_bought", "due_date", "days_overdue")
            ],
            "r_score",
            "f_score",
            "m_score",
            "last_delivery_status",
            f"""round((r_score + f_score + m_score) / 15 * pow(0.5, abs(offer.days_overdue) / {_HALF_LIFE_DAYS})
                      * IF({delivery_failed}, 0.5, 1), 6) AS priority""",
        )
    )
    ranking = OrderedGroups.sized_for(queue, [], [F.desc("priority"), "customer_key"])
    return ranking.number(queue, "position", start=1).select("position", *queue.columns)
