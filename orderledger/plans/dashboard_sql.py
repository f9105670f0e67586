"""Reference SQL for the sales marts."""

from orderledger.plans.common_sql import IS_COMPLETE_EVENT, QUANTITY, TEAM, money_sum
from orderledger.plans.revenue_sql import REPORTED_REVENUE

_SALES_CTES = f"""{REPORTED_REVENUE},
sales AS (SELECT * REPLACE ({TEAM} AS team, coalesce(bucket_used, channel) AS channel) FROM revenue),
live AS (SELECT * FROM sales WHERE is_cancelled IS NOT true),
sold_lines AS (
    SELECT order_id, order_date, channel, payment_method, owner, team, product, {QUANTITY} AS quantity,
           coalesce(l.amount_inc_vat, 0)::DOUBLE * coalesce(total_ratio, 1) AS worth,
           CASE WHEN discount > 0 AND l.amount_ex_vat > 0 THEN 'discounted' WHEN discount > 0 THEN 'free'
                ELSE 'regular' END AS tag
    FROM live JOIN order_lines l USING (order_id)),
price_points AS (SELECT order_date, owner, team, reported_inc_vat AS value, count(*) AS orders FROM live GROUP BY ALL)
"""
_NET = f"{money_sum('reported_inc_vat', 'is_cancelled IS NOT true')} AS net"
_ORDER_COUNTS = (
    "count(*) AS orders, count(*) FILTER (WHERE is_cancelled) AS cancelled_orders"
)
_MONEY_MEASURES = f"""{money_sum("reported_inc_vat")} AS gross,
    {money_sum("coalesce(cancel_gross, reported_inc_vat)", "is_cancelled")} AS cancelled, {_NET}"""
_LINE_MEASURES = "round(sum(quantity))::BIGINT AS units, sum(worth) AS revenue, count(DISTINCT order_id) AS orders"

DAILY_SALES = f"""{_SALES_CTES}
SELECT order_date, {_ORDER_COUNTS}, count(*) FILTER (WHERE coalesce(flagged, is_free)) AS free_orders, {_MONEY_MEASURES}
FROM sales LEFT JOIN (
    SELECT order_id, coalesce(value = '1', false) AS flagged FROM order_flags WHERE flag = 'is_free') USING (order_id)
GROUP BY 1"""

DAILY_CHANNEL_SALES = f"{_SALES_CTES} SELECT order_date, channel, {_ORDER_COUNTS}, {_NET} FROM sales GROUP BY 1, 2"

DAILY_BREAKDOWN_SALES = f"""{_SALES_CTES}
SELECT 'team' AS dimension, order_date, NULL AS member, team, {_ORDER_COUNTS}, {_NET} FROM sales GROUP BY 2, 4
UNION ALL SELECT 'payment', order_date, payment_method, NULL, {_ORDER_COUNTS}, {_NET} FROM sales GROUP BY 2, 3
UNION ALL SELECT 'owner', order_date, owner, team, {_ORDER_COUNTS}, {_NET} FROM sales WHERE owner <> '' GROUP BY 2, 3, 4"""

DAILY_PRODUCT_SALES = f"{_SALES_CTES} SELECT order_date, product, {_LINE_MEASURES} FROM sold_lines GROUP BY ALL"

ITEM_FACTS = f"""{_SALES_CTES}
SELECT order_date, channel, payment_method, owner, team, product, {_LINE_MEASURES} FROM sold_lines GROUP BY ALL"""

PROMOTION_SALES = f"""{_SALES_CTES}
SELECT order_date, owner, team, product || ' x' || round(quantity)::BIGINT || ' (' || tag || ')' AS label,
       {_LINE_MEASURES}
FROM sold_lines GROUP BY ALL"""

PRICE_POINT_COUNTS = f"{_SALES_CTES} SELECT * FROM price_points"


def _dictionary_code_sql(column: str) -> str:
    should_encode = f"SELECT count(*) >= 400 AND count(DISTINCT {column}) <= greatest(16, count(*) // 4) FROM price_points"
    dictionary_index = (
        f"(dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1)::INTEGER"
    )
    return f"CASE WHEN {column} IS NOT NULL AND ({should_encode}) THEN {dictionary_index} END"


CODED_PRICE_POINTS = f"""{_SALES_CTES}
SELECT *, {_dictionary_code_sql("order_date")} AS date_code, {_dictionary_code_sql("owner")} AS owner_code, {_dictionary_code_sql("team")} AS team_code
FROM price_points"""

MONTHLY_SALES = f"""{_SALES_CTES}
SELECT month, min(order_date) AS date_from, max(order_date) AS date_to, count(order_date) AS orders,
       count(DISTINCT customer_key) AS customers, {_MONEY_MEASURES}
FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS month FROM sales
      UNION ALL BY NAME
      SELECT *, coalesce(amount_inc_vat, 0) AS reported_inc_vat, 'all' AS month
      FROM shop_orders WHERE order_date IS NULL
      UNION ALL BY NAME SELECT 'all' AS month)
GROUP BY 1"""

PERIOD_ROLLUP = f"""{_SALES_CTES},
periods AS (
    SELECT team, owner, reported_inc_vat,
           (SELECT sum(quantity) FROM sold_lines l WHERE l.order_id = o.order_id) AS units,
           unnest(['day', 'week', 'month']) AS grain,
           unnest([order_date, order_date - dayofweek(order_date)::INTEGER, date_trunc('month', order_date)::DATE])
               AS period_start
    FROM live o)
SELECT grain, period_start, level, member, count(*) AS orders, {money_sum("reported_inc_vat")} AS net,
       coalesce(sum(units), 0)::DOUBLE AS units
FROM (SELECT *, unnest(['all', 'team', 'owner']) AS level, unnest([NULL, team, owner]) AS member FROM periods)
WHERE level <> 'owner' OR member <> '' GROUP BY 1, 2, 3, 4"""

DELIVERY_COUNTS = f"""
SELECT event_date, status, count(DISTINCT order_id) AS orders
FROM delivery_events WHERE {IS_COMPLETE_EVENT} GROUP BY 1, 2"""
