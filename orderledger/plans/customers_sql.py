"""Reference SQL for the customer jobs."""

from orderledger.operators.deliveries import STATUS_PRECEDENCE
from orderledger.plans.common_sql import (
    IS_COMPLETE_EVENT,
    LAST_ORDER_DATE,
    QUANTITY,
    money_sum,
)

CUSTOMER_FILE = f"""
WITH live AS (
    SELECT *, order_date = max(order_date) OVER (PARTITION BY customer_key) AS on_last_day
    FROM shop_orders WHERE customer_key IS NOT NULL AND is_cancelled IS NOT true),
baskets AS (
    SELECT customer_key, string_agg(product || ' x' || units, ', ' ORDER BY product) AS basket
    FROM (SELECT customer_key, product, trunc(sum({QUANTITY}))::BIGINT AS units
          FROM live JOIN order_lines USING (order_id) WHERE on_last_day GROUP BY 1, 2) GROUP BY 1),
parcels AS (
    SELECT customer_key, status FROM shop_orders JOIN delivery_events USING (order_id) WHERE {IS_COMPLETE_EVENT}
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY event_date DESC,
                               list_position({list(STATUS_PRECEDENCE)}, status) NULLS LAST, status) = 1)
SELECT customer_key, max(name_raw) AS name, max(phone_clean) AS phone, min(order_date) AS first_order,
       max(order_date) AS last_order, ({LAST_ORDER_DATE} - max(order_date))::INTEGER AS days_since_last, count(*) AS n_orders,
       {money_sum("amount_inc_vat")} AS total_spend,
       (sign(total_spend) * ((abs(total_spend * 200)::BIGINT + n_orders) // (2 * n_orders))
        * 0.01)::DECIMAL(18,2) AS aov,
       max(coalesce(amount_inc_vat, 0)) FILTER (WHERE on_last_day) AS last_order_amount,
       coalesce(any_value(basket), '') AS last_products, max(channel) AS last_channel, max(team) AS last_team,
       max(province) AS province, coalesce(any_value(status), 'unknown') AS last_delivery_status
FROM live LEFT JOIN baskets USING (customer_key) LEFT JOIN parcels USING (customer_key) GROUP BY 1"""

MODEL_EXTRACTS = """
SELECT 'order' AS level, order_id, NULL::BIGINT AS item_id, customer_key, order_date, source, channel, team, owner,
       payment_method, coalesce(is_cancelled, false) AS is_cancelled, coalesce(is_free, false) AS is_free,
       NULL AS sku, NULL AS product, NULL AS qty, amount_inc_vat
FROM shop_orders WHERE order_date IS NOT NULL
UNION ALL BY NAME
SELECT 'line' AS level, order_id, item_id, customer_key, order_date, sku, product, qty, l.amount_inc_vat
FROM order_lines l JOIN shop_orders USING (order_id) WHERE order_date IS NOT NULL"""

REPURCHASE_CYCLES = """
WITH purchases AS (
    SELECT DISTINCT customer_key, product, order_date FROM order_lines JOIN shop_orders USING (order_id)
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND is_cancelled IS NOT true
      AND product IS NOT NULL AND sku <> '')
SELECT product, count(DISTINCT customer_key) AS customers,
       count(DISTINCT customer_key) FILTER (WHERE gap IS NOT NULL) AS repeat_customers, count(gap) AS gaps,
       avg(gap) AS mean_gap_days, median(gap)::DOUBLE AS median_gap_days
FROM (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_key, product ORDER BY order_date) AS gap
      FROM purchases)
GROUP BY 1"""
