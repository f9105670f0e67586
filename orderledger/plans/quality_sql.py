"""Reference SQL for the data quality checks and issue lists."""

from orderledger.plans.common_sql import IS_RAW, LAST_ORDER_DATE, rule
from orderledger.plans.revenue_sql import REPORTED_REVENUE

_RECENT_ORDERS_CTE = (
    f"recent AS (SELECT * FROM shop_orders WHERE order_date >= {LAST_ORDER_DATE} - 90)"
)

ORDER_FINDINGS = f"""
WITH {_RECENT_ORDERS_CTE}
SELECT 'missing_order_date' AS rule, order_id AS entity_id, 'error' AS severity
FROM shop_orders WHERE order_date IS NULL
UNION ALL SELECT 'negative_amount', order_id, 'error' FROM recent WHERE amount_inc_vat < 0
UNION ALL SELECT 'zero_amount_not_free', order_id, 'warning' FROM recent
          WHERE amount_inc_vat = 0 AND is_free IS NOT true
UNION ALL SELECT 'missing_customer', order_id, 'warning' FROM recent
          WHERE coalesce(customer_key, '') = '' AND source NOT ILIKE 'marketplace%'
UNION ALL SELECT 'unknown_channel', order_id, 'warning' FROM recent WHERE channel = 'unknown'"""

LINE_FINDINGS = f"""
WITH {_RECENT_ORDERS_CTE}
SELECT 'missing_sku' AS rule, order_id AS entity_id, 'warning' AS severity FROM order_lines JOIN recent USING (order_id)
WHERE coalesce(sku, '') = '' AND {rule("bill_level", "product_raw")} IS NULL AND {rule("bill_level", "product")} IS NULL
UNION SELECT 'orphan_items', order_id, 'warning' FROM order_lines ANTI JOIN shop_orders USING (order_id)
      WHERE order_id IS NOT NULL
UNION SELECT 'item_total_mismatch', order_id, 'warning' FROM order_lines l JOIN recent o USING (order_id)
      GROUP BY order_id, o.amount_ex_vat HAVING abs(coalesce(sum(l.amount_ex_vat), 0) - o.amount_ex_vat) > 1"""

REVENUE_FINDINGS = f"""{REPORTED_REVENUE}, {_RECENT_ORDERS_CTE}
SELECT 'sales_report_channel_sum' AS rule, day::VARCHAR AS entity_id, 'error' AS severity
FROM figures JOIN day_totals ON day = order_date WHERE ref <> '__TOTAL__'
GROUP BY day, target HAVING abs(sum(amount) - target) > 0.5
UNION SELECT 'sales_report_gap', order_date::VARCHAR, 'warning' FROM recent ANTI JOIN day_totals USING (order_date)
      WHERE {IS_RAW} AND order_date <= (SELECT max(day) FROM figures)
UNION SELECT 'calibration_large_ratio', order_id, 'warning' FROM ledger
      WHERE layer = 3 AND amount_before <> 0 AND abs(delta) * 5 > abs(amount_before)
UNION SELECT 'revenue_truth_missing', order_id, 'warning' FROM shop_orders
      WHERE starts_with(order_id, 'MKP-') AND {IS_RAW} AND order_date <= DATE '2026-05-31'
        AND order_id NOT IN (SELECT order_id FROM ledger WHERE layer <= 2)
UNION SELECT 'reported_vs_report', month, 'warning' FROM audit WHERE NOT agrees"""

UNLISTED_SOURCES = f"""
SELECT source, max(order_date) AS last_order, count(*) AS orders FROM shop_orders
WHERE source IS NULL OR source NOT IN ('chat', 'warehouse', 'marketplace')
GROUP BY 1 HAVING max(order_date) >= {LAST_ORDER_DATE} - 21"""

TRIAGED_ISSUES = """
WITH triaged AS (
    SELECT rule, scope,
           rule = 'missing_customer' AND coalesce(scope, 'current') = 'current' AND status = 'NEW' AS touched,
           CASE WHEN touched THEN 'REVIEWED' ELSE status END AS state
    FROM issue_register),
sorted AS (
    SELECT *, CASE WHEN state = 'RESOLVED' THEN 'resolved' WHEN scope = 'historical' THEN 'historical'
                   WHEN state IN ('NEW', 'REVIEWED', 'IGNORED') THEN 'current_' || lower(state)
                   ELSE 'other' END AS category
    FROM triaged)
SELECT rule, category, count(*) AS issues, count(*) FILTER (WHERE touched) AS changed
FROM sorted GROUP BY GROUPING SETS ((rule, category), (category))"""

ISSUE_WORKLIST = """
SELECT rule, entity_id, row_number() OVER newest AS position, entity_date, severity, seen_count, status_note,
       row_number() OVER newest <= 5 AS is_sample
FROM issue_register WHERE status = 'NEW' AND coalesce(scope, 'current') = 'current'
WINDOW newest AS (PARTITION BY rule ORDER BY entity_date DESC NULLS LAST, entity_id)"""
