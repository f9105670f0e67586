"""Reference SQL for the numerator of the conversion rate."""

from orderledger.plans.common_sql import rule

PAGE_CLOSES = f"""
SELECT order_date, page AS page_key, count(*) AS closes, count(*) FILTER (WHERE stated IS NULL) AS inferred
FROM (SELECT order_date, nullif(page_key, '') AS stated, coalesce(stated, {rule("channel_page", "channel")}) AS page
      FROM shop_orders WHERE order_date IS NOT NULL AND is_cancelled IS NOT true)
WHERE page IN ('fb_main', 'fb_garden', 'fb_kitchen', 'fb_studio', 'ig', 'line_main', 'line_club') GROUP BY 1, 2"""
