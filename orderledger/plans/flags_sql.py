"""Reference SQL for the changes made by manual overrides."""

from orderledger.plans.common_sql import rule, normalize_whitespace

OVERRIDE_CHANGES = f"""
SELECT * FROM (
    SELECT o.order_id, o.channel AS old_channel,
           coalesce(CASE WHEN o.channel = 'unknown' AND coalesce({normalize_whitespace("lead_intro")}, '') = ''
                         THEN {rule("owner_channel", "owner")} END, o.channel) AS channel,
           coalesce(o.is_free, false) AS old_is_free,
           coalesce(CASE WHEN flag IS NULL THEN o.is_free ELSE value = '1' END, false) AS is_free
    FROM shop_orders o LEFT JOIN order_flags f ON f.order_id = o.order_id AND flag = 'is_free')
WHERE channel IS DISTINCT FROM old_channel OR is_free <> old_is_free"""
