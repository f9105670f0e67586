"""Reference SQL for each cancellation matching strategy. Each notice is joined to candidate orders independently."""

from orderledger.plans.common_sql import (
    LINKS,
    WHITESPACE_CHARS,
    ascii_upper,
    rule,
    round_to_integer,
)

_MATCH_INPUT_CTES = f"""
WITH notices AS (
    SELECT *, {round_to_integer("coalesce(cancel_gross, 0)")} AS baht FROM cancellations WHERE order_id IS NULL),
free AS (
    SELECT *, {round_to_integer("coalesce(amount_inc_vat, 0)")} AS baht
    FROM shop_orders ANTI JOIN cancellations USING (order_id))"""

MATCHES_BY_NUMBER = f"""{_MATCH_INPUT_CTES},
numbers AS (
    SELECT 'id' AS kind, order_id AS number, order_id FROM free
    UNION ALL SELECT 'mc', mc_order_no, order_id FROM free
    UNION ALL SELECT 'in ' || system, external_id, order_id FROM {LINKS} SEMI JOIN free USING (order_id)),
probes AS (
    SELECT cancel_key, unnest(range(13)) AS rank,
           unnest(['id', 'id', 'in shop_order_no', 'id', 'in shopee', 'in lazada', 'in tiktok',
                   'id', 'in shopee', 'in lazada', 'in tiktok', 'mc', 'in warehouse']) AS kind,
           unnest([shop_no, {ascii_upper("shop_no")}, shop_no, 'MKP-' || nullif(chan_no, ''), chan_no, chan_no, chan_no,
                   'MKP-' || nullif(cancel_key, ''), cancel_key, cancel_key, cancel_key, mc_no, mc_no]) AS number
    FROM notices),
found AS (
    SELECT cancel_key, rank, order_id FROM probes JOIN numbers USING (kind, number) WHERE number <> ''
    QUALIFY row_number() OVER (PARTITION BY cancel_key ORDER BY rank, order_id) = 1)
SELECT cancel_key,
       CASE WHEN rank IS NOT NULL THEN 'matched'
            WHEN source = 'warehouse' AND concat(shop_no, chan_no, mc_no) <> '' THEN 'no_source_order'
            ELSE 'unmatched' END AS match_status,
       CASE WHEN rank < 3 THEN 'shop_no' WHEN rank < 11 THEN 'platform_no' WHEN rank < 13 THEN 'warehouse_no' END
           AS match_method,
       found.order_id
FROM notices LEFT JOIN found USING (cancel_key)"""

MATCHES_BY_CONTACT = rf"""{_MATCH_INPUT_CTES},
contacts AS (
    SELECT order_id, order_date, baht, unnest(['phone', 'name']) AS kind, unnest([9, 4]) AS shortest,
           unnest([phone_clean, name_raw]) AS raw,
           unnest([right(regexp_replace(phone_clean, '\D', '', 'g'), 9),
                   lower(regexp_replace(name_raw, '[{WHITESPACE_CHARS}\x{{200b}}]', '', 'g'))]) AS contact
    FROM free),
pools AS (
    SELECT cancel_key, kind, count(*) AS candidates,
           CASE WHEN count(*) = 1 THEN min(c.order_id)
                WHEN count(*) FILTER (WHERE order_date = cancel_date) = 1
                THEN min(c.order_id) FILTER (WHERE order_date = cancel_date)
                WHEN count(*) FILTER (WHERE order_date = cancel_date - 1) = 1
                THEN min(c.order_id) FILTER (WHERE order_date = cancel_date - 1) END AS chosen
    FROM (SELECT *, unnest(['phone', 'name']) AS kind, unnest([phone, name]) AS contact FROM notices)
    JOIN contacts c USING (kind, contact, baht)
    WHERE length(contact) >= shortest AND NOT contains(raw, '*') GROUP BY 1, 2)
SELECT n.cancel_key, coalesce(p.chosen, m.chosen) AS order_id,
       CASE WHEN p.chosen IS NOT NULL THEN 'phone' WHEN m.chosen IS NOT NULL THEN 'name' END AS match_method,
       coalesce(p.candidates, 0) AS phone_candidates, coalesce(m.candidates, 0) AS name_candidates
FROM notices n LEFT JOIN pools p ON p.cancel_key = n.cancel_key AND p.kind = 'phone'
LEFT JOIN pools m ON m.cancel_key = n.cancel_key AND m.kind = 'name'"""

MATCHES_BY_DATE_AND_AMOUNT = f"""{_MATCH_INPUT_CTES}
SELECT cancel_key,
       CASE count(o.order_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS match_status,
       CASE WHEN count(o.order_id) = 1 THEN min(o.order_id) END AS order_id, count(o.order_id) AS candidates
FROM (SELECT *, {rule("platform", "channel")} AS platform FROM notices) n
LEFT JOIN (SELECT *, {rule("platform", "concat_ws(' ', lead_intro, source, channel, owner)")} AS platform FROM free) o
    ON n.cancel_gross <> 0 AND order_date = cancel_date AND o.baht = n.baht AND coalesce(o.platform = n.platform, true)
GROUP BY 1"""
