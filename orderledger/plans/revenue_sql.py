"""Reference SQL for the revenue jobs. A recursive CTE assigns pooled orders to buckets sequentially."""

from orderledger.plans.common_sql import (
    IS_RAW,
    LINKS,
    round_to_cents,
    money_sum,
    rule,
    normalize_whitespace,
)
from orderledger.settings import BUCKETS

REPORTED_REVENUE = f"""
WITH RECURSIVE
figures AS (
    SELECT kind, ref, CASE WHEN kind = 'target' THEN report_date END AS day, arg_max(amount, input_id) AS amount
    FROM revenue_inputs WHERE amount IS NOT NULL AND (kind <> 'target' OR report_date IS NOT NULL) GROUP BY 1, 2, 3),
day_totals AS (SELECT day AS order_date, amount AS target FROM figures WHERE kind = 'target' AND ref = '__TOTAL__'),
eligible AS (
    SELECT order_id, amount_inc_vat AS amount_before, strftime(order_date, '%Y-%m') AS month,
           coalesce(nullif({normalize_whitespace("source_channel")}, ''), {normalize_whitespace("channel")}) AS platform
    FROM shop_orders WHERE order_date <= DATE '2026-05-31' AND {IS_RAW} AND amount_inc_vat > 0),
payouts AS (
    SELECT order_id, arg_min(ref, place) AS ref, arg_min(amount, place) AS paid
    FROM (SELECT order_id, external_id AS ref, place FROM {LINKS}
          UNION ALL SELECT order_id, regexp_replace(order_id, '^MKP-', ''), 2147483647 FROM shop_orders)
    JOIN figures USING (ref) WHERE kind = 'settlement' GROUP BY 1),
settled AS (
    SELECT e.order_id, platform, amount_before,
           CASE WHEN paid > 0 THEN paid
                ELSE coalesce({round_to_cents("amount_before::DOUBLE * f.amount::DOUBLE")}, amount_before) END AS amount_after,
           CASE WHEN paid > 0 THEN 'mkp_settled' WHEN f.ref IS NOT NULL THEN 'mkp_factor' END AS rule,
           CASE WHEN paid > 0 THEN p.ref ELSE f.ref END AS ref
    FROM eligible e LEFT JOIN payouts p USING (order_id)
    LEFT JOIN figures f ON f.kind = 'factor' AND f.ref = platform || '|' || month
    WHERE platform IN ('Shopee', 'Lazada', 'Tiktok', 'Tiktok Shop')),
targets AS (
    SELECT order_date, bucket, list_position({list(BUCKETS)}, bucket) AS bucket_no, coalesce(amount, 0) AS target
    FROM (SELECT order_date, unnest({list(BUCKETS)}) AS bucket FROM day_totals)
    LEFT JOIN figures ON kind = 'target' AND day = order_date AND ref = bucket),
covered AS (
    SELECT o.*, coalesce(target <= 0, true) AS pooled
    FROM (SELECT order_id, order_date, coalesce(amount_after, amount_inc_vat, 0) AS amount, rule IS NOT NULL AS locked,
                 coalesce({rule("source_bucket", "source_channel")}, {rule("intro_bucket", "lead_intro")},
                          {rule("channel_bucket", "channel")}) AS bucket_raw
          FROM shop_orders JOIN day_totals USING (order_date) LEFT JOIN settled USING (order_id)
          WHERE order_date <= DATE '2026-06-30' AND {IS_RAW}) o
    LEFT JOIN targets t ON t.order_date = o.order_date AND bucket = bucket_raw),
pool AS (
    SELECT order_id, order_date, amount,
           row_number() OVER (PARTITION BY order_date ORDER BY amount DESC, order_id) AS turn
    FROM covered WHERE pooled),
turns AS (
    SELECT t.order_date, 0::BIGINT AS turn, NULL::VARCHAR AS order_id, NULL::INTEGER AS chosen,
           list(CASE WHEN target > 0 THEN ((target - coalesce(held, 0)) * 100)::BIGINT END ORDER BY bucket_no) AS gaps
    FROM targets t LEFT JOIN (SELECT order_date, bucket_raw AS bucket, sum(amount) AS held FROM covered GROUP BY 1, 2)
    USING (order_date, bucket) GROUP BY 1
    UNION ALL
    SELECT order_date, turn, order_id, widest,
           list_transform(gaps, lambda gap, n: CASE WHEN n = widest THEN gap - (amount * 100)::BIGINT ELSE gap END)
    FROM (SELECT p.*, gaps, CASE WHEN list_max(gaps) IS NOT NULL THEN list_position(gaps, list_max(gaps)) END AS widest
          FROM turns t JOIN pool p ON p.order_date = t.order_date AND p.turn = t.turn + 1)),
placed AS (
    SELECT c.*, CASE WHEN pooled THEN coalesce({list(BUCKETS)}[chosen], 'Other') ELSE bucket_raw END AS bucket_used
    FROM covered c LEFT JOIN turns USING (order_id)),
bucket_sales AS (
    SELECT t.order_date, bucket, count(order_id) AS orders, {money_sum("amount")} AS sales, target
    FROM targets t LEFT JOIN placed p ON p.order_date = t.order_date AND bucket_used = bucket
    WHERE t.order_date IN (SELECT order_date FROM placed) GROUP BY t.order_date, bucket, target),
ratios AS (
    SELECT *, CASE WHEN placeable > 0 THEN wanted::DOUBLE / placeable::DOUBLE ELSE 1 END AS spread,
           CASE WHEN sales > 0 THEN target::DOUBLE * spread / sales::DOUBLE END AS ratio
    FROM (SELECT *, sum(target) OVER day AS wanted, sum(target) FILTER (WHERE sales > 0) OVER day AS placeable
          FROM bucket_sales WINDOW day AS (PARTITION BY order_date))),
scaled AS (
    SELECT p.*, ratio, CASE WHEN ratio >= 0 THEN {round_to_cents("amount::DOUBLE * ratio")} ELSE amount END AS calibrated
    FROM placed p JOIN ratios r ON r.order_date = p.order_date AND bucket = bucket_used),
listed AS (
    SELECT order_id, cancel_gross AS listed, file_name FROM cancellations WHERE source = 'manual' AND cancel_gross > 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY cancel_key DESC) = 1),
layers AS (
    SELECT o.*, s.rule, s.ref, bucket_raw, bucket_used, file_name, f.amount AS override,
           coalesce(amount_inc_vat, 0) AS raw_inc_vat, coalesce(s.amount_after, raw_inc_vat) AS after_settling,
           coalesce(calibrated, after_settling) AS after_scaling, coalesce(listed, after_scaling) AS after_listing,
           coalesce(override, after_listing) AS reported_inc_vat
    FROM shop_orders o LEFT JOIN settled s USING (order_id) LEFT JOIN scaled USING (order_id)
    LEFT JOIN listed USING (order_id) LEFT JOIN figures f ON f.kind = 'override' AND f.ref = o.order_id
    WHERE o.order_date IS NOT NULL),
ledger AS (
    SELECT *, (amount_after - amount_before)::DECIMAL(18,2) AS delta,
           amount_after::DOUBLE / nullif(amount_before, 0)::DOUBLE AS ratio
    FROM (SELECT order_id, order_date, 1 AS step, rule, CASE WHEN rule = 'mkp_settled' THEN 1 ELSE 2 END AS layer,
                 raw_inc_vat AS amount_before, after_settling AS amount_after,
                 'platform_report' AS source_kind, ref AS source_ref FROM layers
          UNION ALL SELECT order_id, order_date, 2, 'daily_calibration', 3, after_settling, after_scaling,
                           'sales_report', order_date || '|' || bucket_used FROM layers
          UNION ALL SELECT order_id, order_date, 3, 'manual_cancel_amount', 4, after_scaling, after_listing,
                           'cancel_file', file_name FROM layers
          UNION ALL SELECT order_id, order_date, 4, 'manual_override', 4, after_listing, override, 'operator', NULL
                    FROM layers WHERE override IS NOT NULL)
    WHERE amount_after <> amount_before OR step = 4),
revenue AS (
    SELECT l.*, (reported_inc_vat - raw_inc_vat)::DECIMAL(18,2) AS total_delta, rule IS NOT NULL AS is_locked,
           reported_inc_vat::DOUBLE / nullif(raw_inc_vat, 0)::DOUBLE AS total_ratio,
           coalesce(rules, '') AS rules_applied, coalesce(entries, 0)::INTEGER AS n_adjustments
    FROM layers l LEFT JOIN (SELECT order_id, string_agg(rule, '>' ORDER BY step) AS rules, count(*) AS entries
                             FROM ledger GROUP BY 1) USING (order_id)),
audit AS (
    SELECT *, (reported - target)::DECIMAL(18,2) AS difference, abs(reported - target) <= 1 AS agrees
    FROM (SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders, {money_sum("raw_inc_vat")} AS raw,
                 {money_sum("reported_inc_vat")} AS reported, {money_sum("total_delta")} AS delta,
                 count(*) FILTER (WHERE n_adjustments > 0) AS adjusted_orders,
                 count(*) FILTER (WHERE data_state = 'pre_reconciled') AS pre_reconciled FROM revenue GROUP BY 1)
    LEFT JOIN (SELECT strftime(order_date, '%Y-%m') AS month, {money_sum("target")} AS target
               FROM day_totals GROUP BY 1)
    USING (month))
"""

SETTLE_MARKETPLACE = f"{REPORTED_REVENUE} SELECT * FROM settled"

ASSIGN_REPORT_BUCKETS = f"{REPORTED_REVENUE} SELECT order_id, order_date, amount, bucket_raw, bucket_used, pooled FROM placed"

CALIBRATE_DAILY = f"""{REPORTED_REVENUE}
SELECT order_date, bucket, orders, sales, target, target <> 0 AND sales <= 0 AS orphan, spread, ratio,
       (SELECT {money_sum("calibrated")} FROM scaled s
        WHERE s.order_date = r.order_date AND bucket_used = bucket) AS calibrated
FROM ratios r WHERE orders > 0 OR target <> 0"""

CALIBRATE_GUARDED = f"""{REPORTED_REVENUE}
SELECT order_id, bucket_used, amount AS amount_before, ratio,
       CASE WHEN ratio IS NULL OR ratio < 0 THEN 'no_ratio' WHEN ratio > 5 OR ratio < 0.2 THEN 'capped'
            WHEN locked THEN 'locked' ELSE 'scaled' END AS outcome,
       CASE WHEN outcome = 'scaled' THEN calibrated ELSE amount END AS amount_after
FROM scaled"""

RECONCILE_REVENUE = f"""{REPORTED_REVENUE}
SELECT order_id, order_date, raw_inc_vat, reported_inc_vat,
       {round_to_cents("reported_inc_vat::DOUBLE / 1.07")} AS reported_ex_vat,
       total_delta, total_ratio, rules_applied, n_adjustments, is_locked, bucket_used
FROM revenue"""

ADJUSTMENT_LEDGER = f"""{REPORTED_REVENUE}
SELECT order_id, rule, layer, amount_before, amount_after, delta, ratio, source_kind, source_ref FROM ledger"""

ADJUSTMENTS_BY_RULE = f"""{REPORTED_REVENUE}
SELECT rule, (row_number() OVER (ORDER BY abs(sum(delta)) DESC, rule))::INTEGER AS position, source_kind,
       count(*) AS orders, {money_sum("delta")} AS total_delta, min(order_date) AS date_from, max(order_date) AS date_to
FROM ledger GROUP BY rule, source_kind"""

MONTHLY_REVENUE_AUDIT = f"{REPORTED_REVENUE} SELECT * FROM audit"

DAILY_TARGET_VARIANCE = f"""{REPORTED_REVENUE}
SELECT *, (reported - target)::DECIMAL(18,2) AS difference
FROM (SELECT order_date, count(*) AS orders, {money_sum("raw_inc_vat")} AS raw,
             {money_sum("reported_inc_vat")} AS reported
      FROM revenue GROUP BY 1)
LEFT JOIN day_totals USING (order_date)"""

BUCKET_TARGET_VARIANCE = f"""{REPORTED_REVENUE}
SELECT month, bucket, coalesce(sold, 0) AS orders, coalesce(sales, 0) AS reported, target,
       (reported - target)::DECIMAL(18,2) AS difference
FROM (SELECT strftime(order_date, '%Y-%m') AS month, coalesce(bucket_used, 'unassigned') AS bucket, count(*) AS sold,
             {money_sum("reported_inc_vat")} AS sales FROM revenue GROUP BY 1, 2)
FULL JOIN (SELECT strftime(day, '%Y-%m') AS month, ref AS bucket, {money_sum("amount")} AS target
           FROM figures WHERE kind = 'target' AND ref <> '__TOTAL__' GROUP BY 1, 2) USING (month, bucket)"""

ORDER_TRACE = f"""{REPORTED_REVENUE}
SELECT order_id, o.order_date, o.source, o.loaded_from, coalesce(o.amount_inc_vat, 0) AS raw_inc_vat,
       coalesce(r.reported_inc_vat, o.amount_inc_vat, 0) AS reported_inc_vat, bucket_raw, bucket_used,
       coalesce((SELECT string_agg(l.rule || ' ' || amount_before || '>' || amount_after, '; ' ORDER BY step)
                 FROM ledger l WHERE l.order_id = o.order_id), '') AS trail
FROM shop_orders o LEFT JOIN revenue r USING (order_id)"""
