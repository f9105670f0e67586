"""Reference SQL for the output of the cleansing jobs."""

from orderledger.plans.common_sql import (
    POSTCODE_IN_ADDRESS,
    QUANTITY,
    cell,
    round_to_cents,
    number,
    ascii_upper,
    rule,
    round_to_integer,
)

CLEAN_AMOUNTS = f"""
SELECT batch_id, row_no, field,
       CASE WHEN {cell("raw")} IS NULL THEN 'blank' WHEN {number("raw")} IS NULL THEN 'junk' ELSE 'number' END AS state,
       {round_to_cents(number("raw"))} AS amount, coalesce(amount, 0) AS amount_or_zero,
       {round_to_cents("amount_or_zero::DOUBLE / 1.07")} AS ex_vat, {round_to_cents("ex_vat::DOUBLE * 1.07")} AS with_vat
FROM (UNPIVOT (SELECT batch_id, row_no, total, net, cod, price FROM chat_rows)
      ON total, net, cod, price INTO NAME field VALUE raw)"""

RESOLVED_ADDRESSES = f"""
WITH cells AS (
    SELECT batch_id, row_no, {cell("address")} AS address, {cell("province")} AS stated, {cell("postcode")} AS code
    FROM chat_rows WHERE {cell("order_no")} IS NOT NULL),
resolved AS (
    SELECT *, coalesce(stated, {rule("province", "address")}) AS province,
           coalesce(code, {POSTCODE_IN_ADDRESS}) AS postcode
    FROM cells)
SELECT batch_id, row_no, province,
       CASE WHEN stated IS NOT NULL THEN 'field' WHEN province IS NOT NULL THEN 'parsed'
            ELSE 'unknown' END AS province_source,
       postcode,
       nullif(concat_ws(' ', address, CASE WHEN NOT contains(coalesce(address, ''), province) THEN 'จ.' || province END,
                        CASE WHEN NOT contains(coalesce(address, ''), postcode) THEN postcode END), '') AS full_address
FROM resolved"""

ATTRIBUTED_ORDERS = f"""
WITH owned AS (
    SELECT batch_id, row_no, coalesce({rule("staff", "nickname")}, nickname) AS owner,
           concat_ws(', ', regexp_replace({cell("source")}, ' */ *', ' : '),
                     CASE WHEN {number("cod")} > 0 THEN 'COD' ELSE 'transfer' END) AS lead_intro
    FROM (SELECT *, {cell("staff")} AS nickname FROM chat_rows) WHERE {cell("order_no")} IS NOT NULL),
channelled AS (
    SELECT *, CASE WHEN {rule("staff_team", "owner")} = 'telesales' THEN 'Telesales'
                   ELSE coalesce({rule("channel", "lead_intro")}, 'unknown') END AS channel
    FROM owned)
SELECT *, coalesce({rule("page", "lead_intro")}, 'none') AS page_key,
       coalesce({rule("channel_team", "channel")}, {rule("staff_team", "owner")}, 'other') AS team,
       CASE WHEN owner = 'Marketplace' OR {rule("marketplace", "lead_intro")} IS NOT NULL THEN 'marketplace'
            ELSE coalesce({rule("payment", "lead_intro")}, 'unknown') END AS payment_method
FROM channelled"""

CLASSIFIED_LINES = rf"""
WITH named AS (
    SELECT batch_id, row_no, given, coalesce(given, {rule("sku_guess", "title")}) AS sku,
           coalesce({rule("sku_name", "given")},
                    nullif(regexp_replace(title, '^\([^)]*\) ?', ''), ''), given) AS product_raw
    FROM (SELECT batch_id, row_no, {ascii_upper(cell("sku"))} AS given, {cell("product")} AS title FROM chat_rows)
    WHERE given IS NOT NULL OR title IS NOT NULL)
SELECT batch_id, row_no, sku, given IS NULL AND sku IS NOT NULL AS sku_guessed, product_raw,
       coalesce({rule("product", "product_raw")}, 'unknown') AS product,
       CASE WHEN {rule("shipping", "product_raw")} IS NOT NULL THEN 'shipping'
            WHEN {rule("bill_level", "product_raw")} IS NOT NULL THEN 'bill_level' ELSE 'product' END AS line_kind,
       {rule("approved", "sku")} IS NOT NULL AS approved, {rule("preorder", "sku")} IS NOT NULL AS preorder,
       {rule("fixed_price", "sku")} IS NOT NULL AS fixed_price
FROM named"""

WHOLE_UNIT_PRICES = f"""
WITH divided AS (
    SELECT item_id, {round_to_integer("coalesce(amount_inc_vat, 0)")} AS total, {round_to_integer(QUANTITY)} AS n,
           CASE WHEN n > 0 THEN floor(total / n)::BIGINT ELSE total END AS price,
           CASE WHEN n > 0 THEN total - price * n ELSE 0 END AS dearer
    FROM order_lines)
SELECT item_id, price AS unit_price, n - dearer AS units FROM divided
UNION ALL SELECT item_id, price + 1, dearer FROM divided WHERE dearer > 0"""
