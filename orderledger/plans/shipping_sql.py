"""Reference SQL for the shipping jobs."""

from orderledger.plans.common_sql import (
    POSTCODE_IN_ADDRESS,
    QUANTITY,
    round_to_cents,
    ascii_lower,
    rule,
    normalize_whitespace,
    round_to_integer,
)

_SHIPMENT_CTES = f"""
WITH goods AS (SELECT * FROM order_lines WHERE sku <> ''),
contents AS (
    SELECT order_id, CASE WHEN bool_and(approved) THEN 'fulfil' ELSE 'hold' END AS status, bool_or(awaited) AS preorder
    FROM (SELECT order_id, {rule("approved", "sku")} IS NOT NULL AS approved,
                 {rule("preorder", "sku")} IS NOT NULL AS awaited
          FROM goods) GROUP BY 1),
shippable AS (
    SELECT order_id, owner, address, phone_clean AS phone,
           CASE WHEN NOT contains({ascii_lower("name_raw")}, 'deleted') THEN name_raw END AS name,
           coalesce(nullif(postcode, ''), {POSTCODE_IN_ADDRESS}) AS postcode,
           coalesce({rule("payment", "lead_intro")},
                    CASE WHEN payment_method IN ('cod', 'transfer') THEN payment_method END) AS payment,
           coalesce(nullif({normalize_whitespace("province")}, ''), {rule("province", "address")}) AS province,
           coalesce(regexp_replace({rule("sales_code", "lead_intro")}, '^none$', ''),
                    CASE WHEN {rule("staff_team", "owner")} = 'telesales' THEN 'S18' END) AS sales_code
    FROM shop_orders
    WHERE order_date IS NOT NULL AND is_cancelled IS NOT true
      AND coalesce(source, '') NOT IN ('warehouse', 'marketplace')),
routes AS (
    SELECT *, CASE WHEN payment = 'cod' THEN 'cod' ELSE 'prepaid' END
              || CASE WHEN {rule("metro", "province")} IS NULL THEN '_upcountry' ELSE '_metro' END AS delivery_mode,
           CASE WHEN sales_code = 'S18' THEN 'telesales desk'
                ELSE coalesce({rule("staff", "owner")}, owner) END AS seller
    FROM shippable JOIN contents USING (order_id) WHERE payment IS NOT NULL)"""

SHIPMENT_ROUTES = f"""{_SHIPMENT_CTES}
SELECT order_id, payment, province, delivery_mode, status, preorder, sales_code, seller FROM routes"""

MANIFEST_EXCEPTIONS = f"""{_SHIPMENT_CTES}
SELECT order_id, 'skipped' AS outcome, CASE WHEN payment IS NULL THEN 'unknown_payment' ELSE 'no_sku' END AS reasons
FROM shippable ANTI JOIN routes USING (order_id)
UNION ALL
SELECT order_id, 'flagged',
       concat_ws(',', CASE WHEN coalesce({normalize_whitespace("name")}, '') = '' THEN 'no_name'
                           WHEN contains(name, '*') THEN 'masked_name' END,
                 CASE WHEN coalesce(phone, '') = '' THEN 'no_phone' END,
                 CASE WHEN coalesce(address, '') = '' THEN 'no_address' END,
                 CASE WHEN postcode IS NULL THEN 'no_postcode' END, CASE WHEN province IS NULL THEN 'no_province' END,
                 CASE WHEN sales_code IS NULL THEN 'no_channel' END) AS flaws
FROM routes WHERE flaws <> ''"""

_FIRST_ROW_COLUMNS = ", ".join(
    f"CASE WHEN position = 1 THEN {name} END AS {name}"
    for name in (
        "name",
        "phone",
        "address",
        "postcode",
        "delivery_mode",
        "status",
        "sales_code",
        "seller",
    )
)
SHIPMENT_MANIFEST = f"""{_SHIPMENT_CTES},
valued AS (
    SELECT order_id, sku, {QUANTITY} AS quantity,
           row_number() OVER (PARTITION BY order_id ORDER BY line_seq NULLS FIRST, item_id) AS place,
           CASE WHEN count(*) OVER (PARTITION BY order_id) = 1 AND qty = 1 AND {rule("fixed_price", "sku")} IS NOT NULL
                THEN 300 ELSE coalesce(amount_ex_vat, 0) * 1.07 END AS worth
    FROM goods),
rounded AS (
    SELECT *, floor(worth) + (row_number() OVER (PARTITION BY order_id ORDER BY worth - floor(worth) DESC, place)
                              <= {round_to_integer("sum(worth) OVER lines")} - sum(floor(worth)) OVER lines)::INTEGER AS baht
    FROM valued WINDOW lines AS (PARTITION BY order_id)),
skus AS (
    SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY min(place)))::INTEGER AS position, sku,
           sum(quantity)::DOUBLE AS qty, sum(baht)::BIGINT AS total
    FROM rounded GROUP BY order_id, sku)
SELECT skus.*, {round_to_cents("CASE WHEN qty > 0 THEN total / qty ELSE total END")} AS price, {_FIRST_ROW_COLUMNS}
FROM skus JOIN routes USING (order_id)"""
