"""Explicit schemas for the input tables. Columns missing from older files are read as null."""


def _string_columns_ddl(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} STRING" for name in column_names)


CHAT_CELLS = (
    "order_no",
    "status",
    "total",
    "list_value",
    "net",
    "cod",
    "discount",
    "confirmed_date",
    "confirmed_time",
    "created_date",
    "created_time",
    "staff",
    "source",
    "recipient",
    "phone",
    "address",
    "province",
    "postcode",
    "sku",
    "product",
    "qty",
    "price",
    "unit_price",
)
WAREHOUSE_CELLS = (
    "order_no",
    "shop_no",
    "chan_no",
    "channel_name",
    "total_price",
    "order_status",
    "mkp_status",
    "shipment_status",
    "created_at",
    "paid_at",
    "instructed_at",
    "shipped_at",
    "delivered_at",
    "updated_at",
    "ship_name",
    "ship_phone",
    "ship_address",
    "ship_postcode",
    "tracking_no",
    "shop_sku",
    "warehouse_sku",
    "product",
    "qty",
    "unit_price",
)
EXTERNAL_IDS_TYPE = "ARRAY<STRUCT<system: STRING, external_id: STRING>>"
# A file's position in load order; see ``operators.versions``. Merges populate ``batch_id`` and all later columns.
VERSION_TYPE = "STRUCT<is_day_sheet: BOOLEAN, after_batch_id: BIGINT, staged_id: BIGINT, feed: INT>"

TABLE_SCHEMAS = {
    "shop_rules": "rule_no BIGINT, rule_set STRING, token STRING, whole_text BOOLEAN, label STRING",
    "chat_rows": f"batch_id BIGINT, row_no INT, file_name STRING, {_string_columns_ddl(CHAT_CELLS)}",
    "warehouse_rows": f"batch_id BIGINT, row_no INT, file_name STRING, {_string_columns_ddl(WAREHOUSE_CELLS)}",
    "sheet_rows": "batch_id BIGINT, file_name STRING, sheet_no INT, sheet_name STRING, row_no INT, cells ARRAY<STRING>",
    "shop_files": "file_id BIGINT, folder STRING, file_name STRING, arrived_at TIMESTAMP_NTZ, content BINARY",
    "shop_orders": f"""
        order_id STRING, source STRING, order_date DATE, order_ts TIMESTAMP_NTZ, channel STRING,
        source_channel STRING, lead_intro STRING, page_key STRING, team STRING, owner STRING, payment_method STRING,
        customer_key STRING, phone_clean STRING, name_raw STRING, address STRING, province STRING, postcode STRING,
        amount_ex_vat DECIMAL(18,2), amount_inc_vat DECIMAL(18,2), mc_order_no STRING, tracking_no STRING,
        is_free BOOLEAN, is_cancelled BOOLEAN, cancel_gross DECIMAL(18,2), data_state STRING, loaded_from STRING,
        external_ids {EXTERNAL_IDS_TYPE},
        batch_id BIGINT, version {VERSION_TYPE}, tracking_version {VERSION_TYPE}, channel_version {VERSION_TYPE},
        known_since {VERSION_TYPE}, loaded_ids {EXTERNAL_IDS_TYPE}, is_retired BOOLEAN""",
    "order_lines": f"""
        item_id BIGINT, order_id STRING, line_seq INT, sku STRING, product STRING, product_raw STRING, qty DOUBLE,
        discount DECIMAL(18,2), amount_ex_vat DECIMAL(18,2), amount_inc_vat DECIMAL(18,2), note STRING,
        batch_id BIGINT, version {VERSION_TYPE}, filed_under DATE, is_retired BOOLEAN""",
    "delivery_events": """
        event_id BIGINT, order_id STRING, event_date DATE, status STRING, note STRING, added_at TIMESTAMP_NTZ""",
    "cancellations": f"""
        cancel_key STRING, source STRING, channel STRING, cancel_date DATE, cancel_gross DECIMAL(18,2), phone STRING,
        name STRING, mc_no STRING, shop_no STRING, chan_no STRING, order_id STRING, match_status STRING,
        match_method STRING, confirmed_by STRING, file_name STRING, first_seen_at TIMESTAMP_NTZ,
        batch_id BIGINT, version {VERSION_TYPE}""",
    "revenue_inputs": """
        input_id BIGINT, kind STRING, ref STRING, report_date DATE, amount DECIMAL(18,2), source_file STRING,
        after_input_id BIGINT""",
    "order_flags": "order_id STRING, flag STRING, value STRING, reason STRING, set_by STRING, set_at TIMESTAMP_NTZ",
    "issue_register": """
        rule STRING, entity_id STRING, entity_date STRING, scope STRING, severity STRING, status STRING,
        first_run_id BIGINT, last_run_id BIGINT, seen_count INT, status_note STRING""",
}
