"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected output as a DuckDB query over the input tables. Jobs never run these
queries; they are an independent reference implementation that the tests compare job output against.
"""

from string import ascii_lowercase, ascii_uppercase

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def normalize_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def ascii_upper(text: str) -> str:
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def cell(raw: str) -> str:
    return f"CASE WHEN {ascii_lower(normalize_whitespace(raw))} NOT IN ('', '-', 'n/a', 'na', 'none') THEN {normalize_whitespace(raw)} END"


def number(raw: str) -> str:
    stripped = f"regexp_replace({raw}, '[,฿${WHITESPACE_CHARS}]', '', 'g')"
    return (
        rf"TRY_CAST(regexp_extract({stripped}, '^[+-]?\d{{1,12}}(\.\d+)?$') AS DOUBLE)"
    )


def rule(rule_set: str, text: str) -> str:
    key = ascii_lower(normalize_whitespace(text))
    return f"""(SELECT arg_min(r.label, r.rule_no) FROM shop_rules r
        WHERE r.rule_set = '{rule_set}' AND {key} <> ''
          AND CASE WHEN r.whole_text THEN {key} = {ascii_lower("r.token")} ELSE contains({key}, {ascii_lower("r.token")}) END)"""


def round_to_integer(value: str) -> str:
    return f"CAST(round_even(CAST({value} AS DOUBLE), 0) AS BIGINT)"


def round_to_cents(value: str) -> str:
    return f"CAST({round_to_integer(f'CAST({value} AS DOUBLE) * 100')} * 0.01 AS DECIMAL(18,2))"


def money_sum(amount: str, condition: str = "true") -> str:
    return (
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS DECIMAL(18,2))"
    )


QUANTITY = "CASE WHEN isfinite(qty) THEN CAST(qty AS DECIMAL(38,9)) ELSE 0 END"
TEAM = f"CASE WHEN {ascii_lower('team')} IN ('admin', 'crm', 'telesales') THEN {ascii_lower('team')} ELSE 'other' END"
IS_RAW = "coalesce(data_state, 'raw') = 'raw'"
IS_COMPLETE_EVENT = "event_date IS NOT NULL AND order_id <> '' AND status <> ''"
LAST_ORDER_DATE = "(SELECT max(order_date) FROM shop_orders)"
POSTCODE_IN_ADDRESS = r"nullif(regexp_extract(address, '(?:^|[^\p{L}\p{Nd}_])(\d{5})(?:[^\p{L}\p{Nd}_]|$)', 1), '')"
LINKS = """(SELECT order_id, link.system, link.external_id, place
    FROM (SELECT order_id, unnest(external_ids) AS link, generate_subscripts(external_ids, 1) AS place
          FROM shop_orders))"""
