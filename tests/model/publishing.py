"""Reference model for delivered files, PII scans and pre-publish validation."""

import hashlib
import json
import re

MARTS = """summary daily daily_channel daily_team payments owners products items promotions sets monthly delivery
    reconciliation revenue_audit conversion""".split()
THAI_CHAR_CLASS = f"[{chr(0xE00)}-{chr(0xE7F)}]"
PII_PATTERNS = {
    "mobile": r"(?<!\d)(0|66)[689]\d{8}(?!\d)",
    "dashed_phone": r"(?<!\d)0\d{1,2}[-\s]\d{3}[-\s]\d{4}(?!\d)",
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "chat_id": r"(?i)(line\s*id|ไลน์\s*ไอดี)\s*[:：=]\s*[@A-Za-z0-9._-]{3,}",
    "tax_id": r"(?<!\d)\d{13}(?!\d)",
    "masked_name": THAI_CHAR_CLASS + r"\*{3,}" + THAI_CHAR_CLASS,
    "parcel_no": r"\b[A-Z]{2}\d{9}TH\b",
    "address": r"\d+/\d+[^\n]{0,40}(ต\.|อ\.|ตำบล|อำเภอ|แขวง|เขต)",
}


def is_malformed(content):
    try:
        payload = json.loads(content.decode(), parse_constant=lambda name: int(name))
    except (ValueError, RecursionError):
        return True
    if type(payload) is dict and payload.get("format") == "table":
        columns = payload.get("cols")
        rows = payload.get("rows")
        return not (
            type(columns) is type(rows) is list
            and all(type(row) is list and len(row) == len(columns) for row in rows)
        )
    return False


def decode_records(payload):
    if type(payload) is list:
        return payload
    if type(payload) is not dict or payload.get("format") != "table":
        return [payload]
    dictionaries = payload["dict"] if type(payload.get("dict")) is dict else {}

    def decode_cell(column, cell):
        if type(dictionaries.get(column)) is not list:
            return cell
        return (
            dictionaries[column][cell]
            if type(cell) is int and 0 <= cell < len(dictionaries[column])
            else None
        )

    return [
        {
            col: decode_cell(col, cell)
            for col, cell in zip(payload["cols"], row)
            if type(col) is str
        }
        for row in payload["rows"]
    ]


def to_typed_values(value):
    as_json = (
        json.dumps(value, ensure_ascii=False)
        if type(value) in (bool, list, dict)
        else None
    )
    return (
        value if type(value) is str else None,
        float(value) if type(value) in (int, float) else None,
        as_json,
    )
