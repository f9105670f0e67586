"""Helpers for writing small input tables. All names, numbers and addresses in the tests are synthetic."""

import io
import zipfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from orderledger import schemas

# Keyed by rule set: "token=label" matches the whole text and "token~label" matches a substring.
RULES = {
    "month": "มกราคม~1 | กุมภาพันธ์~2 | มิถุนายน~6 | june~6 | may~5",
    "chat_cancel": "ยกเลิก~cancelled | cancel~cancelled",
    "warehouse_cancel": "cancel~cancelled | return~cancelled | lost=cancelled",
    "legacy_status": "cancel~cancelled | return~returned",
    "known_status": "new=known | delivered=known | shipped=known",
    "delivery": "cancel~cancelled | return~returned | refused~refused | lost~lost"
    " | delivered~delivered | shipped~in_transit",
    "marketplace": "shopee~shopee | lazada~lazada | tik tok~tiktok",
    "platform": "shopee~shopee | lazada~lazada | line~line",
    "channel": "line=LINE Direct | garden~Facebook Garden | facebook :~Facebook Main | cod=Walk-in"
    " | shopee~Shopee | line~LINE",
    "warehouse_channel": "shopee~Shopee | lazada~Lazada | facebook~Facebook Main",
    "page": "instagram~ig | garden~fb_garden | facebook :~fb_main | line~line_main",
    "channel_page": "Facebook Main=fb_main | LINE=line_main | Shopee=elsewhere",
    "payment": "cod~cod | ปลายทาง~cod | transfer~transfer",
    "staff": "mémo=Mémo Lark | o'neil=O'Neil ${x} \\ | kite=Kite Vale | Mémo Lark=Mémo Lark",
    "staff_team": "Mémo Lark=admin | Kite Vale=telesales",
    "channel_team": "Facebook Main=admin | LINE=crm | Telesales=telesales",
    "owner_channel": "Kite Vale=Telesales",
    "source_bucket": "Facebook=Facebook | Shopee=Shopee | Call=Other | Fair=Not A Bucket",
    "intro_bucket": "facebook~Facebook | lazada~Lazada | line~Line OA",
    "channel_bucket": "Facebook Main=Facebook | Shopee=Shopee | Lazada=Lazada | CRM=CRM",
    "sku_name": "TEA-1=Green Tea 30 g | BALM-1=Lip Balm | SHIP=Shipping fee",
    "product": "duo set~Duo | tea~Tea | balm~Balm | ชา~Tea | (a+b)~Mix",
    "sku_guess": "tea~TEA-1 | balm~BALM-1",
    "shipping": "shipping~shipping | ค่าส่ง~shipping",
    "bill_level": "bill discount~bill_level",
    "approved": "TEA-1=approved | BALM-1=approved",
    "preorder": "SOAP-1=preorder",
    "fixed_price": "BALM-1=fixed_price",
    "province": "มวง.~วีเคนคร | รินนาบุรีใหม่~รินนาบุรีใหม่ | รินนาบุรี~รินนาบุรี | วีเคนคร~วีเคนคร",
    "metro": "วีเคนคร=metro",
    "sales_code": "facebook :~S11 | call,~S18 | line~S16 | shopee~none",
}
SHEET_FIELDS = """report_date upsell returns lead_id lead_value purchase_date orig_value intro name line_value promo
    sale delivery_text payment channel social_name order_id order_date amount day page new_cust orders phone_new
    chat_new customer_no paid_date pre_tax grand_total order_total line_total""".split()


def make_rule_rows() -> list[dict]:
    fields = dict.fromkeys(
        [*SHEET_FIELDS, *schemas.CHAT_CELLS, *schemas.WAREHOUSE_CELLS]
    )
    header_rules = " | ".join(
        [*(f"{field.replace('_', ' ')}={field}" for field in fields), "มือถือ=phone"]
    )
    rules = [
        (name, rule)
        for name, spec in {**RULES, "header": header_rules}.items()
        for rule in spec.split(" | ")
    ]
    return [
        dict(
            zip(("token", "label"), rule.replace("~", "=").split("=")),
            rule_no=rule_no,
            rule_set=name,
            whole_text="=" in rule,
        )
        for rule_no, (name, rule) in enumerate(rules)
    ]


def _coerce_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value)).quantize(Decimal("0.01"))
    if isinstance(value, str) and pa.types.is_temporal(arrow_type):
        return (
            date.fromisoformat(value)
            if pa.types.is_date(arrow_type)
            else datetime.fromisoformat(value)
        )
    return value


def write_table(path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file. Dates and amounts may be strings; omitted columns are null."""
    schema = to_arrow_schema(DataType.fromDDL(schemas.TABLE_SCHEMAS[table_name]))
    assert all(set(row) <= set(schema.names) for row in rows)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    typed_rows = [
        {field.name: _coerce_value(row.get(field.name), field.type) for field in schema}
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_shop(folder, **tables: list[dict] | None) -> str:
    """Write a complete data folder. Omitted tables are written empty, and tables passed as None are skipped."""
    for name, rows in {
        **dict.fromkeys(schemas.TABLE_SCHEMAS, []),
        "shop_rules": make_rule_rows(),
        **tables,
    }.items():
        if rows is not None:
            write_table(Path(folder) / f"{name}.parquet", name, rows)
    return str(folder)


def append_input_file(data_dir, table_name: str, rows: list[dict]) -> None:
    """Add a Parquet file to an input table's folder."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    write_table(
        table_dir / f"arrival-{len(list(table_dir.glob('*')))}.parquet",
        table_name,
        rows,
    )


def export(batch_id: int, rows: list[dict], file_name: str | None = None) -> list[dict]:
    """Build the rows of one chat or warehouse export file, with row numbers starting at 2."""
    name = file_name or f"export {batch_id}.xlsx"
    return [
        {"batch_id": batch_id, "row_no": row_no, "file_name": name, **row}
        for row_no, row in enumerate(rows, start=2)
    ]


def make_sheet_rows(
    batch_id: int, file_name: str, sheets: dict[str, list[list]]
) -> list[dict]:
    """Build the ``sheet_rows`` records for one workbook."""
    return [
        {
            "batch_id": batch_id,
            "file_name": file_name,
            "sheet_no": sheet_no,
            "sheet_name": name,
            "row_no": row_no,
            "cells": cells,
        }
        for sheet_no, (name, rows) in enumerate(sheets.items(), start=1)
        for row_no, cells in enumerate(rows, start=1)
    ]


def make_shop_file_rows(files: list[tuple[str, str, bytes | str]]) -> list[dict]:
    """Build ``shop_files`` rows from ``(folder, name, content)`` tuples, with ids starting at 1."""
    return [
        {
            "file_id": file_id,
            "folder": folder,
            "file_name": name,
            "arrived_at": datetime(2026, 9, 1 + file_id % 3),
            "content": content.encode() if isinstance(content, str) else content,
        }
        for file_id, (folder, name, content) in enumerate(files, start=1)
    ]


def build_workbook(
    sheets: dict[str, list[list] | str], shared_strings: str = ""
) -> bytes:
    """Build an ``.xlsx`` file. Each sheet is either rows of strings or raw row XML; styles 1 and 2 are date formats."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    styles = '<xf/><xf numFmtId="14"/><xf numFmtId="22"/>'

    def rows_to_xml(rows):
        cells = (
            [
                (
                    f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
                    if text
                    else "<c/>"
                )
                for text in row
            ]
            for row in rows
        )
        return "".join(f"<row>{''.join(row)}</row>" for row in cells)

    # Number the parts in reverse so that the tab order can only be read from the workbook's sheet list.
    numbered_sheets = list(zip(range(len(sheets), 0, -1), sheets.items()))
    parts = {
        "xl/workbook.xml": f"<workbook {main_ns} {rels_ns}><sheets>%s</sheets></workbook>"
        % "".join(
            f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
            for n, (name, _) in numbered_sheets
        ),
        "xl/_rels/workbook.xml.rels": "<Relationships>%s</Relationships>"
        % "".join(
            f'<Relationship Id="rId{n}" Target="{"/xl/" * (n % 2)}worksheets/sheet{n}.xml"/>'
            for n, _ in numbered_sheets
        ),
        "xl/styles.xml": f"<styleSheet {main_ns}><cellXfs>{styles}</cellXfs></styleSheet>",
        **(
            {"xl/sharedStrings.xml": f"<sst {main_ns}>{shared_strings}</sst>"}
            if shared_strings
            else {}
        ),
    }
    for n, (_, rows) in numbered_sheets:
        body = rows if isinstance(rows, str) else rows_to_xml(rows)
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            f"<worksheet {main_ns}><sheetData>{body}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, text in parts.items():
            archive.writestr(zipfile.ZipInfo(path), text)
    return buffer.getvalue()
