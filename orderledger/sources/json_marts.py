"""Validate and read JSON marts one split at a time. See ``sinks.json_marts`` for the format.

The first pass builds each file's *outline*: one row per segment, the part of an array that falls within one split.
The outline is enough to validate the file, and records which array each split continues and at what offset, so the
second pass can read all splits in parallel.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.operators.groups import broadcast_if_small, join_lookup
from orderledger.sources.json_pieces import (
    CONTINUATION_MARKER,
    parse_split,
    pieces,
    as_single_splits,
)
from orderledger.tasks import map_rows, register_pickle_by_value

register_pickle_by_value(__name__)

_TABLE_MEMBERS = ("format", "cols", "rows", "dict")
_SEGMENT_SCHEMA = """
    file_id BIGINT, start INT, stretch_no INT, error STRING, in_object BOOLEAN, member STRING, entry STRING,
    begins BOOLEAN, says_table BOOLEAN, items INT, min_width INT, max_width INT"""
_VALUE_COLUMNS = ("text_value", "number_value", "json_value")
_CELL_SCHEMA = """
    file_id BIGINT, item_no INT, place INT, field STRING, text_value STRING, number_value DOUBLE, json_value STRING,
    code INT, role STRING"""
_MALFORMED_REASON_SQL = """
    CASE WHEN error IS NOT NULL OR NOT is_table THEN error
         WHEN cols IS NULL THEN 'cols is not an array' WHEN rows IS NULL THEN 'rows is not an array'
         WHEN min_width != cols OR max_width != cols THEN 'a row is not an array as long as cols' END"""


def build_outline(files: DataFrame) -> DataFrame:
    """Return each segment's ``member``, nested ``entry``, item count (``items``) and array offset (``before``).

    Members and entries with duplicate keys are deduplicated, keeping the last occurrence.
    """
    file_window = Window.partitionBy("file_id").orderBy("start", "stretch_no")
    array_window = Window.partitionBy("file_id", "list_no").orderBy("start")
    numbered = map_rows(pieces(files), _outline_splits, _SEGMENT_SCHEMA).withColumns(
        {
            "member_no": F.count("member").over(file_window),
            "member": F.last("member", ignorenulls=True).over(file_window),
            "list_no": F.count_if("begins").over(file_window),
        }
    )
    with_offsets = numbered.withColumns(
        {
            "entry": F.first("entry").over(array_window),
            "before": F.sum("items").over(array_window) - F.col("items"),
        }
    )
    is_last_member = F.col("member_no") == F.max("member_no").over(
        Window.partitionBy("file_id", "member")
    )
    is_last_entry = F.col("list_no") == F.max("list_no").over(
        Window.partitionBy("file_id", "member", "entry")
    )
    return with_offsets.withColumn("counts", is_last_member & is_last_entry).where(
        "counts OR error IS NOT NULL"
    )


def validate_structure(outline: DataFrame) -> DataFrame:
    """Return each file's ``is_object`` and ``is_table`` flags, with a ``reason`` if it is malformed.

    A well-formed file is a single strict UTF-8 JSON value. If it declares the table format, it must be rectangular.
    """

    def member_value_sql(member: str, column: str) -> str:
        return f"IF(member = '{member}' AND entry IS NULL, {column}, NULL)"

    file_stats = outline.groupBy("file_id").agg(
        F.expr("min_by(error, nvl2(error, start, NULL)) AS error"),
        F.expr("any(in_object) AS is_object"),
        F.expr(f"any({member_value_sql('format', 'says_table')}) IS true AS is_table"),
        *(
            F.expr(f"sum({member_value_sql(name, 'items')}) AS {name}")
            for name in ("cols", "rows")
        ),
        *(
            F.expr(f"{agg}({member_value_sql('rows', f'{agg}_width')}) AS {agg}_width")
            for agg in ("min", "max")
        ),
    )
    return file_stats.selectExpr(
        "file_id", "is_object", "is_table", f"{_MALFORMED_REASON_SQL} AS reason"
    )


def read_fields(
    files: DataFrame, outline: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Read every field of every record in the well-formed files.

    Takes the materialized outputs of ``build_outline`` and ``validate_structure``. Returns ``file_id``, a 1-based
    ``row_no``, ``field``, and the value as ``text_value``, ``number_value`` or, for booleans, arrays and objects,
    ``json_value``. Dictionary-encoded columns are decoded with a join, so no dictionary has to fit in memory; unknown
    codes decode to null. An object that is not a table is a single record and is read without splitting.
    """
    well_formed = validation_results.where("reason IS NULL")
    role_sql = """CASE WHEN NOT is_object THEN 'records' WHEN NOT is_table THEN NULL
                   WHEN nvl2(entry, member = 'dict', member IN ('cols', 'rows')) THEN member END"""
    array_segments = (
        outline.where("items IS NOT NULL")
        .join(well_formed, "file_id")
        .withColumn("role", F.expr(role_sql))
    )
    segments_agg = F.collect_list(
        F.struct("stretch_no", "role", "entry", "before")
    ).alias("wanted")
    segments_by_split = scratch.materialize(
        array_segments.where("role IS NOT NULL")
        .groupBy("file_id", "start")
        .agg(segments_agg)
    )
    single_record_files = files.join(
        broadcast_if_small(well_formed.where("is_object AND NOT is_table")),
        "file_id",
        "left_semi",
    )
    splits_to_read = pieces(files).join(
        broadcast_if_small(segments_by_split), ["file_id", "start"]
    )
    parsed_cells = map_rows(
        splits_to_read.unionByName(
            as_single_splits(single_record_files), allowMissingColumns=True
        ),
        _read_splits,
        _CELL_SCHEMA,
    )
    cells = scratch.materialize(parsed_cells, partition_by="role")

    columns = "file_id", F.expr("item_no + 1 AS row_no"), "field", *_VALUE_COLUMNS
    encoded_fields = (
        array_segments.where("role = 'dict'")
        .selectExpr("file_id", "entry AS field")
        .distinct()
    )
    return (
        cells.where("role = 'records'")
        .select(*columns)
        .union(_decode_table_cells(cells, encoded_fields).select(*columns))
    )


def _decode_table_cells(cells: DataFrame, encoded_fields: DataFrame) -> DataFrame:
    """Attach column names to table cells and decode dictionary-encoded values."""
    headers_by_field = cells.where("role = 'cols' AND text_value IS NOT NULL").groupBy(
        "file_id", F.expr("text_value AS field")
    )
    columns = headers_by_field.agg(F.max("item_no").alias("place"))
    columns = columns.join(
        encoded_fields.withColumn("is_coded", F.lit(True)), ["file_id", "field"], "left"
    )
    rows = join_lookup(
        cells.where("role = 'rows'").drop("field"),
        scratch.materialize(columns),
        ["file_id", "place"],
    )
    dictionary = cells.where("role = 'dict'").selectExpr(
        "file_id", "field", "item_no AS code", *_VALUE_COLUMNS
    )
    decoded = (
        rows.where("is_coded")
        .drop(*_VALUE_COLUMNS)
        .join(dictionary, ["file_id", "field", "code"], "left")
    )
    return rows.where("is_coded IS NULL").unionByName(decoded)


def _iter_segments(value: object) -> Iterator[tuple[str | None, str | None, object]]:
    """Yield ``(member, entry, value)`` for each segment of a split that affects the table structure.

    The member and entry keys are only set on the segment where they begin.
    """
    if not (isinstance(value, dict) and value):
        yield None, None, value
        return
    last_key = next(reversed(value))
    for key, member in value.items():
        member_name = None if key == CONTINUATION_MARKER else _sanitize_surrogates(key)
        if (
            key in (*_TABLE_MEMBERS, CONTINUATION_MARKER)
            and isinstance(member, dict)
            and member
        ):
            for i, (entry, items) in enumerate(member.items()):
                yield None if i else member_name, (
                    None
                    if entry == CONTINUATION_MARKER
                    else _sanitize_surrogates(entry)
                ), items
        elif key in (*_TABLE_MEMBERS, CONTINUATION_MARKER, last_key):
            yield member_name, None, member


def _outline_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
    for file_id, start, open_at_start, open_at_end, content in rows:
        try:
            # Only the structure matters, so parse each number as its length to avoid allocating an object for it.
            value = parse_split(content, open_at_start, open_at_end, len)
        except (ValueError, RecursionError) as error:
            yield file_id, start, 0, f"not JSON from byte {start} on: {getattr(error, 'msg', error)}", *[
                None
            ] * 8
            continue
        for segment_no, (member, entry, items) in enumerate(_iter_segments(value)):
            starts_new_array = segment_no > 0 or not open_at_start.endswith("[")
            sizes = (None, None, None)
            if isinstance(items, list):
                widths = {len(item) if isinstance(item, list) else -1 for item in items}
                sizes = len(items), min(widths, default=None), max(widths, default=None)
            yield file_id, start, segment_no, None, isinstance(
                value, dict
            ), member, entry, starts_new_array, items == "table", *sizes


def _read_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
    for file_id, _, open_at_start, open_at_end, content, segments_to_read in rows:
        value = parse_split(content, open_at_start, open_at_end, _parse_number)
        segment_items = (
            [items for *_, items in _iter_segments(value)]
            if segments_to_read
            else [[value]]
        )
        for segment in segments_to_read or [
            {"stretch_no": 0, "role": "records", "before": 0}
        ]:
            for item_no, item in enumerate(
                segment_items[segment["stretch_no"]], segment["before"]
            ):
                for column_index, field, cell in _iter_cells(item, segment):
                    yield file_id, item_no, column_index, field, *_to_typed_values(
                        cell
                    ), segment["role"]


def _iter_cells(
    item: object, segment: dict
) -> Iterator[tuple[int | None, str | None, object]]:
    if segment["role"] == "rows":
        yield from (
            (column_index, None, cell) for column_index, cell in enumerate(item)
        )
    elif segment["role"] != "records":
        yield None, segment["entry"], item
    elif isinstance(item, dict):
        yield from (
            (None, _sanitize_surrogates(name), cell) for name, cell in item.items()
        )


def _to_typed_values(value: object) -> tuple:
    """Return ``(text, number, json, code)``: at most one of the first three, plus ``code`` if it is a valid index."""
    if isinstance(value, str):
        return _sanitize_surrogates(value), None, None, None
    if type(value) in (int, float):
        return (
            None,
            float(value),
            None,
            value if type(value) is int and 0 <= value < 2**31 else None,
        )
    return (
        None,
        None,
        (
            None
            if value is None
            else _sanitize_surrogates(json.dumps(value, ensure_ascii=False))
        ),
        None,
    )


def _parse_number(digits: str) -> int | float:
    """Parse a JSON number, keeping integers exact unless they are too long for a double."""
    return (
        int(digits)
        if digits.lstrip("-").isdigit() and len(digits) < 309
        else float(digits)
    )


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but tables cannot store."""
    return (
        text
        if text.isascii()
        else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )
