"""Header detection and record extraction for raw spreadsheet rows whose layout is not known in advance."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.functions.text import (
    BLANK_PATTERN,
    prevent_pushdown,
    normalize_whitespace,
)
from orderledger.operators.groups import broadcast_if_small
from orderledger.rules import RuleBook
from orderledger.sources.feed import Feed

# Title rows may precede the header, so search for it up to and including this row number.
LAST_HEADER_ROW = 12
# The header fields required for a sheet to match each layout.
LAYOUTS = {
    "report": ("report_date", "upsell", "total"),
    "leads": ("lead_id", "lead_value", "purchase_date"),
    "lead_lines": ("lead_id", "line_value"),
    "day": ("promo", "sale", "delivery_text"),
    "cancel": ("order_id", "order_date", "name", "amount"),
    "traffic_day": ("day", "new_cust", "orders"),
    "traffic_page": ("page", "new_cust", "orders"),
    "warehouse": ("channel_name", "total_price", "shop_no"),
    "chat": ("order_no", "status", "net"),
    "legacy": ("order_no", "customer_no", "status", "order_date", "product"),
}


def sheet_position() -> Column:
    """Return a BIGINT sort key that orders a file's rows by sheet number, then row number."""
    return F.expr("shiftleft(CAST(sheet_no AS BIGINT), 32) + row_no")


def with_layouts(
    df: DataFrame, rules: RuleBook, layouts: Sequence[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Add ``fields`` (the field name each cell maps to) and ``layouts`` (the layouts the row matches as a header)."""
    layout_exprs = (
        "IF({}, '{}', NULL)".format(
            " AND ".join(f"array_contains(fields, '{f}')" for f in LAYOUTS[layout]),
            layout,
        )
        for layout in layouts
    )
    labelled_df = rules.with_label_arrays(df, "fields", "header", "cells")
    return labelled_df.withColumn(
        "layouts", F.expr(f"array_compact(array({', '.join(layout_exprs)}))")
    )


def find_headers(
    df: DataFrame, rules: RuleBook, layouts: Sequence[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Materialize one row per sheet and matching layout, with its ``header_row`` and ``fields`` in column order."""
    # Most leading rows are data. Prefilter with one search per row to avoid a lookup for every cell.
    is_candidate = rules.mentions(
        "header", [LAYOUTS[layout][0] for layout in layouts], F.array_join("cells", " ")
    )
    candidates_df = with_layouts(
        df.where(F.col("row_no") <= LAST_HEADER_ROW).where(is_candidate), rules, layouts
    )
    headers_df = candidates_df.selectExpr(
        "batch_id", "sheet_no", "row_no", "fields", "explode_outer(layouts) AS layout"
    )
    return scratch.materialize(
        headers_df.where("layout IS NOT NULL")
        .groupBy("batch_id", "sheet_no", "layout")
        .agg(
            F.min("row_no").alias("header_row"),
            F.min_by("fields", "row_no").alias("fields"),
        )
    )


def read_records(rows_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the non-blank rows below each header, once per layout, with a ``record`` map of field to cell value.

    Each field takes the raw value of the first non-blank cell among the columns mapped to it, or null if there is
    none. Only the report layout keeps ``cells``, because some of its columns have no header.
    """
    column_indexes_sql = (
        "array_compact(transform(fields, (field, at) -> IF(field = name, at, NULL)))"
    )
    column_mapping_df = headers_df.selectExpr(
        "batch_id",
        "sheet_no",
        "layout",
        "header_row",
        "array_distinct(array_compact(fields)) AS names",
        f"transform(names, name -> {column_indexes_sql}) AS places",
    )
    has_value_sql = f"text NOT RLIKE r'{BLANK_PATTERN}'"
    first_value_sql = f"get(filter(transform(columns, at -> get(cells, at)), text -> {has_value_sql}), 0)"
    # A single predicate keeps the blank-row check from being pushed below the join, which drops other sheets first.
    data_rows_df = rows_df.join(
        broadcast_if_small(column_mapping_df), ["batch_id", "sheet_no"]
    ).where(f"exists(cells, text -> row_no > header_row AND {has_value_sql})")
    return data_rows_df.select(
        "batch_id",
        "sheet_no",
        "sheet_name",
        "row_no",
        "header_row",
        F.expr("IF(layout = 'report', cells, NULL) AS cells"),
        prevent_pushdown(
            F.expr(
                f"map_from_arrays(names, transform(places, columns -> {first_value_sql}))"
            )
        ).alias("record"),
        "layout",
    )


def with_fields(records_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace the ``record`` map from ``read_records`` with one column for each of ``fields``."""
    return records_df.selectExpr(
        "* EXCEPT (record)", *[f"record['{field}'] AS `{field}`" for field in fields]
    )


def unpivot_fields(df: DataFrame, rules: RuleBook) -> DataFrame:
    """Unpivot all records to one row per non-blank field, regardless of header spelling or column order."""
    cells_df = read_records(df, find_headers(df, rules)).selectExpr(
        "*", "explode(record) AS (field, value)"
    )
    return cells_df.where("value IS NOT NULL").select(
        "batch_id",
        "sheet_no",
        "row_no",
        "layout",
        "field",
        "header_row",
        normalize_whitespace("value").alias("value"),
    )


@dataclass
class SheetFeed(Feed):
    """A feed read from spreadsheet rows. Feeds that run together share one materialized ``read_records`` result."""

    table = "sheet_rows"
    layouts: ClassVar[tuple[str, ...]] = ()
    shared_records: Callable[[], DataFrame] | None = None

    @cached_property
    def headers(self) -> DataFrame:
        return find_headers(self.rows, self.rules, self.layouts)

    def records(self, fields: Sequence[str], *layouts: str) -> DataFrame:
        """Return the records for ``layouts`` (default: all of this feed's), with a column for each of ``fields``."""
        layout_filter = F.col("layout").isin(*(layouts or self.layouts))
        if self.shared_records is None:
            records_df = read_records(self.rows, self.headers.where(layout_filter))
        else:
            records_df = self.shared_records().where(layout_filter)
        return with_fields(records_df, fields)
