"""What all order feeds share.

A feed's ``entries()`` has one row for every order it found and every row it had to drop, under these names:

=====================================  =================================================================
feed, batch_id, sheet_no, source_row   where the entry starts
source_key                             its number in the source system
outcome                                ``accepted``, ``patch``, or why it was dropped
order_id, source, order_ts, ...        the order, named as in ``shop_orders``
staff, phone                           cells still to be conformed; see ``operators.conform``
raw_field, raw_values                  the cell that decided the amount, and the amount cells as typed
=====================================  =================================================================
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce, wraps
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.functions.text import ColumnOrName, as_column, is_null_or_empty
from orderledger.operators.groups import OrderedGroups, has_large_group, join_lookup
from orderledger.rules import RuleBook
from orderledger.settings import Settings

ACCEPTED = "accepted"
PATCH = "patch"
REJECT_SOURCE_COLUMNS = (
    "feed",
    "batch_id",
    "sheet_no",
    "source_row",
    "source_key",
    "outcome",
)


def parsed_rows(parse: Callable[[Feed], DataFrame]) -> property:
    """A feed's property for rows that several of its results are built on, possibly by different threads."""

    @wraps(parse)
    def get(feed: Feed) -> DataFrame:
        with feed._lock:
            if parse.__name__ not in feed._parsed:
                feed._parsed[parse.__name__] = (
                    scratch.materialize(parse(feed)) if feed.parse_once else parse(feed)
                )
            return feed._parsed[parse.__name__]

    return property(get)


@dataclass
class Feed:
    """The waiting rows of one table, with the configuration needed to read them.

    With ``parse_once``, the parsed rows are stored for a job that needs both the orders and their lines.
    """

    table: ClassVar[str]
    rows: DataFrame
    rules: RuleBook
    settings: Settings = Settings()
    parse_once: bool = False
    _parsed: dict[str, DataFrame] = field(default_factory=dict, init=False)
    _lock: threading.RLock = field(default_factory=threading.RLock, init=False)

    @cached_property
    def has_large_file(self) -> bool:
        return has_large_group(self.rows, "batch_id")

    def groups_in_file(
        self, frame: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Groups inside a file. They are only measured if some file is too large for one task."""
        keys = ["batch_id", *keys]
        return OrderedGroups(
            keys, order, split=self.has_large_file and has_large_group(frame, *keys)
        )

    def with_file_names(self, frame: DataFrame) -> DataFrame:
        return join_lookup(frame, file_names(self.rows), ["batch_id"], "left")

    def with_products(self, lines: DataFrame) -> DataFrame:
        """Name lines by their SKU, else by their ``product`` cell, and reduce the name to its family."""
        named = self.rules.with_labels(lines, product_raw=("sku_name", "sku"))
        return self.with_families(
            named.withColumn("product_raw", F.ifnull("product_raw", "product"))
        )

    def with_families(self, lines: DataFrame) -> DataFrame:
        """Set ``product`` to the family of ``product_raw``."""
        return self.rules.with_labels(lines, product=("product", "product_raw")).fillna(
            {"product": "unknown"}
        )


def file_names(rows: DataFrame, *more_keys: str) -> DataFrame:
    """Each file's ``batch_id`` and ``file_name``, the smallest name that its rows carry."""
    return rows.groupBy("batch_id", *more_keys).agg(
        F.min("file_name").alias("file_name")
    )


def first_row_aggs(names: Iterable[str], position: str) -> dict[str, Column]:
    """Aggregates that take each column from the group's first row, even if it is null there."""
    return {name: F.expr(f"min_by({name}, {position})") for name in names}


def named(columns: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def external_ids(*links: tuple[Column, ColumnOrName]) -> Column:
    """An order's numbers in other systems, from ``(system, id)`` pairs; empty ones are left out."""
    entries = [
        F.struct(system.alias("system"), as_column(value).alias("external_id"))
        for system, value in links
    ]
    return F.filter(
        F.array(*entries),
        lambda link: ~(
            is_null_or_empty(link.system) | is_null_or_empty(link.external_id)
        ),
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column that a frame lacks is null in its rows."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def accepted(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("outcome") == ACCEPTED)


def select_rejects(entries: DataFrame) -> DataFrame:
    """What a load left out, where it stood, and why."""
    dropped = entries.where(~F.col("outcome").isin(ACCEPTED, PATCH))
    return dropped.select(*REJECT_SOURCE_COLUMNS).withColumnRenamed("outcome", "reason")
