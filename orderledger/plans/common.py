"""Store readers and helpers shared across jobs."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.operators import decisions, merge, revenue, versions
from orderledger.operators.groups import broadcast_if_small
from orderledger.partitions import Days, is_in_days
from orderledger.plans.upkeep import OVERRIDES_APPLIED_KEY, get_stale_days
from orderledger.settings import Settings
from orderledger.sinks.csv_files import write_csv
from orderledger.slices import TableSlice, read_days, filter_by_keys
from orderledger.sources.cancel_lists import CancelListFeed
from orderledger.sources.chat import ChatFeed
from orderledger.sources.day_sheets import DaySheetFeed
from orderledger.sources.feed import Feed, file_names, union_all
from orderledger.sources.finance import FinanceFeed
from orderledger.sources.leads import LeadsFeed
from orderledger.sources.legacy import LegacyFeed
from orderledger.sources.sheets import find_headers, read_records
from orderledger.sources.traffic import TrafficFeed
from orderledger.sources.warehouse import WarehouseFeed
from orderledger.store import Store

_READERS = {
    "chat": ChatFeed,
    "warehouse": WarehouseFeed,
    "legacy": LegacyFeed,
    "leads": LeadsFeed,
    "day": DaySheetFeed,
    "cancel": CancelListFeed,
    "report": FinanceFeed,
    "traffic": TrafficFeed,
}
FILE_KINDS = tuple(_READERS)
# Maps each file kind that contains orders to its feed name.
ORDER_KINDS = {
    "chat": "chat",
    "warehouse": "warehouse",
    "legacy": "legacy",
    "leads": "leads",
    "day": "day_sheet",
}

# ``staged_files`` lists every inbox file ever seen with its staging ``batch_id``; ``file_log`` lists loaded files.
STAGED_FILES_TABLE = "staged_files"
FILE_LOG_TABLE = "file_log"


class PendingFiles:
    """A store's pending files of the given kinds. Input tables for other kinds are never read."""

    # Whether feeds materialize their parsed data, for when all of their outputs will be needed.
    parse_once = False

    def __init__(self, store: Store, kinds: Collection[str]):
        self.store = store
        self.kinds = _validate_kinds(kinds)
        self.order_kinds = [kind for kind in self.kinds if kind in ORDER_KINDS]
        self.sheet_kinds = [
            kind for kind in self.kinds if _READERS[kind].table == "sheet_rows"
        ]
        self._lock = threading.RLock()
        self._headers = None
        self._records = None
        self.feeds = {kind: self._open(kind) for kind in self.kinds}

    def rows(self, table: str) -> DataFrame:
        return self.store.table(table)

    def headers(self) -> DataFrame:
        """Return the headers for all sheet layouts, detecting them on the first call only."""
        with self._lock:
            if self._headers is None:
                self._headers = find_headers(self.rows("sheet_rows"), self.store.rules)
            return self._headers

    @cached_property
    def file_names(self) -> DataFrame:
        """``feed, batch_id, file_name`` for files that may contain orders, materialized so its size is known."""
        feeds_by_table = defaultdict(list)
        for kind in self.order_kinds:
            feeds_by_table[_READERS[kind].table].append(ORDER_KINDS[kind])
        names = union_all(
            self.rows(table).select(
                "batch_id", "file_name", F.lit(",".join(feeds)).alias("feeds")
            )
            for table, feeds in feeds_by_table.items()
        )
        files = file_names(names, "feeds").selectExpr(
            "explode(split(feeds, ',')) AS feed", "batch_id", "file_name"
        )
        return scratch.materialize(files)

    def entries(self, columns: Collection[str] | None = None) -> DataFrame:
        """Union the entries of all order feeds, reading each once. Pass ``columns`` to parse only those columns."""

        def read_entries(feed: Feed) -> DataFrame:
            entries = feed.entries()
            return (
                entries.select([name for name in entries.columns if name in columns])
                if columns
                else entries
            )

        return self._from_each_order_feed(read_entries)

    def lines(self) -> DataFrame:
        """Union the order lines of all order feeds, reading each once."""
        return self._from_each_order_feed(
            lambda feed: feed.lines().withColumn("qty", F.col("qty").cast("double"))
        )

    def versioned(self, df: DataFrame, feed: str | None = None) -> DataFrame:
        """Add the ``version`` of each row's source file."""
        return versions.with_version(
            df, read_if_written(self.store, STAGED_FILES_TABLE), feed
        )

    def latest_orders(self, entries: DataFrame) -> DataFrame:
        return merge.latest_orders(
            entries,
            broadcast_if_small(self.file_names),
            self.store.rules,
            self.store.settings,
        )

    def lineage(self, entries: DataFrame) -> DataFrame:
        return merge.lineage(
            entries, broadcast_if_small(self.file_names), self.store.rules
        )

    def _from_each_order_feed(
        self, read_feed: Callable[[Feed], DataFrame]
    ) -> DataFrame:
        def read_versioned(kind: str) -> DataFrame:
            return self.versioned(read_feed(self.feeds[kind]), ORDER_KINDS[kind])

        return scratch.materialize_union(
            self.store.spark,
            *(partial(read_versioned, kind) for kind in self.order_kinds),
        )

    def _headers_to_read(self) -> DataFrame:
        return self.headers().where(F.col("layout").isin(get_layouts(self.sheet_kinds)))

    def _shared_records(self) -> DataFrame:
        """Join sheet rows to their headers once, partitioning by layout so each feed scans only its own records."""
        with self._lock:
            if self._records is None:
                records = read_records(self.rows("sheet_rows"), self._headers_to_read())
                self._records = scratch.materialize(records, partition_by="layout")
            return self._records

    def _open(self, kind: str) -> Feed:
        reader_cls = _READERS[kind]
        feed = reader_cls(
            self.rows(reader_cls.table),
            self.store.rules,
            self.store.settings,
            self.parse_once,
        )
        if kind in self.sheet_kinds and (self.parse_once or len(self.sheet_kinds) > 1):
            feed.shared_records = self._shared_records
        return feed


def _validate_kinds(kinds: Collection[str]) -> list[str]:
    if unknown := set(kinds) - set(FILE_KINDS):
        raise ValueError(
            f"unknown file kinds {sorted(unknown)}; choose from {', '.join(FILE_KINDS)}"
        )
    return [kind for kind in FILE_KINDS if kind in kinds]


def get_input_tables(kinds: Collection[str]) -> list[str]:
    """Return the names of the staging tables for the given file kinds."""
    return list(dict.fromkeys(_READERS[kind].table for kind in _validate_kinds(kinds)))


def get_layouts(kinds: Collection[str]) -> list[str]:
    """Return the sheet layouts loaded by the readers for the given file kinds."""
    return [
        layout
        for kind in kinds
        if _READERS[kind].table == "sheet_rows"
        for layout in _READERS[kind].layouts
    ]


def open_feed(store: Store, kind: str) -> Feed:
    """Return the reader for the store's pending files of one kind."""
    return PendingFiles(store, [kind]).feeds[kind]


def read_if_written(store: Store, name: str) -> DataFrame | None:
    return store.table(name) if store.has_written(name) else None


def get_orders_with_overrides(
    store: Store, orders: DataFrame | None = None
) -> DataFrame:
    """Apply manual overrides to ``orders``, which defaults to the stored orders."""
    orders = store.table("shop_orders") if orders is None else orders
    return decisions.apply_overrides(orders, store.table("order_flags"), store.rules)


def get_current_orders(store: Store, orders: DataFrame | None = None) -> DataFrame:
    """Return ``orders`` (default: the stored orders) for reporting, with manual overrides if a job has applied them."""
    orders = store.table("shop_orders") if orders is None else orders
    return (
        get_orders_with_overrides(store, orders)
        if store.notes.get(OVERRIDES_APPLIED_KEY)
        else orders
    )


def read_order_lines(store: Store, days: Days = None) -> DataFrame:
    """Read the stored order lines, optionally only for orders on the given ``days``."""
    if days is None:
        return store.table("order_lines")
    order_ids = scratch.materialize(
        read_days(store, "shop_orders", days).select("order_id")
    )
    return scratch.materialize(TableSlice.find(store, "order_lines", order_ids).rows())


def current_figures(store: Store) -> DataFrame:
    return revenue.current_figures(store.table("revenue_inputs")).drop("after_input_id")


def filter_figures_for_orders(
    orders: DataFrame, days: Days, figures: DataFrame, settings: Settings
) -> DataFrame:
    """Filter ``figures`` to those the ``orders`` on ``days`` can look up, to avoid shuffling the full history."""
    if days is None:
        return figures
    keys = scratch.materialize(
        revenue.get_figure_lookup_keys(orders, settings)
        .select("kind", "ref")
        .dropna()
        .distinct()
    )
    targets = figures.where(
        (F.col("kind") == "target") & is_in_days(days, "report_date")
    )
    return targets.unionByName(filter_by_keys(figures, keys))


def compute_reconciled_revenue(
    store: Store, *extra_columns: str, days: Days = None
) -> DataFrame:
    """Reconcile dated orders, passing ``extra_columns`` through. If ``days`` is given, only those days are read."""
    orders = get_current_orders(store, read_days(store, "shop_orders", days))
    figures = revenue.current_figures(
        filter_figures_for_orders(
            orders, days, store.table("revenue_inputs"), store.settings
        )
    )
    return revenue.reconcile(
        orders,
        figures,
        store.table("cancellations"),
        store.rules,
        store.settings,
        carry=extra_columns,
    )


def get_reported_revenue(
    store: Store, *extra_columns: str, days: Days = None
) -> DataFrame:
    """Read ``order_revenue`` if it is up to date for ``days``, or fall back to ``compute_reconciled_revenue``."""
    stale_days = get_stale_days(store, "order_revenue")
    if stale_days is not None and not (
        stale_days if days is None else stale_days & set(days)
    ):
        stored = read_days(store, "order_revenue", days)
        if set(extra_columns) <= set(stored.columns):
            return stored.drop(
                *set(store.table("shop_orders").columns)
                - {"order_id", "order_date", *extra_columns}
            )
    return compute_reconciled_revenue(store, *extra_columns, days=days)


def export_csv(
    store: Store,
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    for_people: bool = False,
) -> None:
    """Write a CSV stamped with the run date to the private export folder, which must never be published."""
    folder = f"{store.export_dir}/private"
    include_bom = for_people and store.settings.byte_order_mark
    write_csv(
        df,
        folder,
        name,
        store.started_at.date(),
        order_by,
        columns,
        byte_order_mark=include_bom,
    )
