"""Read and overwrite a stored table's rows by date or key, touching only the affected partitions.

Input tables are unpartitioned, so the first change to one rewrites the whole table into the store.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.operators.groups import can_broadcast
from orderledger.operators.key_sets import KeySet
from orderledger.partitions import (
    PARTITION,
    Days,
    get_date_column,
    collect_distinct_days,
    is_date_partitioned,
    is_in_days,
)
from orderledger.store import Store

# Push down up to this many keys as an IN list, so that Bloom filters and statistics can skip row groups.
_MAX_IN_LIST_KEYS = 1000
_MAX_IN_LIST_BYTES = 64 * _MAX_IN_LIST_KEYS
# A task that writes to more partitions than this would produce files that are too small.
_PARTITIONS_PER_TASK = 32


def get_partitions_for_days(store: Store, name: str, days: Days) -> set[str] | None:
    """Return the table partitions that cover ``days``, or None for the whole table."""
    prefix_length = len(store.this_period)
    return (
        {day[:prefix_length] for day in days}
        if days is not None and store.has_written(name)
        else None
    )


def read_days(store: Store, name: str, days: Days) -> DataFrame:
    partitions = (
        None if store.has_input(name) else get_partitions_for_days(store, name, days)
    )
    return store.table(name, partitions).where(is_in_days(days, get_date_column(name)))


def needs_rebalance(store: Store, name: str) -> bool:
    """Return whether data with this table's size and date spread should be shuffled by partition before writing.

    A large table with few partitions needs no shuffle: every task has enough rows for its own file in each one.
    """
    rows = store.table(name)
    prefix_length = len(store.this_period)
    if can_broadcast(rows):
        return True
    partitions = store.folders(name) or {
        day[:prefix_length]
        for day in collect_distinct_days(rows, get_date_column(name))
    }
    return len(partitions) > _PARTITIONS_PER_TASK


def replace_days(
    store: Store, name: str, rows: DataFrame, days: Days, gather: bool = True
) -> None:
    """Overwrite the table's rows for ``days`` with ``rows``."""
    partitions = get_partitions_for_days(store, name, days)
    if days is not None:
        rows = (
            store.table(name, partitions)
            .where(~is_in_days(days, get_date_column(name)))
            .unionByName(rows)
        )
    store.write(name, rows, partitions, gather)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with the materialized ``keys``, whose last column must not be null."""
    return _filter_by_key_set(rows, KeySet(keys))


def _filter_by_key_set(rows: DataFrame, key_set: KeySet) -> DataFrame:
    keys = key_set.stored
    if scratch.size_in_bytes(keys) <= _MAX_IN_LIST_BYTES:
        collected_keys = (
            keys.select(keys.columns[-1])
            .coalesce(1)
            .limit(_MAX_IN_LIST_KEYS + 1)
            .collect()
        )
        if len(collected_keys) <= _MAX_IN_LIST_KEYS:
            rows = rows.where(
                F.col(keys.columns[-1]).isin(*{key for (key,) in collected_keys})
            )
            if len(keys.columns) == 1:
                return rows
    return key_set.found_in(rows)


@dataclass(frozen=True)
class TableSlice:
    """A table's rows that match the materialized ``keys``, including soft-deleted rows, and their ``partitions``."""

    store: Store
    name: str
    key_set: KeySet
    partitions: Collection[str] | None

    @classmethod
    def find(cls, store: Store, name: str, keys: DataFrame) -> TableSlice:
        """Find the partitions that contain ``keys``, scanning only the key columns."""
        key_set = KeySet(keys)
        if not store.has_written(name):
            return cls(store, name, key_set, None)
        partitions_df = _filter_by_key_set(
            store.table(name, store.folders(name), labelled=True), key_set
        ).select(PARTITION)
        return cls(
            store,
            name,
            key_set,
            {partition for (partition,) in partitions_df.distinct().collect()},
        )

    @classmethod
    def of(cls, store: Store, name: str, rows: DataFrame, key_col: str) -> TableSlice:
        """Build a slice from ``key_col`` of the materialized ``rows``, whose dates must be unchanged since the read."""
        days = (
            collect_distinct_days(rows, get_date_column(name))
            if store.has_written(name)
            else None
        )
        return cls(
            store,
            name,
            KeySet(rows.select(key_col)),
            get_partitions_for_days(store, name, days),
        )

    @property
    def keys(self) -> DataFrame:
        return self.key_set.stored

    def rows(self) -> DataFrame:
        return self.key_set.found_in(self.store.table(self.name, self.partitions))

    def taken_from(self, rows: DataFrame) -> DataFrame:
        """Anti-join ``rows`` with this slice's keys."""
        return self.key_set.taken_from(rows)

    def replace(self, rows: DataFrame) -> None:
        StagedChanges(self.store, self.name).put(self, rows).write()


def replace_keys(store: Store, name: str, keys: DataFrame, rows: DataFrame) -> None:
    """Delete rows matching the materialized ``keys`` if the table has been written, then insert ``rows``."""
    if store.has_written(name):
        TableSlice.find(store, name, keys).replace(rows)
    else:
        store.append(name, rows)


@dataclass
class StagedChanges:
    """Pending changes to a table, buffered so that several steps of a job need only one write."""

    store: Store
    name: str
    _steps: list[Callable[[DataFrame], DataFrame]] = field(default_factory=list)
    _held: list[Collection[str] | None] = field(default_factory=list)

    def put(self, old_slice: TableSlice, new_rows: DataFrame) -> StagedChanges:
        self._held.append(old_slice.partitions)
        self._steps.append(
            lambda rows: old_slice.taken_from(rows).union(new_rows.select(rows.columns))
        )
        return self

    def update(self, updates_df: DataFrame, keys: Sequence[str]) -> StagedChanges:
        """Stage an update of only the non-key columns in the materialized ``updates_df``.

        ``keys`` must uniquely identify its rows and include the date column.
        """
        self._held.append(
            TableSlice.of(self.store, self.name, updates_df, keys[0]).partitions
        )
        self._steps.append(KeySet(updates_df, keys).laid_over)
        return self

    def table(self, days: Days = None, *, with_retired: bool = False) -> DataFrame:
        """Return the table with pending changes applied. With ``days``, unchanged rows of other days are excluded."""
        rows = self._applied_to(read_days(self.store, self.name, days))
        return (
            rows
            if with_retired or "is_retired" not in rows.columns
            else rows.where("is_retired IS NOT true")
        )

    def write(self) -> None:
        if self._steps:
            partitions = None if None in self._held else set().union(*self._held)
            should_rebalance = not is_date_partitioned(self.name) or needs_rebalance(
                self.store, self.name
            )
            self.store.write(
                self.name,
                self._applied_to(self.store.table(self.name, partitions)),
                partitions,
                should_rebalance,
            )

    def _applied_to(self, rows: DataFrame) -> DataFrame:
        for step in self._steps:
            rows = step(rows)
        return rows
