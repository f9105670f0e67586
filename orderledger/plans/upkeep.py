"""Incremental refresh of daily derived tables, recomputing only the days on which their sources changed.

A job that changes orders, lines, figures, notices or flags reports the affected order dates, and the store's metadata
tracks them per derived table until its next refresh. For files added to an input directory, the affected dates come
from their rows. Any other change, such as new rules or settings or a rewritten input file, triggers a full refresh.
An untracked change therefore costs time but never produces incorrect results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame

from orderledger import scratch
from orderledger.listings import FileListing
from orderledger.partitions import Days, collect_distinct_days
from orderledger.slices import needs_rebalance, replace_days
from orderledger.sources.feed import union_all
from orderledger.store import Store

# Metadata key for each derived table's refresh state: fingerprints of the configuration (``premises``), source tables
# (``sources``) and the table itself (``own``), input file checkpoints (``inputs``), and stale days (``outdated``).
_REFRESH_STATE_KEY = "derived_tables"
# Metadata key indicating that the store's jobs read orders with manual overrides applied.
OVERRIDES_APPLIED_KEY = "decisions_apply"
MAX_FOLDERS = 64


@contextmanager
def noting_changes(store: Store) -> Iterator[list[DataFrame]]:
    """Yield a list to which the caller appends DataFrames with the ``order_date`` of every row it changes."""
    initial_fingerprints = _fingerprint_tables(store, store.written_tables)
    changed_dfs = []
    yield changed_dfs

    def was_in_sync(state: dict) -> bool:
        return all(
            initial_fingerprints.get(name) == fingerprint
            for name, fingerprint in state["sources"].items()
        )

    if synced_states := list(
        filter(was_in_sync, store.notes.get(_REFRESH_STATE_KEY, {}).values())
    ):
        days = (
            collect_distinct_days(
                union_all(df.select("order_date") for df in changed_dfs)
            )
            if changed_dfs
            else []
        )
        for state in synced_states:
            state.update(
                sources=_fingerprint_tables(store, state["sources"]),
                outdated=sorted({*state["outdated"], *days}),
            )


def track_added_files(
    store: Store, source: str, get_affected_dates: Callable[[DataFrame], DataFrame]
) -> None:
    """Mark days as stale for files added to an input since each derived table's checkpoint. Only new files are read.

    ``get_affected_dates`` maps a subset of the input's rows to a DataFrame with every ``order_date`` they affect.
    """
    states_by_checkpoint = defaultdict(list)
    for state in list(store.notes.get(_REFRESH_STATE_KEY, {}).values()):
        if checkpoint := state.get("inputs", {}).get(source):
            states_by_checkpoint[checkpoint].append(state)
    if not states_by_checkpoint:
        return
    listing = FileListing.of(store, source)
    for checkpoint, states in states_by_checkpoint.items():
        if (added := listing.since(checkpoint)) and added.files:
            days = collect_distinct_days(get_affected_dates(added.rows()))
            new_checkpoint = {source: listing.mark}
            for state in states:
                state.update(
                    inputs=state["inputs"] | new_checkpoint,
                    outdated=sorted({*state["outdated"], *days}),
                )


def get_stale_days(store: Store, name: str) -> set[str] | None:
    """Return the days on which a derived table may be stale, or None if it needs a full refresh."""
    state = store.notes.get(_REFRESH_STATE_KEY, {}).get(name)
    return state and _get_stale_days_for_state(
        store, name, _get_dependency_state(store, state["sources"])
    )


def refresh_derived_tables(
    store: Store,
    table_names: Collection[str],
    sources: Collection[str],
    build_tables: Callable[[Days], Mapping[str, DataFrame]],
    *,
    whole: bool = False,
) -> bool:
    """Refresh derived tables from their ``sources``, and return whether any needed refreshing.

    ``build_tables`` returns each table's rows for the given days, keyed by table name.
    """
    dependency_state = _get_dependency_state(store, sources)
    stale_day_sets = [
        _get_stale_days_for_state(store, name, dependency_state) for name in table_names
    ]
    days = None if whole or None in stale_day_sets else set().union(*stale_day_sets)
    if days == set():
        return False
    derived_dfs = build_tables(days)
    rebalance = days is not None or needs_rebalance(store, "shop_orders")
    writes = (
        partial(replace_days, store, name, derived_dfs[name], days, rebalance)
        for name in table_names
    )
    scratch.run_concurrently(store.spark, *writes)
    for name in table_names:
        store.notes.setdefault(_REFRESH_STATE_KEY, {})[name] = dependency_state | {
            "own": _fingerprint_tables(store, [name]),
            "outdated": [],
        }
    return True


def compact_partitions(store: Store) -> None:
    """Compact partitions that appends have fragmented across more than ``MAX_FOLDERS`` folders. Data is unchanged."""
    with noting_changes(store):
        for name in store.written_tables:
            if fragmented := [
                partition
                for partition, folders in store.folders(name).items()
                if len(folders) > MAX_FOLDERS
            ]:
                store.write(name, store.table(name, fragmented), fragmented)


def _get_stale_days_for_state(
    store: Store, name: str, dependency_state: dict
) -> set[str] | None:
    state = dict(store.notes.get(_REFRESH_STATE_KEY, {}).get(name, {}))
    days = state.pop("outdated", ())
    return (
        set(days)
        if state == dependency_state | {"own": _fingerprint_tables(store, [name])}
        else None
    )


def _get_dependency_state(store: Store, sources: Collection[str]) -> dict:
    config = (
        store.settings.without_run_options(),
        store.rules.version,
        store.notes.get(OVERRIDES_APPLIED_KEY),
    )
    checkpoints = {name: FileListing.of(store, name).mark for name in sources}
    return {
        "premises": _digest(config),
        "sources": _fingerprint_tables(store, sources),
        "inputs": checkpoints,
    }


def _fingerprint_tables(
    store: Store, table_names: Collection[str]
) -> dict[str, str | None]:
    return {
        name: _digest(store.folders(name)) if store.has_written(name) else None
        for name in table_names
    }


def _digest(value: object) -> str:
    return sha256(repr(value).encode()).hexdigest()[:16]
