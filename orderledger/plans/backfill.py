"""Load-only jobs that run outside the scheduled pipeline: backfill out-of-order files and retry unloaded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.operators import audits, file_outcomes, versions
from orderledger.operators.file_outcomes import FILE_KEY
from orderledger.operators.groups import OrderedGroups, join_lookup
from orderledger.plans import inbox, run_log
from orderledger.plans.common import FILE_KINDS, STAGED_FILES_TABLE, read_if_written
from orderledger.plans.ingest import load_new_files
from orderledger.rules import RuleBook
from orderledger.sources.feed import union_all
from orderledger.store import Store

# A representative feed for each input table, used to determine the load order of its files.
_FEED_BY_INPUT_TABLE = {
    "chat_rows": "chat",
    "warehouse_rows": "warehouse",
    "sheet_rows": "legacy",
}


def load(store: Store, arrived_files: DataFrame | None = None) -> DataFrame:
    """Merge and commit the files that have not been loaded yet, optionally restricted to ``arrived_files``.

    Returns the attempted files with the run's ``load_status``. The next scheduled run restates the changed days.
    """
    with run_log.recording(store, kinds=FILE_KINDS) as run_record:
        load_result = load_new_files(
            store, FILE_KINDS, run_record["run_id"], arrived=arrived_files
        )
        run_record.update(
            status="error" if load_result.failed_files else "ok",
            failed_files=load_result.failed_files,
        )
    return load_result.files.withColumn("load_status", F.lit(run_record["status"]))


def assign_files_to_runs(store: Store, num_runs: int) -> DataFrame:
    """Assign each pending file a 1-based ``run`` number, round-robin in load order."""
    files = union_all(
        store.table(table)
        .select("batch_id")
        .distinct()
        .withColumns({"origin": F.lit(table), "feed": F.lit(feed)})
        for table, feed in _FEED_BY_INPUT_TABLE.items()
    )
    versioned_files = scratch.materialize(
        versions.with_version(
            files, read_if_written(store, STAGED_FILES_TABLE)
        ).withColumn("deck", F.lit(0))
    )
    numbered_files = OrderedGroups.sized_for(
        versioned_files, ["deck"], ["version"]
    ).number(versioned_files, "place")
    return scratch.materialize(
        numbered_files.selectExpr(
            *FILE_KEY, f"CAST(place % {num_runs} + 1 AS INT) AS run"
        )
    )


def get_entries_with_last_writer(store: Store, run_assignments: DataFrame) -> DataFrame:
    """Return every order, line set, link, notice and target with the file that last wrote it and its ``run``."""
    tables = map(
        store.table,
        (
            "shop_orders",
            "order_lines",
            "order_links",
            "cancellations",
            "finance_targets",
        ),
    )
    entries = audits.written_entries(*tables).withColumn("origin", versions.origin())
    return join_lookup(entries, run_assignments, FILE_KEY, "left").drop(
        "origin", "version"
    )


def backfill_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, runs: int = 3
) -> DataFrame:
    """Merge a backlog of files over several runs and return the source file and run of each stored entry.

    Files are assigned round-robin, so each run gets a similar share of every kind and period. Most files therefore
    arrive after newer ones but never overwrite them: the final state matches a single load of all files. Each run
    commits independently, and a restarted backfill resumes with the remaining files.
    """
    if runs < 1:
        raise ValueError("runs must be at least 1")
    initial_store = Store(spark, data_dir, out_dir)
    run_assignments = assign_files_to_runs(initial_store, runs)
    for run in range(1, runs + 1):
        load(
            Store(spark, data_dir, initial_store.out_dir),
            run_assignments.where(F.col("run") <= run),
        )
    return get_entries_with_last_writer(
        Store(spark, data_dir, initial_store.out_dir), run_assignments
    )


def retry_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Retry every inbox or pending file that has not been loaded and return each file's outcome.

    Run this after adding a new header to the rules: skipped and failed files are re-evaluated, and those that can
    now be parsed are merged exactly once. The rest stay in ``skipped_files``. ``load_status`` is ``error`` if any
    file failed. If given, ``rules`` is used instead of the ``shop_rules`` table.
    """
    store = Store(spark, data_dir, out_dir)
    if rules is not None:
        store.rules = RuleBook.from_table(rules)
    with store:
        inbox.stage(store, inbox_dir)
    attempted_files = file_outcomes.as_delivered(
        load(store), store.table(STAGED_FILES_TABLE)
    )
    return attempted_files.select(
        "origin", "file_ref", "kind", "outcome", "orders", "load_status", "reason"
    )
