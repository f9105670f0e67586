"""File versions, which define load order for last-write-wins merges.

Every merged value is stored with the ``version`` of its source file and is never overwritten by an earlier version.
This makes the tables independent of the order in which files arrive and of how they are split across runs.

Files are ordered by ``batch_id``. A workbook staged from the inbox has an id from a separate sequence, so it sorts
after the highest id that was pending when it was staged. A later correction therefore wins regardless of its
ingestion path. Manually entered day sheets are authoritative for their orders, so they sort after all other feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.text import to_sql_list
from orderledger.operators.groups import broadcast_if_small
from orderledger.schemas import VERSION_TYPE

# Tie-breaker within a file and between files with the same batch_id: a later feed overwrites an earlier one.
FEED_ORDER = ("chat", "warehouse", "legacy", "leads", "day_sheet", "cancel", "report")
# SQL for sentinel versions that sort before and after every file's version.
MIN_VERSION = f"CAST(struct(NULL, NULL, NULL, NULL) AS {VERSION_TYPE})"
MAX_VERSION = f"CAST(struct(true, {2**63 - 1}, {2**63 - 1}, 0) AS {VERSION_TYPE})"


def with_version(
    df: DataFrame, staged_files: DataFrame | None = None, feed: str | None = None
) -> DataFrame:
    """Add a ``version`` column. ``df`` needs a ``batch_id`` column, and a ``feed`` column unless ``feed`` is given.

    ``staged_files`` is the stored table of staged files, with the ``after_batch_id`` of each.
    """
    feed = f"'{feed}'" if feed else "feed"
    position_sql = "batch_id, 0"
    if staged_files is not None:
        staged_positions = staged_files.selectExpr(
            "batch_id AS _staged_id", "after_batch_id AS _after"
        )
        df = df.join(
            broadcast_if_small(staged_positions),
            F.expr("batch_id = _staged_id"),
            "left",
        )
        position_sql = "nvl2(_staged_id, _after, batch_id), nvl(_staged_id, 0)"
    version_sql = f"struct({feed} = 'day_sheet', {position_sql}, array_position(array{to_sql_list(FEED_ORDER)}, {feed}))"
    return df.withColumn(
        "version", F.expr(f"CAST({version_sql} AS {VERSION_TYPE})")
    ).drop("_staged_id", "_after")


def load_order_key() -> Column:
    """Return a sort key for file load order that ignores day sheet precedence."""
    return F.col("version").dropFields("is_day_sheet")


def origin() -> Column:
    """Return the name of the input table for the file that a row's ``version`` identifies."""
    return F.expr(
        "CASE version.feed WHEN 1 THEN 'chat' WHEN 2 THEN 'warehouse' ELSE 'sheet' END || '_rows'"
    )


def supersedes(new: str, old: str) -> str:
    """Return SQL testing that version ``new`` is non-null and not older than ``old``.

    Values with no source file have a null version.
    """
    return f"({new} IS NOT NULL AND ({old} IS NULL OR {new} >= {old}))"
