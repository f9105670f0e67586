"""Storage layout of output tables: Parquet partitioned by period, sorted by date, with Bloom filters on key columns."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.files import HadoopPath

# Directory layout: <table>/stored_write=<unique name>/stored_partition=<period or bucket>.
_WRITE = "stored_write"
PARTITION = "stored_partition"
# Rows marked ``is_retired`` go to separate partitions with this prefix. Only merges read them.
RETIRED_PREFIX = "retired-"
# Length of the ISO date prefix that identifies each period.
PERIOD_LENGTHS = {"month": 7, "day": 10}

DAILY_MARTS = (
    "items",
    "promotions",
    "sets",
    "products",
    "daily_channel",
    "owners",
    "payments",
    "daily_team",
    "daily",
)
_ORDER_DATE_TABLES = (
    "shop_orders",
    "order_keys",
    "figure_keys",
    "order_decisions",
    "order_revenue",
    "revenue_ledger",
    "restated_revenue",
    *(f"mart_{name}" for name in DAILY_MARTS),
)
# Tables partitioned by a date column or by a hash bucket of a key. All others are partitioned by write period.
_DATE_COLUMN_BY_TABLE = {
    **dict.fromkeys(_ORDER_DATE_TABLES, "order_date"),
    **dict.fromkeys(("order_lines", "order_links", "source_lineage"), "filed_under"),
    **dict.fromkeys(("delivery_events", "delivery_log"), "event_date"),
    "cancellations": "cancel_date",
}
_BUCKET_COLUMN_BY_TABLE = {"current_figures": "ref"}
_NUM_BUCKETS = 16
_BLOOM_FILTERS = {
    **dict.fromkeys(("shop_orders", "order_lines", "source_lineage"), ("order_id",)),
    "order_links": ("order_id", "external_id"),
    **dict.fromkeys(("order_keys", "figure_keys"), ("key",)),
    "cancellations": ("cancel_key",),
}
_UNDATED = "undated"

# Order dates as returned by ``collect_distinct_days``, or None for all dates.
Days = Collection[str] | None


def collect_distinct_days(df: DataFrame, column: str = "order_date") -> list[str]:
    """Collect the distinct values of a date column as strings. Dates have low cardinality, so the result is small."""
    return [
        day
        for (day,) in df.select(column)
        .distinct()
        .select(_to_partition_value(column))
        .collect()
    ]


def days_between(start: date, end: date) -> list[str]:
    return [
        date.fromordinal(ordinal).isoformat()
        for ordinal in range(start.toordinal(), end.toordinal() + 1)
    ]


def is_in_days(days: Days, column: str = "order_date") -> Column:
    """Return a predicate testing whether a date column is in ``days``. It never evaluates to null."""
    if days is None:
        return F.lit(True)
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(days) if day != _UNDATED)
    date_predicate = (
        f"{column} IS NOT NULL AND {column} IN ({date_literals})"
        if date_literals
        else "false"
    )
    return F.expr(
        f"{column} IS NULL OR {date_predicate}" if _UNDATED in days else date_predicate
    )


def is_date_partitioned(table: str) -> bool:
    return table in _DATE_COLUMN_BY_TABLE


def get_date_column(table: str) -> str:
    return _DATE_COLUMN_BY_TABLE[table]


def read_partitions(
    spark: SparkSession,
    schema: str,
    paths_by_partition: Mapping[str, Sequence[str]],
    partitions: Collection[str] | None,
) -> DataFrame:
    """Read the given ``partitions``, or all non-retired partitions if None, including the ``PARTITION`` column.

    All paths in a store are read in one scan with partition pruning. Only a dry run, which writes to a different
    base path, adds another scan.
    """
    paths_by_base = defaultdict(list)
    for path in chain.from_iterable(paths_by_partition.values()):
        paths_by_base[path.rsplit("/", 2)[0]].append(path)
    reader = spark.read.schema(f"{schema}, {_WRITE} STRING, {PARTITION} STRING")
    scans = [
        reader.option("basePath", base_path).parquet(*paths)
        for base_path, paths in paths_by_base.items()
    ] or [reader.parquet()]
    partition_filter = (
        ~F.col(PARTITION).startswith(RETIRED_PREFIX)
        if partitions is None
        else F.col(PARTITION).isin(*partitions)
    )
    return reduce(DataFrame.union, scans).where(partition_filter).drop(_WRITE)


def write_partitions(
    table: str,
    df: DataFrame,
    base_path: HadoopPath,
    current_period: str,
    rebalance: bool,
) -> dict[str, str]:
    """Write a table's rows to new directories under ``base_path`` and return the path of each partition."""
    write_dir = base_path / f"{_WRITE}={uuid.uuid4().hex}"
    path = write_dir.absolute
    _write(table, df, path, current_period, rebalance)
    return {
        name.partition("=")[2]: f"{path}/{name}"
        for name in write_dir.names()
        if name.startswith(PARTITION)
    }


def _write(
    table: str, df: DataFrame, path: str, current_period: str, rebalance: bool
) -> None:
    """Write ``df`` as Parquet using the table's partitioning scheme.

    Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
    Without ``rebalance`` there is no shuffle, and each task writes one file per partition that it has rows for.
    """
    if table in _DATE_COLUMN_BY_TABLE:
        sort_column = _DATE_COLUMN_BY_TABLE[table]
        partition_expr = F.left(
            _to_partition_value(_DATE_COLUMN_BY_TABLE[table]),
            F.lit(len(current_period)),
        )
    elif table in _BUCKET_COLUMN_BY_TABLE:
        sort_column = _BUCKET_COLUMN_BY_TABLE[table]
        partition_expr = F.pmod(
            F.xxhash64(_BUCKET_COLUMN_BY_TABLE[table]), F.lit(_NUM_BUCKETS)
        )
    else:
        df.write.parquet(f"{path}/{PARTITION}={current_period}")
        return
    if "is_retired" in df.columns:
        partition_expr = F.concat(
            F.when(F.col("is_retired"), RETIRED_PREFIX).otherwise(""), partition_expr
        )
    keyed_df = df.withColumn(PARTITION, partition_expr)
    sorted_df = (
        keyed_df.hint("rebalance", PARTITION) if rebalance else keyed_df
    ).sortWithinPartitions(PARTITION, sort_column)
    bloom_options = {
        f"parquet.bloom.filter.enabled#{key}": True
        for key in _BLOOM_FILTERS.get(table, ())
    }
    writer = sorted_df.write.options(**bloom_options).option(
        "parquet.bloom.filter.adaptive.enabled", True
    )
    writer.parquet(path, partitionBy=PARTITION)


def _to_partition_value(column: str) -> Column:
    return F.ifnull(F.col(column).cast("string"), F.lit(_UNDATED))
