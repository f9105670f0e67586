"""Window operations and lookup joins that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.functions.text import ColumnOrName

TASK_ROWS_SETTING = "spark.orderledger.taskRows"
_MIN_BYTES_PER_ROW = 16
_BROADCAST_BYTES_PER_ROW = 64
_SLICE_COLUMN = "_slice"


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "250000"))


def can_broadcast(stored_df: DataFrame) -> bool:
    return scratch.size_in_bytes(
        stored_df
    ) <= _BROADCAST_BYTES_PER_ROW * get_max_task_rows(stored_df.sparkSession)


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame's files are small (16 MB by default), otherwise a sort-merge join.

    Spark's size estimates ignore the rows that ``explode`` generates, so without a hint it may broadcast the wrong side.
    """
    return (
        F.broadcast(stored_df) if can_broadcast(stored_df) else stored_df.hint("merge")
    )


def fits_single_task(df: DataFrame) -> bool:
    """Return whether Spark's statistics show ``df`` to be at most a few megabytes, which rules out large groups."""
    return scratch.size_in_bytes(df) <= _MIN_BYTES_PER_ROW * get_max_task_rows(
        df.sparkSession
    )


def has_large_group(df: DataFrame, *keys: str) -> bool:
    """Return whether any group is too large for one task. Reads only the keys and pre-aggregates before shuffling."""
    if fits_single_task(df):
        return False
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return not group_sizes.where(
        F.col("_rows") > get_max_task_rows(df.sparkSession)
    ).isEmpty()


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key, using null-safe equality.

    AQE splits a skewed join only if both sides come directly from a shuffle, which is not true of a side that was
    just aggregated by the same keys. Joining on a struct of the keys forces a separate shuffle for that side.
    A small enough lookup table is still broadcast.
    """
    join_key = f"struct({', '.join(keys)})"
    keyed_lookup = lookup.withColumn("_key", F.expr(join_key)).drop(*keys)
    return df.join(keyed_lookup, F.expr(f"{join_key} = _key"), how).drop("_key")


def forward_fill(
    df: DataFrame, value_col: str, key: str, position_col: str, *, split: bool
) -> DataFrame:
    """Forward-fill nulls in ``value_col`` within each ``key``, ordered by the integer ``position_col``.

    With ``split``, each slice of positions is filled in its own task, seeded with the last value from the preceding
    slices. The key and position must not be null.
    """

    def last_non_null(*keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(position_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.last(value_col, ignorenulls=True).over(window)

    if not split:
        return df.withColumn(value_col, last_non_null(key))
    sliced = df.withColumn(
        _SLICE_COLUMN,
        F.expr(f"{position_col} DIV {get_max_task_rows(df.sparkSession)}"),
    )
    last_per_slice = sliced.groupBy(key, _SLICE_COLUMN).agg(
        F.expr(
            f"max_by({value_col}, nvl2({value_col}, {position_col}, NULL)) AS _carried"
        )
    )
    carry_over = last_per_slice.withColumn(
        "_carried",
        F.last("_carried", ignorenulls=True).over(_preceding_slices_window([key])),
    )
    filled = sliced.join(carry_over, [key, _SLICE_COLUMN], "left").withColumn(
        value_col, F.ifnull(last_non_null(key, _SLICE_COLUMN), "_carried")
    )
    return filled.drop(_SLICE_COLUMN, "_carried")


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    Without ``split``, each method uses a plain window. With it, rows are range-partitioned by keys and order,
    which divides a large group into consecutive slices. Each slice is processed in its own task and then adjusted
    using a summary with one row per group and slice. Both modes give the same result.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    split: bool = False

    @classmethod
    def sized_for(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Create an instance that enables ``split`` only if ``df`` has a group too large for one task."""
        return cls(keys, order, has_large_group(df, *keys))

    def ordered_by(self, *order: ColumnOrName) -> OrderedGroups:
        return replace(self, order=order)

    def number(self, df: DataFrame, output_col: str, start: int = 0) -> DataFrame:
        """Add the row number within each group as a long, counting from ``start``."""
        if not self.split:
            return df.withColumn(
                output_col,
                F.row_number().over(self._window()).cast("bigint") + (start - 1),
            )
        sliced = self._sliced(df)
        slice_sizes = sliced.groupBy(*self.keys, _SLICE_COLUMN).agg(
            F.count("*").alias("_before")
        )
        offsets = slice_sizes.withColumn(
            "_before",
            F.zeroifnull(F.sum("_before").over(_preceding_slices_window(self.keys))),
        )
        row_number = (
            F.row_number().over(self._window(_SLICE_COLUMN))
            + F.col("_before")
            + (start - 1)
        )
        return (
            self._per_slice(sliced, offsets)
            .withColumn(output_col, row_number)
            .drop(_SLICE_COLUMN, "_before")
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row, replacing columns of the same name."""
        if not self.split:
            group_window = self._window().rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return df.withColumns(
                {name: agg.over(group_window) for name, agg in aggregates.items()}
            )
        sliced = self._sliced(df)
        totals = sliced.groupBy(*self.keys).agg(
            F.collect_set(_SLICE_COLUMN).alias(_SLICE_COLUMN),
            *[agg.alias(name) for name, agg in aggregates.items()],
        )
        return self._per_slice(
            sliced.drop(*aggregates),
            totals.withColumn(_SLICE_COLUMN, F.explode(_SLICE_COLUMN)),
        ).drop(_SLICE_COLUMN)

    def _window(self, *extra_keys: str) -> WindowSpec:
        window = Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Range-partition into slices. Range bounds are sampled, so materialize to give every reader the same slices."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return scratch.materialize(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )

    def _per_slice(self, sliced: DataFrame, summary: DataFrame) -> DataFrame:
        return join_lookup(sliced, summary, [*self.keys, _SLICE_COLUMN])
