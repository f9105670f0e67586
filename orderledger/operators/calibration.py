"""Calibrate orders to finance's daily targets per channel ("bucket").

Orders whose bucket has no target that day are *pooled*: they are assigned greedily, largest first, to the bucket
furthest below its target. The algorithm is sequential but depends only on the amounts. Spark therefore counts
orders per day and amount, one task per day streams over these counts with running totals for the nine buckets,
and each order looks up its bucket by its rank among equal amounts. A day's orders are never collected in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.functions.dates import is_in_date_range
from orderledger.functions.money import round_to_money, from_cents, sum_money, to_cents
from orderledger.functions.text import to_sql_list
from orderledger.operators.groups import OrderedGroups, get_max_task_rows
from orderledger.rules import RuleBook
from orderledger.settings import BUCKETS, DAY_TOTAL, Settings
from orderledger.tasks import map_rows, register_pickle_by_value

register_pickle_by_value(__name__)

IS_RAW_SQL = "coalesce(data_state, 'raw') = 'raw'"
_OTHER_BUCKET_INDEX = BUCKETS.index("Other")
# Rule sets that determine an order's bucket, in priority order, mapped to their input columns.
_BUCKET_SOURCE_COLUMNS = {
    "source_bucket": "source_channel",
    "intro_bucket": "lead_intro",
    "channel_bucket": "channel",
}
# Rows with a cycle assign a rank range of pooled orders to buckets; rows with a bucket_no hold daily bucket totals.
_PLAN_SCHEMA = """day INT, amount BIGINT, first_rank BIGINT, end_rank BIGINT, cycle ARRAY<INT>,
           bucket_no INT, orders BIGINT, sales BIGINT, target BIGINT, all_targets BIGINT, placeable BIGINT"""


def bucket_name(index_col: str) -> Column:
    return F.expr(f"get(array{to_sql_list(BUCKETS)}, {index_col})")


def _compute_daily_targets(figures: DataFrame, settings: Settings) -> DataFrame:
    """Return the nine bucket ``targets``, in cents, for each day to calibrate. At most one row per calendar day."""
    in_period = F.lit(settings.use_calibration) & is_in_date_range(
        "report_date", date.min, settings.calibrate_until
    )
    targets_sql = ", ".join(
        f"sum(IF(ref = '{bucket}', CAST(amount * 100 AS BIGINT), 0))"
        for bucket in BUCKETS
    )
    return (
        figures.where("kind = 'target'")
        .where(in_period)
        .groupBy(F.col("report_date").alias("order_date"))
        .agg(
            F.expr(f"array({targets_sql}) AS targets"),
            F.expr(f"bool_or(ref = '{DAY_TOTAL}') AS has_total"),
        )
        .where("has_total")
        .drop("has_total")
    )


def with_raw_buckets(
    orders: DataFrame, figures: DataFrame, rules: RuleBook, settings: Settings
) -> DataFrame:
    """Add ``bucket_raw`` and ``pooled`` (whether that bucket has no target). Both are null for out-of-scope orders.

    Calibration applies to raw orders up to the cut-off date, on days for which finance reported a total.
    """
    labelled = orders.join(
        F.broadcast(_compute_daily_targets(figures, settings)), "order_date", "left"
    ).selectExpr(
        "*",
        f"targets IS NOT NULL AND {IS_RAW_SQL} AS _covered",
        "CAST(NULL AS STRING) AS bucket_raw",
    )
    for rule_set, source_col in _BUCKET_SOURCE_COLUMNS.items():
        unmatched_text = F.expr(
            f"IF(_covered AND bucket_raw IS NULL, {source_col}, NULL)"
        )
        labelled = rules.with_labels(labelled, _label=(rule_set, unmatched_text))
        labelled = labelled.withColumn("bucket_raw", F.ifnull("bucket_raw", "_label"))
    return labelled.selectExpr(
        "*",
        f"CAST(array_position(array{to_sql_list(BUCKETS)}, bucket_raw) AS INT) - 1 AS bucket_no",
        "IF(_covered, coalesce(get(targets, bucket_no) <= 0, true), NULL) AS pooled",
    ).drop("_covered", "_label")


class Calibration:
    """Calibrates the output of ``with_raw_buckets`` based on each order's ``settled`` amount."""

    def __init__(self, orders: DataFrame, settings: Settings):
        self._orders, self._settings = orders, settings
        counts = (
            orders.where("pooled IS NOT NULL")
            .withColumn("_cents", to_cents("settled"))
            .groupBy(
                F.expr("unix_date(order_date) AS day"),
                F.expr("IF(pooled, NULL, bucket_no) AS bucket_no"),
                F.expr("IF(pooled, _cents, NULL) AS amount"),
                "targets",
            )
            .agg(F.count("*").alias("orders"), F.sum("_cents").alias("total"))
        )
        sorted_counts = counts.repartition("day").sortWithinPartitions(
            "day", F.desc_nulls_first("amount")
        )
        self._plan = scratch.materialize(
            map_rows(sorted_counts, _plan_daily_allocations, _PLAN_SCHEMA)
        )

    def buckets(self) -> DataFrame:
        """Return sales, target and scaling ``ratio`` for each day and bucket that has orders or a target.

        A bucket with a target but no sales is an ``orphan``; the ``spread`` factor redistributes its target across
        the other buckets.
        """
        bucket_totals = self._plan.where("bucket_no IS NOT NULL").select(
            F.date_from_unix_date("day").alias("order_date"),
            "bucket_no",
            "orders",
            *[
                from_cents(name).alias(name)
                for name in ("sales", "target", "all_targets", "placeable")
            ],
        )
        cap = self._settings.ratio_cap
        return bucket_totals.selectExpr(
            "order_date",
            "bucket_no",
            "orders",
            "sales",
            "target",
            "target != 0 AND sales <= 0 AS orphan",
            "IF(placeable > 0, double(all_targets) / double(placeable), 1D) AS spread",
            "IF(sales > 0, double(target) * spread / double(sales), NULL) AS ratio",
            (
                f"ratio > {cap!r}D OR ratio >= 0 AND ratio < {1 / cap!r}D AS capped"
                if cap
                else "false AS capped"
            ),
        )

    def placed_orders(self) -> DataFrame:
        """Return all orders, with ``bucket_used`` set for those in scope for calibration."""
        rank_ranges = self._plan.where("cycle IS NOT NULL").selectExpr(
            "date_from_unix_date(day) AS order_date",
            "amount AS _cents",
            "first_rank",
            "end_rank",
            "cycle",
        )
        is_skewed = not rank_ranges.where(
            F.col("end_rank") > get_max_task_rows(rank_ranges.sparkSession)
        ).isEmpty()
        pooled = self._orders.where("pooled").withColumn("_cents", to_cents("settled"))
        ranked = OrderedGroups(
            ["order_date", "_cents"], ["order_id"], is_skewed
        ).number(pooled, "_rank")
        assigned = (
            ranked.join(rank_ranges, ["order_date", "_cents"])
            .where("_rank >= first_rank AND _rank < end_rank")
            .withColumn(
                "bucket_no",
                F.expr("get(cycle, CAST((_rank - first_rank) % size(cycle) AS INT))"),
            )
        )
        all_orders = self._orders.where("pooled IS NOT true").unionByName(
            assigned.select(self._orders.columns)
        )
        return all_orders.withColumn("bucket_used", bucket_name("bucket_no")).drop(
            "targets"
        )

    def scaled_orders(self) -> DataFrame:
        """Return ``placed_orders`` with their bucket's ``ratio``, the ``outcome`` and the ``calibrated`` amount."""
        outcome_sql = f"""
            CASE WHEN pooled IS NULL THEN NULL WHEN ratio IS NULL OR ratio < 0 THEN 'no_ratio'
                 WHEN capped THEN 'capped'
                 WHEN {"is_locked" if self._settings.keep_settled_amounts else "false"} THEN 'locked'
                 ELSE 'scaled' END AS outcome"""
        # Safe to broadcast: at most nine rows per calendar day.
        ratios = F.broadcast(
            self.buckets().select("order_date", "bucket_no", "ratio", "capped")
        )
        with_outcome = (
            self.placed_orders()
            .join(ratios, ["order_date", "bucket_no"], "left")
            .selectExpr("*", outcome_sql)
        )
        scaled_amount = round_to_money(F.expr("settled * ratio"))
        return with_outcome.withColumn(
            "calibrated",
            F.when(F.expr("outcome = 'scaled'"), scaled_amount).otherwise(
                F.col("settled")
            ),
        )

    def summary(self, scaled_orders: DataFrame) -> DataFrame:
        """Return ``buckets`` with each bucket's name and its calibrated total from ``scaled_orders``."""
        totals = scaled_orders.groupBy("order_date", "bucket_no").agg(
            sum_money("calibrated").alias("calibrated")
        )
        return (
            self.buckets()
            .join(totals, ["order_date", "bucket_no"], "left")
            .select(
                "order_date",
                bucket_name("bucket_no").alias("bucket"),
                "orders",
                "sales",
                "target",
                "orphan",
                "spread",
                "ratio",
                F.expr("coalesce(calibrated, 0) AS calibrated"),
            )
        )


def _plan_daily_allocations(counts: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each day's plan rows. Expects existing bucket totals first, then pooled amounts in descending order."""
    for day, rows in groupby(counts, key=itemgetter(0)):
        order_counts, sales = [0] * len(BUCKETS), [0] * len(BUCKETS)
        for _, bucket_no, amount, targets, count, total in rows:
            if bucket_no is not None:
                order_counts[bucket_no], sales[bucket_no] = count, total
                continue
            shortfalls = {
                idx: target - sales[idx]
                for idx, target in enumerate(targets)
                if target > 0
            } or {_OTHER_BUCKET_INDEX: 0}
            rank = 0
            for cycle, length in allocate_equal_amounts(shortfalls, amount, count):
                yield day, amount, rank, rank + length, cycle, None, None, None, None, None, None
                rank += length
                for position, idx in enumerate(cycle):
                    n_assigned = len(range(position, length, len(cycle)))
                    order_counts[idx] += n_assigned
                    sales[idx] += n_assigned * amount
        allocatable_target = sum(
            target for target, bucket_sales in zip(targets, sales) if bucket_sales > 0
        )
        for idx, target in enumerate(targets):
            if order_counts[idx] or target:
                yield day, None, None, None, None, idx, order_counts[idx], sales[
                    idx
                ], target, sum(targets), allocatable_target


def allocate_equal_amounts(
    shortfalls: dict[int, int], amount: int, count: int
) -> Iterator[tuple[Sequence[int], int]]:
    """Greedily assign ``count`` orders of equal amount, each to the bucket with the largest shortfall.

    Ties go to the earlier bucket. Yields ``(cycle, length)``: the next ``length`` orders are assigned round-robin to
    the buckets in ``cycle``. Measured in whole orders, the largest shortfalls shrink together until they reach the
    next bucket's level, and that bucket then joins the cycle. This yields at most as many pairs as there are buckets,
    regardless of ``count``.
    """
    if amount <= 0 or count == 1:
        yield [max(shortfalls, key=shortfalls.get)], count
        return
    round_robin_order = sorted(
        shortfalls, key=lambda idx: (-(shortfalls[idx] % amount), idx)
    )
    levels = sorted(
        {shortfall // amount for shortfall in shortfalls.values()}, reverse=True
    )
    for level, next_level in zip(levels, [*levels[1:], None]):
        cycle = [idx for idx in round_robin_order if shortfalls[idx] // amount >= level]
        length = (
            count
            if next_level is None
            else min(count, (level - next_level) * len(cycle))
        )
        yield cycle, length
        count -= length
        if not count:
            return
