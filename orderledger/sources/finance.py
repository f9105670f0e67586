"""Sales reports from the finance team: one row per day, one column per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.functions.dates import with_parsed_timestamps
from orderledger.functions.money import (
    round_to_money,
    double,
    parse_decimal,
    zero_if_null,
    ratio,
)
from orderledger.functions.text import prevent_pushdown, fill_null
from orderledger.settings import BUCKETS, DAY_TOTAL
from orderledger.sources.sheets import SheetFeed, sheet_position

# Bucket columns have no headers of their own; they are contiguous, starting at this 1-based index.
FIRST_BUCKET_COLUMN = 12


class FinanceFeed(SheetFeed):
    layouts = ("report",)

    def files_with_data(self) -> DataFrame:
        """Return the ``batch_id`` of each file that yields at least one target."""
        records = with_parsed_timestamps(
            self.records(["report_date"]), day="report_date"
        )
        return (
            records.groupBy("batch_id")
            .agg(F.count("day").alias("days"))
            .where("days > 0")
            .select("batch_id")
        )

    def targets(self) -> DataFrame:
        """Return each file's last target per ``report_date`` and ``channel``.

        The daily total is read, never recomputed. It includes upsells and returns that belong to no bucket,
        so the buckets are scaled to sum to it. ``formula_mismatch`` flags rows whose components don't match the total.
        """
        records = with_parsed_timestamps(
            self.records(["report_date", "total", "upsell", "returns"]),
            day="report_date",
        )
        bucket_cells = F.slice("cells", FIRST_BUCKET_COLUMN, len(BUCKETS))
        daily_sales = records.select(
            "batch_id",
            sheet_position().alias("position"),
            prevent_pushdown(F.to_date("day")).alias("report_date"),
            round_to_money(zero_if_null(parse_decimal("total"))).alias("total"),
            (
                zero_if_null(parse_decimal("upsell"))
                - zero_if_null(parse_decimal("returns"))
            ).alias("unassigned"),
            F.transform(
                bucket_cells, lambda cell: zero_if_null(parse_decimal(cell))
            ).alias("amounts"),
        ).where("report_date IS NOT NULL")
        with_bucket_sum = daily_sales.withColumn(
            "assigned",
            F.expr(
                " + ".join(
                    f"coalesce(get(amounts, {i}), 0)" for i in range(len(BUCKETS))
                )
            ),
        )
        with_expected_total = with_bucket_sum.withColumn(
            "formula", round_to_money(F.expr("assigned + unassigned"))
        )
        unpivoted = with_expected_total.selectExpr(
            "*", "posexplode(array_prepend(amounts, NULL)) AS (column, amount)"
        )
        scaled_amount = round_to_money(
            double("amount") * fill_null(ratio("total", "assigned"), 1.0)
        )
        targets = unpivoted.where("column = 0 OR amount != 0").withColumns(
            {
                "channel": F.get(F.lit([DAY_TOTAL, *BUCKETS]), "column"),
                "target_inc_vat": F.nvl2("amount", scaled_amount, "total"),
                "formula_mismatch": F.expr("abs(formula - total) > 0.02"),
            }
        )
        return targets.groupBy("batch_id", "report_date", "channel").agg(
            *[
                F.max_by(name, "position").alias(name)
                for name in ("target_inc_vat", "formula_mismatch")
            ]
        )
