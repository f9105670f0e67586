"""Reader for manually maintained lists of cancelled orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.functions.contacts import match_name, match_phone
from orderledger.functions.dates import with_parsed_timestamps
from orderledger.functions.money import round_to_money, number, zero_if_null
from orderledger.functions.text import add_prefix, normalize_whitespace
from orderledger.sources.sheets import SheetFeed, sheet_position

_ORDER_DETAIL_FIELDS = ("order_date", "name", "amount", "phone")


class CancelListFeed(SheetFeed):
    layouts = ("cancel",)

    def notices(self) -> DataFrame:
        """Return one notice per file and order ID in the ``cancellations`` layout, dated by the order date."""
        records_df = self.records(["order_id", *_ORDER_DETAIL_FIELDS]).where(
            "order_id IS NOT NULL"
        )
        position = sheet_position()
        latest_df = records_df.groupBy(
            "batch_id", normalize_whitespace("order_id").alias("shop_no")
        ).agg(*[F.max_by(name, position).alias(name) for name in _ORDER_DETAIL_FIELDS])
        null_string = F.lit(None).cast("string")
        return with_parsed_timestamps(latest_df, ordered="order_date").select(
            F.lit("manual").alias("source"),
            "batch_id",
            add_prefix("MANUAL-CANCEL-", "shop_no").alias("cancel_key"),
            null_string.alias("channel"),
            F.to_date("ordered").alias("cancel_date"),
            round_to_money(zero_if_null(number("amount"))).alias("cancel_gross"),
            match_phone("phone").alias("phone"),
            match_name("name").alias("name"),
            null_string.alias("mc_no"),
            "shop_no",
            null_string.alias("chan_no"),
        )
