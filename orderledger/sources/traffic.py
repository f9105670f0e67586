"""Traffic statistics for the shop's social media pages, exported per day and sometimes also per page."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.functions.dates import with_parsed_timestamps
from orderledger.functions.money import double, parse_decimal, zero_if_null
from orderledger.functions.text import (
    prevent_pushdown,
    extract_first_match,
    fill_null,
    normalize_whitespace,
)
from orderledger.sources.feed import parsed_rows
from orderledger.sources.sheets import SheetFeed, sheet_position

COUNTERS = (
    "new_cust",
    "phone_all",
    "phone_new",
    "cmt_cust",
    "chat_cust",
    "cmt_page",
    "chat_page",
    "chat_new",
    "chat_old",
    "orders",
)


class TrafficFrames(NamedTuple):
    """Per-file metadata (``files``) and counters by ``stat_date`` (``days``) and by ``page_key`` (``pages``)."""

    files: DataFrame
    days: DataFrame
    pages: DataFrame


class TrafficFeed(SheetFeed):
    layouts = ("traffic_day", "traffic_page")

    def load(self) -> TrafficFrames:
        counters_df = (
            self._counters if self.parse_once else scratch.checkpoint(self._counters)
        )
        coverage_df = counters_df.groupBy("batch_id").agg(
            F.array_sort(F.collect_set("page_key")).alias("listed"),
            F.min("stat_date").alias("date_from"),
            F.max("stat_date").alias("date_to"),
        )
        metadata_df = self.with_file_names(coverage_df).join(
            self._announced_pages(), "batch_id", "left"
        )
        has_page_rows = F.size("listed") > 0
        pages = F.coalesce(
            F.when(has_page_rows, F.col("listed")),
            "announced",
            F.lit([self.settings.main_page]),
        )
        return TrafficFrames(
            files=metadata_df.select(
                "batch_id",
                "file_name",
                pages.alias("pages"),
                has_page_rows.alias("has_page_rows"),
                "date_from",
                "date_to",
            ),
            days=counters_df.where("stat_date IS NOT NULL").drop("page_key"),
            pages=counters_df.where("page_key IS NOT NULL").drop("stat_date"),
        )

    def files_with_data(self) -> DataFrame:
        """Return the ``batch_id`` of each file that contains counters."""
        return self._counters.select("batch_id").distinct()

    @parsed_rows
    def _counters(self) -> DataFrame:
        """Counters summed per file and day, and per file and page, in one pass over both layouts."""
        records_df = with_parsed_timestamps(
            self.records(["day", "page", *COUNTERS]), moment="day"
        )
        keyed_df = self.rules.with_labels(
            records_df, page_key=("page", "page")
        ).withColumns(
            {
                "stat_date": prevent_pushdown(
                    F.expr("IF(layout = 'traffic_day', to_date(moment), NULL)")
                ),
                "page_key": F.when(
                    F.expr("layout = 'traffic_page' AND page IS NOT NULL"),
                    fill_null("page_key", self.settings.main_page),
                ),
            }
        )
        return (
            keyed_df.where("stat_date IS NOT NULL OR page_key IS NOT NULL")
            .groupBy("batch_id", "stat_date", "page_key")
            .agg(
                *[
                    double(zero_if_null(F.sum(parse_decimal(name)))).alias(name)
                    for name in COUNTERS
                ]
            )
        )

    def _announced_pages(self) -> DataFrame:
        """Return the keys of the pages listed in each file's preamble, e.g. ``pages: First, Second``."""
        preamble_df = self.rows.where(
            "row_no BETWEEN 2 AND 6 AND contains(get(cells, 0), 'pages:')"
        ).select(
            "batch_id",
            sheet_position().alias("position"),
            extract_first_match(
                normalize_whitespace(F.get("cells", 0)), "^pages:(.*)", 1
            ).alias("names"),
        )
        last_match_df = (
            preamble_df.where("names IS NOT NULL")
            .groupBy("batch_id")
            .agg(F.max_by("names", "position").alias("names"))
        )
        page_names = F.filter(
            F.split("names", ","), lambda name: normalize_whitespace(name) != ""
        )
        keyed_df = self.rules.with_label_arrays(
            last_match_df, "keys", "page", page_names
        ).where(F.size("keys") > 0)
        page_keys = F.transform(
            "keys", lambda key: fill_null(key, self.settings.main_page)
        )
        return keyed_df.select(
            "batch_id", F.array_sort(F.array_distinct(page_keys)).alias("announced")
        )
