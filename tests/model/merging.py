"""Reference model for merging files into the store sequentially."""

import re

STORED_TABLES = "shop_orders order_lines delivery_events cancellations revenue_inputs order_flags issue_register".split()
FEEDS = ["chat", "warehouse", "legacy", "leads", "day_sheet"]


def sort_by_load_order(rows):
    return sorted(
        rows, key=lambda row: (row.batch_id, FEEDS.index(row.feed), row.group_key or "")
    )


def total(rows, column):
    return sum(row[column] or 0 for row in rows)
