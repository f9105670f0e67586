"""Reference model for the store's state after end-to-end runs, computed by applying all files in load order."""

from copy import copy
from tests.model.merging import total

ROW_TABLES = ["chat_rows", "warehouse_rows", "sheet_rows"]
SHEET_KINDS = ["report", "leads", "day", "cancel", "traffic_day", "traffic_page"]


def get_feed_table(feed):
    return f"{feed}_rows" if feed in ("chat", "warehouse") else "sheet_rows"
