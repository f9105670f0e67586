"""Reference model for parsing each type of pending input file, row by row."""

import re
from fractions import Fraction

LAYOUTS = {
    "report": "report_date upsell total",
    "leads": "lead_id lead_value purchase_date",
    "lead_lines": "lead_id line_value",
    "day": "promo sale delivery_text",
    "cancel": "order_id order_date name amount",
    "traffic_day": "day new_cust orders",
    "traffic_page": "page new_cust orders",
    "legacy": "order_no customer_no status order_date product",
    "warehouse": "channel_name total_price shop_no",
    "chat": "order_no status net",
}
STATUS_COLUMNS = ("order_status", "mkp_status", "shipment_status")


def exact_sum(weights):
    return float(sum(Fraction(repr(float(weight))) for weight in weights))
