"""Reference model for data quality checks and the issue register."""

import re
from collections import Counter
from datetime import date

RECENT_ONLY_RULES = """negative_amount zero_amount_not_free missing_customer unknown_channel missing_sku item_total_mismatch
    sales_report_gap""".split()
ALL_DATES_RULES = """missing_order_date orphan_items duplicate_tracking delivery_without_order source_conflict cancel_unmatched
    cancel_ambiguous cancel_double_deduct sales_report_channel_sum calibration_large_ratio revenue_truth_missing
    reported_vs_report""".split()


def find_duplicates(values):
    return [value for value, count in Counter(values).items() if count > 1]


def build_findings(severity, **entities_by_rule):
    return [
        (rule, str(entity), severity)
        for rule, entities in entities_by_rule.items()
        for entity in set(entities)
    ]
