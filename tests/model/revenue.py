"""Reference model for daily and order-level revenue reconciliation."""

from datetime import date


def total(rows, column):
    return sum(row[column] for row in rows)


def safe_divide(numerator, denominator):
    return float(numerator) / float(denominator) if denominator else None


def compare_to_target(reported, target):
    return {
        "target": target,
        "difference": None if target is None else reported - target,
    }
