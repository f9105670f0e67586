"""Reference model for the sales marts."""

from datetime import timedelta
from tests.model.revenue import total


def get_period_starts(day):
    return {
        "day": day,
        "week": day - timedelta(day.isoweekday() % 7),
        "month": day.replace(day=1),
    }.items()
