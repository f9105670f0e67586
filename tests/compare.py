"""Test helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame


class CollectedResult:
    """A DataFrame's collected rows and executed plan, computed once."""

    def __init__(self, df: DataFrame):
        self.columns = df.columns
        self.dtypes = df.dtypes
        self._rows = df.collect()
        self.plan = df._jdf.queryExecution().executedPlan().toString()

    def collect(self):
        return self._rows


def _normalize_value(value, is_double):
    if value is None or isinstance(value, bool):
        return value
    if is_double:
        return float(value)
    if isinstance(value, list):
        return repr(value)
    return Fraction(value) if isinstance(value, (int, Decimal)) else value


def _sort_key(row):
    """Return a sort key that compares doubles last, so floating-point error can't change the row order."""
    exact_values = [
        (value is not None, 0 if value is None else value)
        for value in row
        if not isinstance(value, float)
    ]
    return [
        tuple(isinstance(value, float) for value in row),
        exact_values,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def assert_rows(df: DataFrame | CollectedResult, expected, ignoring=()) -> None:
    """Assert that ``df`` has the ``expected`` rows in any order, excluding the columns in ``ignoring``.

    ``expected`` holds tuples in column order, or dicts in which a missing column means null.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in ignoring}
    columns = list(dtypes)
    is_double_flags = [dtype == "double" for dtype in dtypes.values()]

    def normalize_rows(rows):
        values = (
            [row.get(name) for name in columns] if isinstance(row, dict) else row
            for row in rows
        )
        return sorted(
            (
                tuple(
                    _normalize_value(*pair)
                    for pair in zip(row, is_double_flags, strict=True)
                )
                for row in values
            ),
            key=_sort_key,
        )

    actual_rows = normalize_rows(row.asDict() for row in df.collect())
    expected_rows = normalize_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        all(map(_values_equal, *pair)) for pair in zip(actual_rows, expected_rows)
    ):
        unexpected, missing = (
            sorted(set(left) - set(right), key=_sort_key)
            for left, right in (
                (actual_rows, expected_rows),
                (expected_rows, actual_rows),
            )
        )
        samples = [
            [tuple(map(str, row)) for row in rows[:3]] for rows in (unexpected, missing)
        ]
        raise AssertionError(
            f"{len(actual_rows)} rows of {columns}, expected {len(expected_rows)}\n"
            f"{len(unexpected)} unexpected: {samples[0]}\n{len(missing)} missing: {samples[1]}"
        )
