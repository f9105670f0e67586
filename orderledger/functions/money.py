"""Money arithmetic.

Amounts are stored and summed as decimals, so results don't depend on partitioning. Products and quotients
are computed as doubles and rounded half to even back to cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderledger.functions.text import WHITE_SPACE, ColumnOrName, as_column, matches

MONEY_TYPE = "decimal(18,2)"
# Enough precision for the product of two parsed values, and enough scale to keep every digit of a typical double.
_EXACT_DECIMAL_TYPE = "decimal(38,14)"

_IGNORED_CHARS = f"[,฿${WHITE_SPACE}]"
_NUMBER_PATTERN = rf"^{_IGNORED_CHARS}*+[+-]?(?:{_IGNORED_CHARS}*+\d){{1,12}}{_IGNORED_CHARS}*+(?:\.{_IGNORED_CHARS}*+\d[\d{_IGNORED_CHARS}]*+)?\z"


def _clean_numeric_string(raw: ColumnOrName) -> Column:
    return F.when(
        matches(raw, _NUMBER_PATTERN), F.regexp_replace(raw, _IGNORED_CHARS, "")
    )


def number(raw: ColumnOrName) -> Column:
    """Parse a cell as a double, ignoring commas, whitespace and currency symbols. Return null if blank or malformed."""
    return _clean_numeric_string(raw).cast("double")


def parse_decimal(raw: ColumnOrName) -> Column:
    """Parse a cell as a decimal, for exact addition and subtraction."""
    return _clean_numeric_string(raw).cast("decimal(27,14)")


def to_exact_decimal(value: ColumnOrName) -> Column:
    """Cast a double to a decimal so that sums are order-independent. Non-finite values become null."""
    return as_column(value).try_cast(_EXACT_DECIMAL_TYPE)


def double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def round_to_long(value: ColumnOrName) -> Column:
    """Round half to even and cast to long."""
    return F.rint(value).try_cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents) * Decimal("0.01")).try_cast(MONEY_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def round_to_money(value: ColumnOrName) -> Column:
    """Round to cents. Rounding applies to the double ``value * 100``, so 1.015 gives 1.01 and 1.225 gives 1.23."""
    return from_cents(round_to_long(as_column(value) * 100.0))


def exclude_vat(amount: ColumnOrName, vat_factor: float) -> Column:
    return round_to_money(as_column(amount) / vat_factor)


def with_vat(amount: ColumnOrName, vat_factor: float) -> Column:
    return round_to_money(as_column(amount) * vat_factor)


def zero_if_null(value: ColumnOrName) -> Column:
    return F.zeroifnull(value)


def to_money(amount: ColumnOrName) -> Column:
    """Cast an exact amount to ``MONEY_TYPE``, treating null as 0."""
    return zero_if_null(amount).cast(MONEY_TYPE)


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact ``MONEY_TYPE`` sum, returning 0 for empty input."""
    return to_money(F.sum(amount))


def to_quantity(qty: ColumnOrName) -> Column:
    """Cast a stored quantity to a decimal for exact sums, treating null and non-finite values as 0."""
    return zero_if_null(to_exact_decimal(qty))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(double(numerator), double(denominator))
