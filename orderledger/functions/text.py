"""Cleaning of manually entered spreadsheet text. Case and digit handling is ASCII-only unless stated otherwise."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITE_SPACE = r"\p{IsWhite_Space}"
# Any run of whitespace except a single ASCII space, which needs no replacement.
_IRREGULAR_WHITESPACE = rf"(?! \P{{IsWhite_Space}}){WHITE_SPACE}+"
# Missing-value placeholders used by the exports: an empty string, "-", "N/A", "NA" or "none".
BLANK_PATTERN = rf"^{WHITE_SPACE}*+(?i:-|n/?a|none)?{WHITE_SPACE}*+\z"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_sql_list(values: Iterable[str]) -> str:
    """Format constants as a parenthesized SQL list for ``IN`` and ``array``. Values aren't escaped; never pass data."""
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def matches(text: ColumnOrName, pattern: str) -> Column:
    return F.rlike(text, F.lit(pattern))


def extract_first_match(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return the first match of ``pattern``, or null if there is none."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def trim_white_space(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, rf"(?s)^{WHITE_SPACE}*+(.*\P{{IsWhite_Space}})?", 1)


def has_value(raw: ColumnOrName) -> Column:
    """Check whether a cell holds more than whitespace or a missing-value placeholder. Return null for null input."""
    return ~matches(raw, BLANK_PATTERN)


def cell(raw: ColumnOrName) -> Column:
    """Normalize the whitespace in a spreadsheet cell, returning null if it is blank."""
    return F.when(has_value(raw), normalize_whitespace(raw))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check whether the text is null or empty. The result is never null."""
    return F.equal_null(F.ifnull(text, F.lit("")), F.lit(""))


def null_if_masked(text: ColumnOrName) -> Column:
    """Replace values that a marketplace has masked with asterisks with null."""
    return F.when(~F.contains(text, F.lit("*")), as_column(text))


def lower_ascii(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def upper_ascii(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def extract_digits(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"\D+", "")


def add_prefix(prefix: str, text: ColumnOrName) -> Column:
    return F.concat(F.lit(prefix), text)


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace null with the literal ``default``."""
    return F.ifnull(value, F.lit(default))


def prevent_pushdown(value: Column) -> Column:
    """Block predicate pushdown through an expensive column used in a filter or join condition.

    Spark pushes a filter below a projection by inlining the column's expression, which repeats the parsing
    for every reference. Generator output can't be inlined, so the value is wrapped in a single-row explode.
    """
    return F.explode(F.array(value))
