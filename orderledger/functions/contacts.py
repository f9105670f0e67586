"""Parsing of Thai phone numbers, postcodes and recipient names, and keys for matching customers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderledger.functions.text import (
    WHITE_SPACE,
    ColumnOrName,
    as_column,
    extract_digits,
    extract_first_match,
    matches,
    null_if_empty,
    normalize_whitespace,
    null_if_masked,
)

# Thai numbering plan: mobiles are 06, 08 or 09 plus eight digits; landlines are 02 to 07 plus seven or eight digits.
MOBILE_PATTERN = r"0[689]\d{8}"
LANDLINE_PATTERN = r"0[2-7]\d{7,8}"
_SPACED_MOBILE = r"(?<!\d)0[689](?:[ .-]?\d){8}(?!\d)"
_SPACED_LANDLINE = r"(?<!\d)0[2-7](?:[ .-]?\d){7,8}(?!\d)"
_COUNTRY_CODE = r"(?:\+|00)?66[ -]?(?=[689]\d)"

_WORD_CHARACTERS = r"\p{L}\p{Nd}_"
# Labels ("tel" and its Thai equivalents) that appear between a name and a phone number.
_PHONE_LABEL = r"(?i)(?:โทร|เบอร์|tel)\.?\z"


def normalize_phone_digits(phone: ColumnOrName) -> Column:
    """Extract the digits of a phone field, replacing a leading country code with 0."""
    return F.regexp_replace(extract_digits(phone), r"^(?:00)?66(?=\d{8,9}\z)", "0")


def extract_phone(text: ColumnOrName, *, strict: bool = False) -> Column:
    """Extract the first mobile number from normalized free text, falling back to the first landline, or null.

    By default, any "66" before a mobile prefix is treated as the country code. This finds numbers concatenated to a
    postcode but misses the few that contain "66". With ``strict``, the country code must start the number.
    """
    normalized_text = F.regexp_replace(text, r"[\x{2010}-\x{2014}]", "-")
    national_format = F.regexp_replace(
        normalized_text, rf"(?<!\d){_COUNTRY_CODE}" if strict else _COUNTRY_CODE, "0"
    )
    return extract_digits(
        F.ifnull(
            extract_first_match(national_format, _SPACED_MOBILE),
            extract_first_match(national_format, _SPACED_LANDLINE),
        )
    )


def customer_key(phone: ColumnOrName) -> Column:
    """Normalize a phone number to a customer key of nine or ten digits starting with 0, or null if invalid.

    Replaces the country code and restores a leading zero dropped by a spreadsheet.
    """
    national_digits = F.regexp_replace(
        extract_digits(phone), r"^(?:66(?=\d{9,10}\z)|(?=[1-9]\d{8}\z))", "0"
    )
    return extract_first_match(national_digits, r"^0\d{8,9}\z")


def match_phone(phone: ColumnOrName) -> Column:
    """Return the last nine digits as a format-independent match key, or null if the number is masked or too short."""
    return extract_first_match(extract_digits(null_if_masked(phone)), r"\d{9}\z")


def match_name(name: ColumnOrName) -> Column:
    """Return a name's match key: Unicode lowercase with no whitespace or zero-width spaces, or null if masked."""
    return F.lower(
        F.regexp_replace(null_if_masked(name), rf"[{WHITE_SPACE}\x{{200b}}]+", "")
    )


def extract_postcode(text: ColumnOrName) -> Column:
    """Extract the first standalone five-digit number."""
    return extract_first_match(
        text, rf"(?:^|[^{_WORD_CHARACTERS}])(\d{{5}})(?![{_WORD_CHARACTERS}])", 1
    )


def nullify_deleted_account(name: ColumnOrName) -> Column:
    """Replace the placeholder name that chat platforms show for a deleted account with null."""
    return F.when(~matches(name, "(?i)deleted"), as_column(name))


def extract_recipient_name(raw: ColumnOrName) -> Column:
    """Extract the recipient from manually entered delivery details: the first line, up to the phone or house number."""
    first_line = normalize_whitespace(
        F.regexp_extract(raw, rf"^{WHITE_SPACE}*+([^\n]*)", 1)
    )
    before_number = F.regexp_replace(first_line, r" \d.*", "")
    return null_if_empty(F.trim(F.regexp_replace(before_number, _PHONE_LABEL, "")))
