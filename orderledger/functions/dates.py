"""Date parsing and helpers for the source exports. Timestamps are local wall-clock times; no time zone is applied."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.text import (
    ColumnOrName,
    as_column,
    matches,
    normalize_whitespace,
)

BUDDHIST_ERA_OFFSET = 543

_DATE = r"(?:(\d{4})-(\d{1,2})-(\d{1,2})|(\d{1,2})/(\d{1,2})/(\d{4}))"
_TIME = r"[T ](\d{1,2}):(\d{2})"
# Matches any string, so a single replacement yields "year,month,day,hour,minute,serial" with 0 for missing parts.
_TIMESTAMP_PATTERN = rf"(?s)^(?:{_DATE}(?:{_TIME})?|(\d{{5}})\z)?.*"
_PARTS_REPLACEMENT = "0$1$6,0$2$5,0$3$4,0$7,0$8,0$9"

_TIMESTAMP_FROM_PARTS_SQL = """
    CASE WHEN {p}[5] > 20000 AND {p}[5] < 60000 THEN CAST(date_add(DATE'1899-12-30', {p}[5]) AS TIMESTAMP_NTZ)
         WHEN {p}[0] > 0 THEN try_make_timestamp_ntz(
             IF({p}[0] > 2500, {p}[0] - {offset}, {p}[0]), {p}[1], {p}[2], {p}[3], {p}[4], 0)
    END"""


def _parts(raw: ColumnOrName) -> Column:
    return F.split(
        F.regexp_replace(
            normalize_whitespace(raw), _TIMESTAMP_PATTERN, _PARTS_REPLACEMENT
        ),
        ",",
    ).cast("array<int>")


def _time(parts_col: str) -> Column:
    return F.expr(
        _TIMESTAMP_FROM_PARTS_SQL.format(p=parts_col, offset=BUDDHIST_ERA_OFFSET)
    )


def with_parsed_timestamps(df: DataFrame, **cells: ColumnOrName) -> DataFrame:
    """Add one column per keyword argument, holding the timestamp parsed from the start of that cell.

    Supports ``y-m-d`` and ``d/m/y`` with an optional time, Buddhist-era years, and spreadsheet serial dates.
    Seconds and UTC offsets are discarded. Malformed values and invalid dates become null. The date parts are
    extracted in a separate projection so that the regex is evaluated only once per cell.
    """
    parts_df = df.withColumns({name: _parts(raw) for name, raw in cells.items()})
    return parts_df.withColumns({name: _time(name) for name in cells})


def with_first_valid_timestamp(
    df: DataFrame, output_col: str, preferred: ColumnOrName, *fallbacks: ColumnOrName
) -> DataFrame:
    """Add the first valid timestamp among the given columns. A fallback is parsed only if all earlier ones failed."""
    parsed_df = with_parsed_timestamps(df, **{output_col: preferred})
    for raw in fallbacks:
        parts_df = parsed_df.withColumn(
            "_parts", F.when(F.isnull(output_col), _parts(raw))
        )
        parsed_df = parts_df.withColumn(
            output_col, F.ifnull(output_col, _time("_parts"))
        )
    return parsed_df.drop("_parts")


def business_date(
    timestamp: ColumnOrName, raw: ColumnOrName, start_hour: int
) -> Column:
    """Return the business date of ``timestamp``, which was parsed from ``raw``. Date-only values are never shifted."""
    is_before_start_hour = (F.hour(timestamp) < start_hour) & matches(
        normalize_whitespace(raw), f"^{_DATE}{_TIME}"
    )
    return F.date_sub(F.to_date(timestamp), is_before_start_hour.cast("int"))


def with_order_timestamp(
    df: DataFrame, start_hour: int, *cells: ColumnOrName
) -> DataFrame:
    """Add ``order_ts``, the first valid timestamp among ``cells``, and ``order_date``, its business date."""
    if not start_hour:
        return with_first_valid_timestamp(df, "order_ts", *cells).withColumn(
            "order_date", F.to_date("order_ts")
        )
    timestamp_cols = {f"_time_{i}": raw for i, raw in enumerate(cells)}
    business_dates = (
        business_date(name, raw, start_hour) for name, raw in timestamp_cols.items()
    )
    output_cols = {
        "order_ts": F.coalesce(*timestamp_cols),
        "order_date": F.coalesce(*business_dates),
    }
    return (
        with_parsed_timestamps(df, **timestamp_cols)
        .withColumns(output_cols)
        .drop(*timestamp_cols)
    )


def is_in_date_range(
    date_col: ColumnOrName, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether ``date_col`` is within an inclusive range. Pass None to leave either end unbounded."""
    condition = F.lit(True)
    if start_date:
        condition &= as_column(date_col) >= date_literal(start_date)
    if end_date:
        condition &= as_column(date_col) <= date_literal(end_date)
    return condition


def date_literal(value: date) -> Column:
    return F.expr(f"DATE'{value.isoformat()}'")


def max_order_date(orders_df: DataFrame) -> Column:
    """Return the latest ``order_date`` as a scalar subquery. Jobs measure age from it, not from the current date."""
    return orders_df.agg(F.max("order_date")).scalar()


def format_date(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return as_column(date_col).cast("string")


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(format_date(date_col), "-", 2)


def period_start(date_col: ColumnOrName, grain: str) -> Column:
    """Truncate a date to its ``day``, ``week`` (starting Sunday) or ``month``. Return null for the ``all`` grain."""
    if grain == "week":
        return F.date_sub(date_col, F.dayofweek(date_col) - 1)
    if grain == "month":
        return F.trunc(date_col, "month")
    return as_column(date_col) if grain == "day" else F.lit(None).cast("date")


def explode_periods(date_col: ColumnOrName, *grains: str) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per grain."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(date_col, grain).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))
