"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from relval.functions.values import to_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def year_of(date_col: Column | str) -> Column:
    return F.year(date_col).cast("long")


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_start(year: int, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months from January of ``year``. The offset may be negative."""
    year_offset, month = divmod(month_offset, 12)
    return date(year + year_offset, month + 1, 1)


def in_years(
    date_col: Column | str, years: Sequence[int], lead_in_months: int = 0
) -> Column:
    """Check whether a date is in the span of ``years``, using a range filter that supports Parquet predicate pushdown."""
    return to_column(date_col).between(
        month_start(min(years), -lead_in_months), date(max(years), 12, 31)
    )


def _floor_micros(timestamp_col: Column | str, unit_micros: int) -> Column:
    micros = F.unix_micros(timestamp_col)
    return micros - F.pmod(micros, F.lit(unit_micros))


def truncate_to_utc_hour(timestamp_col: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(timestamp_col, MICROS_PER_HOUR))


def utc_date(timestamp_col: Column | str) -> Column:
    return F.date_from_unix_date(
        (_floor_micros(timestamp_col, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
