"""Date helpers for weeks and fixed-length periods, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

PERIOD_DAYS = 30
_SECONDS_PER_DAY = 86_400


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def week_number(date_expr: str) -> str:
    """Return a SQL expression for a date's week number since the Unix epoch."""
    return f"int((unix_date({date_expr}) + 3) div 7)"


def week_end(start_date: Column | str) -> Column:
    """Return the Sunday that ends the week beginning on `start_date` (a Monday)."""
    return date_add(start_date, 6)


def period_start(date_col: Column | str, period_days: int = PERIOD_DAYS) -> Column:
    """Return the first day of the period containing a date. Periods are aligned to 1970-01-01."""
    return date_sub(date_col, pmod(unix_date(date_col), lit(period_days)))


def period_end(start_date: Column | str, period_days: int = PERIOD_DAYS) -> Column:
    """Return the exclusive end date of the period beginning on `start_date`."""
    return date_add(start_date, period_days)


def utc_midnight(date_col: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date_col).cast("long") * _SECONDS_PER_DAY)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def day_block(date_col: str) -> Column:
    """Return the index of the 64-day block containing a date.

    Together with `day_bit`, this encodes a set of days as one bitmap per block. Merging bitmaps
    with `bit_or` and applying `bit_count` counts distinct days without shuffling a row per day.
    """
    return expr(f"shiftright(unix_date(`{date_col}`), 6)")


def day_bit(date_col: str) -> Column:
    """Return the bitmask for a date within its `day_block`."""
    return expr(f"shiftleft(1L, unix_date(`{date_col}`) & 63)")
