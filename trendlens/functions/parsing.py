"""Strict parsers for raw snapshot strings. Malformed values become null instead of raising."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Dates are written day before month: 24.05.03 is 5 March 2024.
DATE_FORMAT = "yy.dd.MM"
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2099, 12, 31)
DATE_PATTERN = r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"
COUNTER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def parse_date(column: str) -> Column:
    """Parse a string column as a date in 2000-2099, returning null if invalid."""
    # Casting an ISO string is cheaper than a format parser and ignores the session's parser policy.
    year, day, month = (f"substr(`{column}`, {start}, 2)" for start in (1, 4, 7))
    return expr(
        f"CASE WHEN `{column}` RLIKE r'{DATE_PATTERN}' "
        f"THEN try_cast(concat('20', {year}, '-', {month}, '-', {day}) AS DATE) END"
    )


def parse_counter(column: str) -> Column:
    """Parse a string column as a 64-bit integer, returning null if invalid or fractional."""
    return expr(
        f"CASE WHEN `{column}` RLIKE r'{COUNTER_PATTERN}' THEN try_cast(`{column}` AS BIGINT) END"
    )
