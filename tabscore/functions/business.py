"""Business features derived from self-reported dates, times and amounts."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    lit,
    regexp_extract,
    try_divide,
    try_multiply,
    year,
)

from tabscore.functions.missing import trimmed

DAYS_PER_YEAR = 365.25

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def strict_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null if it is invalid."""
    return regexp_extract(trimmed(text), _DATE_PATTERN, 0).try_cast("date")


def strict_hour(text: Column | str) -> Column:
    """Extract the hour from an HH:mm:ss string, returning null if the time is invalid."""
    return regexp_extract(trimmed(text), _TIME_PATTERN, 1).try_cast("int")


def age_in_years(date_of_birth: Column | str, as_of: date) -> Column:
    """Compute age as the difference in calendar years, ignoring month and day."""
    return as_of.year - year(strict_date(date_of_birth))


def years_in_operation(start_date: Column | str, as_of: date) -> Column:
    """Convert whole days since ``start_date`` to years; negative if it is after ``as_of``."""
    return datediff(lit(as_of), strict_date(start_date)) / DAYS_PER_YEAR


def weekly_hours(
    opening: Column | str, closing: Column | str, days_open: Column | str
) -> Column:
    """Compute weekly opening hours. Minutes are ignored, and overnight hours are negative."""
    return try_multiply(strict_hour(closing) - strict_hour(opening), days_open)


def inventory_turnover(sales: Column | str, inventory: Column | str) -> Column:
    """Divide sales by inventory, returning null if inventory is zero or null."""
    return try_divide(sales, inventory)
