"""Column expressions for dates and month indexes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year * 12 + month - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
