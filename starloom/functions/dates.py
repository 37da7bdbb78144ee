"""Cleansing rules and arithmetic for dates."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, dayofmonth, lit, make_date, trunc, when

from starloom.functions.columns import ColumnOrName, as_column


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def truncate_to_date(column: ColumnOrName) -> Column:
    return as_column(column).cast("date")


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def parse_int_date(column: ColumnOrName) -> Column:
    """Parse an eight-digit yyyyMMdd integer as a date, returning null for invalid values.

    Arithmetic is several times faster than casting to a string and parsing it. An invalid day such
    as 30 February is detected because it rolls over into the next month.
    """
    value = as_column(column)
    year = (value / 10000).try_cast("int")
    month = (value % 10000 / 100).cast("int")
    day = (value % 100).cast("int")
    date = date_add(make_date(year, month, lit(1)), day - 1)
    return when(
        year.between(1000, 9999) & month.between(1, 12),
        when(dayofmonth(date) == day, date),
    )


def null_future_dates(column: ColumnOrName, as_of: datetime) -> Column:
    """Replace dates later than the ``as_of`` date with null."""
    date = as_column(column)
    return when(date <= as_of.date(), date)


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full years from ``start`` to ``end``; a 29 February anniversary falls on 1 March in non-leap years."""

    def to_month_day(date: ColumnOrName) -> Column:
        return F.month(date) * 100 + dayofmonth(date)

    return (
        F.year(end)
        - F.year(start)
        - (to_month_day(end) < to_month_day(start)).cast("int")
    )
