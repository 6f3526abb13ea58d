"""Date helpers: calendar buckets and half-open ranges that reach the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day of the sales history and the day the data ends; 2024 is partial.
SALES_START = dt.date(2020, 1, 1)
DEFAULT_CUTOFF = dt.date(2024, 11, 12)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(d, "week")


def month_index(d: Column) -> Column:
    """Absolute calendar month, year * 12 + month, so differences ignore days."""
    return F.year(d) * 12 + F.month(d)


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


def in_year(d: Column, year: int) -> Column:
    """A half-open date range, which Parquet can prune, rather than year(d) = y."""
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def before_year(d: Column, year: int) -> Column:
    return d < F.lit(dt.date(year, 1, 1))


def year_start(cutoff: dt.date) -> dt.date:
    return dt.date(cutoff.year, 1, 1)


def day_of_year(d: dt.date) -> int:
    return d.timetuple().tm_yday


def days_in_year(year: int) -> int:
    return (dt.date(year + 1, 1, 1) - dt.date(year, 1, 1)).days


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic on a Python date, clamping to the month's end."""
    index = d.year * 12 + (d.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))
