"""Calendar expressions over order times.

Order times are ``timestamp_ntz``: wall-clock times with no zone. Every
expression here works on the wall-clock value, so the session time zone never
shifts a day, week, month or year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, comparable with order times and pushed to scans."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S}'")


def date_literal(value: dt.date) -> Column:
    """A date literal."""
    return F.expr(f"DATE'{value:%Y-%m-%d}'")


def order_date(ts: ColumnOrName) -> Column:
    """Calendar date of a wall-clock time, dropping the time of day."""
    return F.to_date(_col(ts))


def order_year(ts: ColumnOrName) -> Column:
    """Calendar year (never a week-based year)."""
    return F.year(_col(ts))


def week_start(ts: ColumnOrName) -> Column:
    """Monday on or before the date (weeks start Monday 00:00), as a date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def month_start(ts: ColumnOrName) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_label(ts: ColumnOrName) -> Column:
    """'yyyy-MM' text of the calendar year and month."""
    return F.date_format(_col(ts), "yyyy-MM")


def in_year(ts: ColumnOrName, year: int) -> Column:
    """``ts`` lies in the calendar year, written as a range so that both
    bounds reach the Parquet scan (``year(ts) = y`` would push nothing)."""
    c = _col(ts)
    return (c >= ntz_literal(dt.date(year, 1, 1))) & (c < ntz_literal(dt.date(year + 1, 1, 1)))


def in_range(ts: ColumnOrName, first: dt.date, stop: dt.date) -> Column:
    """``first <= ts < stop`` on wall-clock time, pushed to the scan."""
    c = _col(ts)
    return (c >= ntz_literal(first)) & (c < ntz_literal(stop))
