"""Reporting periods as literal bounds.

A period resolves to a half-open range of whole days ``[start, end)`` on the
driver, so the filter reaching the Parquet scan is a plain literal range and is
pushed down.  Dashboards never read the clock: ``as_of`` and ``week_start`` are
arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rolling spans: number of days before as_of that a period reaches back.
ROLLING_SPAN_DAYS = {"monthly": 30, "quarterly": 90, "yearly": 365}
WORKING_DAYS = 6  # Monday to Saturday


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def monday_of(day) -> dt.date:
    """The Monday on or before ``day``; a Sunday goes back six days."""
    day = as_date(day)
    return day - dt.timedelta(days=day.weekday())


def week_days(week_start) -> list[dt.date]:
    """Monday to Saturday of the week holding ``week_start``."""
    monday = monday_of(week_start)
    return [monday + dt.timedelta(days=i) for i in range(WORKING_DAYS)]


def period_bounds(period: str, as_of=None, week_start=None) -> tuple[dt.date, dt.date]:
    """(first day, day after the last day) of a dashboard period.

    daily is ``as_of`` alone; weekly is Monday to Saturday of ``week_start``;
    monthly, quarterly and yearly run from ``as_of`` minus 30, 90 or 365 days
    through ``as_of``.  An unknown period means daily.
    """
    if period == "weekly":
        monday = monday_of(week_start if week_start is not None else as_of)
        return monday, monday + dt.timedelta(days=WORKING_DAYS)
    end = as_date(as_of)
    back = ROLLING_SPAN_DAYS.get(period, 0)
    return end - dt.timedelta(days=back), end + dt.timedelta(days=1)


def monday_col(c) -> Column:
    """The Monday on or before the calendar date of column ``c`` (Sunday goes back six days)."""
    d = F.to_date(F.col(c) if isinstance(c, str) else c)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, 7))


def ts_literal(day) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal."""
    return F.lit(f"{as_date(day).isoformat()} 00:00:00").cast("timestamp_ntz")


def date_literal(day) -> Column:
    return F.lit(as_date(day).isoformat()).cast("date")


def within_days(c, start, end_exclusive, end_at_midnight: bool = False) -> Column:
    """start 00:00 <= c < end_exclusive 00:00.

    With ``end_at_midnight`` the last day only counts up to its midnight, the
    literal reading of a date bound against a datetime column.
    """
    c = F.col(c) if isinstance(c, str) else c
    end = as_date(end_exclusive)
    if end_at_midnight:
        return (c >= ts_literal(start)) & (c <= ts_literal(end - dt.timedelta(days=1)))
    return (c >= ts_literal(start)) & (c < ts_literal(end))
