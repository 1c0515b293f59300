"""Date parts and date literals.

Weeks are ISO weeks (Monday first, week 1 holds the year's first Thursday), so
2024-12-30 is week 1. Weekdays count from Sunday = 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date | None


def as_date(value: DateLike) -> dt.date | None:
    """Parse an ISO date string, or pass a date through."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_lit(value: DateLike) -> Column:
    """A typed date literal, so comparisons push down to the Parquet scan."""
    return F.lit(as_date(value)).cast("date")


def year(c: Column) -> Column:
    return F.year(c).cast("int")


def quarter(c: Column) -> Column:
    return F.quarter(c).cast("int")


def month(c: Column) -> Column:
    return F.month(c).cast("int")


def iso_week(c: Column) -> Column:
    return F.weekofyear(c).cast("int")


def day_of_week(c: Column) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(c) - 1).cast("int")


def date_parts(c: Column, parts: tuple[str, ...] = ("year", "quarter", "month", "week_number")) -> list[Column]:
    """Named date-part columns of ``c`` among year, quarter, month, week_number, day_of_week."""
    makers = {
        "year": year, "quarter": quarter, "month": month,
        "week_number": iso_week, "day_of_week": day_of_week,
    }
    return [makers[p](c).alias(p) for p in parts]


def in_range(c: Column, start: DateLike, end: DateLike) -> Column:
    """Inclusive date range; a ``None`` bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= date_lit(start))
    if end is not None:
        cond = cond & (c <= date_lit(end))
    return cond
