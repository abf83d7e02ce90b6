"""Date arithmetic with the as-of date as a parameter (never the wall clock)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-01-01"


def as_of_date(as_of=DEFAULT_AS_OF) -> Column:
    return F.lit(str(as_of)[:10]).cast("date")


def as_of_ts(as_of=DEFAULT_AS_OF) -> Column:
    """Midnight UTC of the as-of date (or the given timestamp)."""
    text = str(as_of)
    if len(text) <= 10:
        text = text + " 00:00:00"
    return F.to_timestamp(F.lit(text.replace("T", " ").replace("Z", "")))


def to_py_date(as_of=DEFAULT_AS_OF) -> _dt.date:
    return _dt.date.fromisoformat(str(as_of)[:10])


def days_between(start: Column, end: Column) -> Column:
    """Calendar days between the UTC dates of two values (end - start)."""
    return F.datediff(end.cast("date"), start.cast("date"))


def whole_months(start: Column, end: Column) -> Column:
    """Whole calendar months from start to end (negative when end is earlier).

    (y2 - y1) * 12 + (m2 - m1), less one when the end day-of-month has not yet
    reached the start day-of-month.
    """
    s = start.cast("date")
    e = end.cast("date")
    raw = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return (raw - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)).cast("int")


def whole_years(start: Column, end: Column) -> Column:
    """floor(whole months / 12)."""
    return F.floor(whole_months(start, end) / 12).cast("int")


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday in UTC (Spark's dayofweek has Sunday = 1)."""
    return F.dayofweek(ts).isin(1, 7)
