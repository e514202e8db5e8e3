"""Time-derived trip columns and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_seconds(ts: Column) -> Column:
    """Whole seconds from the epoch to a zone-free time, by its own calendar
    and clock, so the session time zone and its clock changes don't enter."""
    days = F.unix_date(F.to_date(ts)).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Difference of the whole-second parts of two timestamps.

    From 00:00:00.9 to 00:01:00.1 this is 60, not the 59 full seconds a
    plain difference would truncate to.
    """
    return whole_seconds(end) - whole_seconds(start)


def trip_duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Whole-second duration in minutes as a double; NULL when negative."""
    seconds = whole_seconds_between(pickup, dropoff)
    return F.when(seconds >= 0, seconds.cast("double") / 60.0)


def in_period(ts: Column, year: Column, month: Column) -> Column:
    return (F.year(ts) == year) & (F.month(ts) == month)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Calendar parts of a date; day_of_week runs Sunday 1 to Saturday 7."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_week": F.dayofweek(date),
        "quarter": F.quarter(date),
    }
