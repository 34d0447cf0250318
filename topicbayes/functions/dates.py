"""Calendar days and weeks in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day_number(timestamp: Column) -> Column:
    """Days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / 86400).cast("int")


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(timestamp))


def utc_week(timestamp: Column) -> Column:
    """A running number of the ISO week, so that consecutive weeks differ by one.  1970-01-01 was a Thursday of week 0."""
    return F.floor((utc_day_number(timestamp) + 3) / 7).cast("int")


def week_start(week: Column) -> Column:
    """The Monday of a week given by its running number."""
    return F.date_from_unix_date(week * 7 - 3)
