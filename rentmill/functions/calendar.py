"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / 3600) * 3600)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def utc_quarter(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC quarter."""
    return trunc(utc_day(instant), "quarter")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / 3_600_000_000


def duration_exceeds(start: Column, end: Column, threshold: timedelta) -> Column:
    """Return true if the time from ``start`` to ``end`` is strictly greater than ``threshold``."""
    return unix_micros(end) - unix_micros(start) > threshold // timedelta(
        microseconds=1
    )
