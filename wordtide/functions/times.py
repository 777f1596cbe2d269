"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)


def microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark time windows."""
    return f"{microseconds(duration)} microseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def utc_floor(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(microseconds(interval))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    day = timedelta(days=1)
    return date_from_unix_date(
        (unix_seconds(utc_floor(timestamp, day)) / day.total_seconds()).cast("int")
    )
