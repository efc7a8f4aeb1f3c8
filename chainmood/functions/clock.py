"""Timestamp truncation to UTC days, hours and minutes, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def _floor_timestamp(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return _floor_timestamp(timestamp, SECONDS_PER_HOUR)


def utc_minute(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return _floor_timestamp(timestamp, SECONDS_PER_MINUTE)
