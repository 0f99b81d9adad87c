"""Date, timestamp and load stamp helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    substring,
    unix_seconds,
    when,
)

# Load times are formatted as yyyyMMddHHmmss and daily partitions as yyyyMMdd.
LOAD_STAMP_FORMAT = "%Y%m%d%H%M%S"
DAY_STAMP_FORMAT = "yyyyMMdd"

_SECONDS_PER_DAY = 86_400
_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = _ISO_DAY + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_US_TIME = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z"


def leading_day(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, or return null if invalid."""
    return when(text.rlike(_ISO_DAY), substring(text, 1, 10).try_cast("date"))


def utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm`` as a UTC timestamp."""
    iso = when(text.rlike(_ISO_TIME), text).when(
        text.rlike(_US_TIME), regexp_replace(text, _US_TIME, "$3-$1-$2 $4:00")
    )
    return concat(iso, lit("Z")).try_cast("timestamp")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def day_stamp(instant: Column | str) -> Column:
    """Format the UTC date of a timestamp as a ``yyyyMMdd`` partition value."""
    return date_format(utc_day(instant), DAY_STAMP_FORMAT)


def format_load_stamp(instant: Column | str) -> Column:
    """Format a timestamp in UTC as a ``yyyyMMddHHmmss`` load partition value."""
    seconds = pmod(unix_seconds(instant), lit(_SECONDS_PER_DAY))
    hhmmss = (
        floor(seconds / 3600) * 10_000 + floor(seconds / 60) % 60 * 100 + seconds % 60
    )
    return concat(day_stamp(instant), lpad(hhmmss.cast("string"), 6, "0"))


def load_stamp(moment: datetime | None = None) -> str:
    """Format ``moment`` (default: now) in UTC as a load partition value."""
    return (moment or datetime.now(UTC)).astimezone(UTC).strftime(LOAD_STAMP_FORMAT)


def check_load_stamp(stamp: str) -> str:
    """Validate that ``stamp`` is a ``yyyyMMddHHmmss`` timestamp, since it is used in a path."""
    if datetime.strptime(stamp, LOAD_STAMP_FORMAT).strftime(LOAD_STAMP_FORMAT) != stamp:
        raise ValueError(f"load time {stamp!r} is not written as yyyyMMddHHmmss")
    return stamp


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
