"""Helpers for UTC days, weeks and 15-minute buckets, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

QUARTER_HOUR = timedelta(minutes=15)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(value: date | datetime) -> datetime:
    """Convert to an aware UTC datetime. Dates map to midnight; naive times are treated as UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def floor_to_quarter_hour(timestamp: datetime) -> datetime:
    """Round a datetime down to the start of its 15-minute bucket."""
    timestamp = as_utc(timestamp)
    return timestamp - (timestamp - _EPOCH) % QUARTER_HOUR


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def floor_time(time_col: Column | str, interval: timedelta) -> Column:
    """Round a timestamp column down to a multiple of ``interval``."""
    epoch_micros = unix_micros(time_col)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(interval)))
    )


def quarter_hour_start(time_col: Column | str = "time") -> Column:
    """Round a timestamp column down to the start of its 15-minute bucket."""
    return floor_time(time_col, QUARTER_HOUR)


def shift_time(time_col: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp column by exactly ``offset``, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(time_col) + to_microseconds(offset))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds elapsed from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def utc_date(time_col: Column | str = "time") -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(time_col) / DAY.total_seconds()).cast("int")
    )


def event_date() -> Column:
    """Derive the ``event_date`` key from the ``time`` column."""
    return utc_date().alias("event_date")


def utc_day_start(date_col: Column | str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(date_col).cast("long") * to_microseconds(DAY))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the week containing ``date_col``."""
    return date_sub(date_col, weekday(date_col))


def utc_week_start(time_col: Column | str = "time") -> Column:
    """Return the Monday of the UTC week containing ``time_col``."""
    return week_start(utc_date(time_col))


def minute_of_day(time_col: Column | str) -> Column:
    """Return the number of whole minutes since midnight UTC."""
    return (pmod(unix_seconds(time_col), lit(86_400)) / 60).cast("int")


def format_time_of_day(time_col: Column | str) -> Column:
    """Format the UTC time of day as a 24-hour string, such as ``09:15``."""
    minutes = minute_of_day(time_col)
    return format_string("%02d:%02d", (minutes / 60).cast("int"), minutes % 60)


def quarter_hour_sequence(start: Column, end: Column) -> Column:
    """Return an array of 15-minute bucket start times from ``start`` to ``end``, inclusive."""
    epoch_micros = sequence(
        unix_micros(start), unix_micros(end), lit(to_microseconds(QUARTER_HOUR))
    )
    return transform(epoch_micros, lambda micros: timestamp_micros(micros))


def quarter_hours_of_day(date_col: Column | str) -> Column:
    """Return an array of the start times of all 96 15-minute buckets in a UTC day."""
    return quarter_hour_sequence(
        utc_day_start(date_col), shift_time(utc_day_start(date_col), DAY - QUARTER_HOUR)
    )
