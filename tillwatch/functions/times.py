"""Timestamp arithmetic that is independent of the session and system time zones."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(epoch_micros: int) -> Column:
    """Return a timestamp literal, which scans can use for data skipping."""
    return F.timestamp_micros(F.lit(epoch_micros))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add elapsed time to `timestamp`. A day is 24 hours, even across daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_timestamp(timestamp: Column | str, window_duration: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned tumbling window."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(window_duration)))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of `timestamp` in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the calendar date of `timestamp` in `time_zone`, accounting for daylight saving time."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(
        F.floor(F.unix_seconds(timestamp) / HOUR.total_seconds()), F.lit(24)
    ).cast("int")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of `day` in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * to_micros(DAY))


def day_window_starts(day: Column | str, window_duration: timedelta) -> Column:
    """Return an array of start timestamps for the tumbling windows that cover the UTC `day`."""
    midnight_micros = F.unix_micros(utc_midnight(day))
    starts = F.sequence(
        midnight_micros,
        midnight_micros + to_micros(DAY) - 1,
        F.lit(to_micros(window_duration)).cast("long"),
    )
    return F.transform(starts, lambda start: F.timestamp_micros(start))


def is_on_dates(timestamp_col: str, dates: Collection[date]) -> Column:
    """Return whether `timestamp_col` falls on one of the UTC `dates`. The range predicate enables data skipping."""
    if not dates:
        return F.lit(False)
    date_literals = [F.lit(day.isoformat()).cast("date") for day in sorted(dates)]
    start = utc_midnight(date_literals[0])
    end = utc_midnight(F.date_add(date_literals[-1], 1))
    return (
        (F.col(timestamp_col) >= start)
        & (F.col(timestamp_col) < end)
        & utc_date(timestamp_col).isin(date_literals)
    )
