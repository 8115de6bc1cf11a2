"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_trunc`, `timestampdiff` and Python datetime literals all convert through the session time zone and would
shift times that fall into a daylight-saving gap. These helpers use only intervals and calendar fields.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    floor,
    hour,
    lit,
    make_dt_interval,
    sequence,
    trim,
    when,
)

MARK_MINUTES = 5
ONE_MICROSECOND = timedelta(microseconds=1)

_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def timestamp_literal(moment: datetime | None) -> Column:
    """Return the wall-clock time of `moment` as a `timestamp_ntz` literal, or null if it is None."""
    return lit(moment and moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd`, optionally followed by a space or `T` and `HH:mm:ss`. Return null for any other input."""
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed).try_cast("timestamp_ntz")


def day_of(moment: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return (col(moment) if isinstance(moment, str) else moment).cast("date")


def start_of_day(day: Column) -> Column:
    """Return the timestamp of midnight at the start of `day`."""
    return day.cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def time_slot(moment: Column, slot_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `moment`. It is non-decreasing over time."""
    return floor(
        (moment - timestamp_literal(datetime(1970, 1, 1))).cast("long") / slot_seconds
    )


def mark_at_or_before(moment: Column) -> Column:
    """Round `moment` down to a five-minute boundary."""
    minute = F.minute(moment)
    return start_of_day(day_of(moment)) + make_dt_interval(
        lit(0), hour(moment), minute - minute % MARK_MINUTES
    )


def mark_at_or_after(moment: Column) -> Column:
    """Round `moment` up to a five-minute boundary."""
    return mark_at_or_before(
        moment + (timedelta(minutes=MARK_MINUTES) - ONE_MICROSECOND)
    )


def close_at_or_before(moment: Column, close_hour: int) -> Column:
    """Return the latest daily close at or before `moment`."""
    offset = timedelta(hours=close_hour)
    return start_of_day(day_of(moment - offset)) + offset


def close_at_or_after(moment: Column, close_hour: int) -> Column:
    """Return the earliest daily close at or after `moment`."""
    return close_at_or_before(
        moment + (timedelta(days=1) - ONE_MICROSECOND), close_hour
    )


def date_range(start_date: Column, end_date: Column) -> Column:
    """Return the dates from `start_date` to `end_date` (exclusive), or only `start_date` if `end_date` is null."""
    return sequence(start_date, coalesce(date_sub(end_date, 1), start_date))
