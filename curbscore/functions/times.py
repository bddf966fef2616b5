"""Arithmetic on wall-clock timestamps (``timestamp_ntz``), independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and ``date_format`` are avoided because they first convert the
timestamp to an instant, which shifts it if it falls in a daylight saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_WEEK = 168


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch() -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1))


def minutes(count: int | Column) -> Column:
    """Build a minute interval to add to a timestamp or compare with a timestamp difference."""
    return F.lit(count).cast("interval minute")


def hours(count: int | Column) -> Column:
    return F.lit(count).cast("interval hour")


def interval_to_seconds(interval: Column) -> Column:
    """Convert the interval between two timestamps to fractional seconds."""
    return interval.cast("decimal(18, 6)").cast("double")


def day_start(time: Column) -> Column:
    """Truncate a timestamp or date to the start of its day."""
    return time.cast("date").cast("timestamp_ntz")


def month_start(time: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def clock_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(time) + hours(F.hour(time))


def nearest_hour(time: Column) -> Column:
    """Round a timestamp to the nearest hour, rounding half up."""
    return clock_hour(time + minutes(30))


def hour_of_week(time: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(time.cast("date")) * 24 + F.hour(time)


def time_bucket_start(
    time: Column, duration_minutes: int, offset_minutes: int = 0
) -> Column:
    """Return the start of the tumbling window containing ``time``, for grouping large inputs.

    This uses integer arithmetic, which is several times faster than calendar functions. As with any
    Spark time window, only one is allowed per projection, and rows with null timestamps are dropped.
    """
    return F.window(
        time, f"{duration_minutes} minutes", startTime=f"{offset_minutes} minutes"
    ).start
