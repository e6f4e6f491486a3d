"""Column expressions for timezone-naive times, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, pmod

from tallyworks.functions.exact import divide_truncated

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed between two ``timestamp_ntz`` values."""
    return (end - start).cast("bigint")


def seconds_since_midnight(timestamp: Column) -> Column:
    """Return the time of day of a ``timestamp_ntz`` value, in whole seconds."""
    return seconds_between(
        timestamp.cast("date").cast("timestamp_ntz"), timestamp
    ).cast("int")


def format_clock(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:MM:SS``, wrapping at 24 hours."""
    seconds = pmod(seconds, SECONDS_PER_DAY)
    parts = (
        divide_truncated(seconds, 3600),
        divide_truncated(seconds, 60) % 60,
        seconds % 60,
    )
    hour, minute, second = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(hour, lit(":"), minute, lit(":"), second)
