"""Helpers for wall-clock (TIMESTAMP_NTZ) timestamps.

Several built-ins (``date_trunc``, ``date_format``, ``timestampdiff``) convert a TIMESTAMP_NTZ
through the session time zone, which shifts it around DST transitions. These helpers avoid that.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    make_dt_interval,
    replace,
    substring,
    weekday,
    when,
)

# yyyy-MM-ddTHH:mm with optional seconds and fractional seconds, and no time zone.
_LOCAL_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::[0-5]\d(?:\.\d{1,9})?)?\z"
)


def local_time(text: Column) -> Column:
    """Parse an ISO local date-time as TIMESTAMP_NTZ, returning null for any other format."""
    return when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL {count} MINUTES")


def format_iso_seconds(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss, truncating fractional seconds."""
    return replace(substring(timestamp.cast("string"), 1, 19), lit(" "), lit("T"))


def period_start(timestamp: Column, window_minutes: int = 60) -> Column:
    """Truncate a timestamp to the start of its window; ``window_minutes`` should divide 60."""
    minute = F.minute(timestamp) - F.minute(timestamp) % window_minutes
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp), minute)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def is_weekend(timestamp: Column) -> Column:
    """Return true if the timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5
