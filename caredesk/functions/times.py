"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc`, `timestampdiff` and `unix_micros` convert such values through the session
time zone, which shifts times that fall in a daylight saving gap. These helpers avoid that.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"
_CALENDAR_START = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def as_utc(dt: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be in UTC."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC."""
    return expr(f"TIMESTAMP_NTZ'{as_utc(dt).isoformat(' ')}'")


def epoch_micros(time: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(f"({time} - {EPOCH}) div {MICROSECOND}")


def from_epoch_micros(micros: str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(f"{EPOCH} + {MICROSECOND} * ({micros})")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the signed duration from start to end in fractional seconds."""
    return expr(f"(({end} - {start}) div {MICROSECOND}) / 1e6")


def count_hour_boundaries(start: str, end: str) -> Column:
    """Return the signed number of hour boundaries from start to end: 10:59 to 11:01 is 1."""
    return expr(f"datediff({end}, {start}) * 24L + hour({end}) - hour({start})")


def day_start(time: str) -> Column:
    """Truncate to midnight, returning a timestamp."""
    return expr(f"CAST(CAST({time} AS DATE) AS TIMESTAMP_NTZ)")


def month_start(time: str) -> Column:
    """Truncate to the first day of the month, returning a date."""
    return expr(f"trunc(CAST({time} AS DATE), 'month')")


def time_bucket_index(time: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return expr(f"({time} - {_CALENDAR_START}) div {_interval_sql(width)}")


def time_bucket_start(index: str, width: timedelta) -> Column:
    """Return the start timestamp of a bucket, given its index from `time_bucket_index`."""
    return expr(f"{_CALENDAR_START} + {_interval_sql(width)} * ({index})")


def _interval_sql(width: timedelta) -> str:
    return f"INTERVAL '{width.total_seconds():.6f}' SECOND"
