"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` depend on the session time zone and return
wrong results around daylight-saving transitions. This module uses interval arithmetic instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightpulse.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)

_MIN_CALENDAR_EPOCH_SECONDS = (datetime.min - EPOCH) // SECOND

# Timestamps span 9.2 trillion seconds either side of the epoch. Leave headroom for arithmetic.
_MAX_ABS_EPOCH_SECONDS = 9_100_000_000_000


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def as_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def start_of_day(value: datetime) -> datetime:
    return datetime.combine(value.date(), datetime.min.time())


def previous_day_bounds(value: datetime) -> tuple[datetime, datetime]:
    """Return the inclusive start and end of the day before ``value``."""
    return start_of_day(value) - DAY, start_of_day(value) - MICROSECOND


def timestamp_lit(value: datetime) -> Column:
    """Return ``value`` as a UTC ``timestamp_ntz`` literal."""
    return F.lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def is_between(timestamp: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check whether ``timestamp`` is between ``start`` and ``end``, inclusive."""
    return as_column(timestamp).between(timestamp_lit(start), timestamp_lit(end))


def utc_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch, rounding down even for pre-1970 timestamps."""
    return (as_column(timestamp) - timestamp_lit(datetime.min)).cast(
        "bigint"
    ) + _MIN_CALENDAR_EPOCH_SECONDS


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if over 288,000 years from the epoch."""
    is_in_range = as_column(seconds).between(
        -_MAX_ABS_EPOCH_SECONDS, _MAX_ABS_EPOCH_SECONDS
    )
    return F.when(is_in_range, period_start(seconds, SECOND))


def valid_timestamp_or_null(timestamp: ColumnOrName) -> Column:
    """Null out timestamps outside years 1 to 9999, the range Python and databases support."""
    return F.when(
        is_between(timestamp, datetime.min, datetime.max), as_column(timestamp)
    )


def period_number(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``. Period 0 starts at the epoch."""
    return F.floor(epoch_seconds(timestamp) / (interval // SECOND))


def next_period_number(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the first period that starts at or after ``timestamp``."""
    return period_number(as_column(timestamp) + F.lit(interval - MICROSECOND), interval)


def period_start(period_index: ColumnOrName, interval: timedelta) -> Column:
    return timestamp_lit(EPOCH) + F.lit(interval) * as_column(period_index)


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``."""
    return period_start(period_number(timestamp, interval), interval)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def is_retained(timestamp: ColumnOrName, cutoff: datetime) -> Column:
    """Check whether ``timestamp`` is null or at or after the retention ``cutoff``."""
    timestamp = as_column(timestamp)
    return timestamp.isNull() | (timestamp >= timestamp_lit(cutoff))
