"""UTC time arithmetic and strict parsing, independent of the session's time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert to UTC. Naive datetimes are rejected, as they depend on the system time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt.isoformat()} needs a time zone")
    return dt.astimezone(timezone.utc)


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(dt) - _EPOCH)))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide integers, avoiding the precision loss of floating-point division."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_date_text(epoch_seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd`` in UTC."""
    return utc_date(epoch_seconds).cast("string")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    seconds = F.unix_seconds(timestamp)
    units = ((3600, 24), (60, 60), (1, 60))
    time_parts = (
        F.pmod(floor_div(seconds, unit_s), modulus) for unit_s, modulus in units
    )
    return F.format_string("%s %02d:%02d:%02d", utc_date_text(seconds), *time_parts)


def utc_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_date(F.unix_seconds(timestamp))


def utc_midnight(day: Column) -> Column:
    """Return the start of a UTC date in epoch seconds."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid input."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null for invalid input."""
    parsed = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), parsed)


def parse_iso_timestamp(text: Column) -> Column:
    """A real time of the form ``2024-01-30T08:15:00Z``; anything else gives null."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"), text.try_cast("timestamp")
    )
