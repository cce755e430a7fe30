"""UTC timestamp arithmetic and ISO 8601 parsing and formatting."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

from flowguard.clock import micros_in

_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})"
_LOCAL_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
)
_SECONDS_PER_DAY = 86_400


def parse_iso_time(text: Column) -> Column:
    """Parse strict ISO 8601, defaulting to UTC and truncating to microseconds. Return null for malformed input."""
    zoned_text = when(text.rlike(rf"\A{_LOCAL_TIME}{_ZONE}\z"), text)
    zoned_text = zoned_text.when(
        text.rlike(rf"\A{_LOCAL_TIME}\z"), concat(text, lit("Z"))
    )
    return zoned_text.try_cast("timestamp")


def format_iso_time(timestamp: Column | str, fraction_digits: int = 6) -> Column:
    """Format a timestamp in UTC, e.g. ``2025-06-02T09:30:00.250000Z``, truncating extra fractional digits."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss.{'S' * fraction_digits}'Z'",
    }
    # The CSV writer is the only formatter that takes its time zone as an option instead of from the session.
    return when(isnotnull(timestamp), to_csv(struct(timestamp), options))


def floor_time(timestamp: Column | str, unit: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``unit`` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(micros_in(unit))))


def utc_minute(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return floor_time(timestamp, timedelta(minutes=1))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return floor_time(timestamp, timedelta(hours=1))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
