"""Python datetime helpers. Jobs take the current time as an argument so that runs are reproducible."""

from datetime import UTC, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Maximum delay between a document's event time and its arrival in the log store before it is considered late.
ARRIVAL_MARGIN = timedelta(seconds=10)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return micros_in(as_utc(moment) - _EPOCH)


def micros_in(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def truncate_to_millis(moment: datetime) -> datetime:
    """Truncate a datetime to millisecond precision."""
    return moment - timedelta(microseconds=moment.microsecond % 1000)


def format_iso(moment: datetime) -> str:
    """Format a datetime as an ISO 8601 string in UTC."""
    return as_utc(moment).isoformat().replace("+00:00", "Z")


def format_path_timestamp(moment: datetime) -> str:
    """Format a datetime as a path-safe string, e.g. ``20250605T000000Z``."""
    return format_iso(moment).replace("-", "").replace(":", "")
