"""Timestamp arithmetic in integer epoch microseconds, so results do not depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def step_micros(step: timedelta) -> int:
    """Convert a bin width or grid step to microseconds, raising ``ValueError`` if it is not positive."""
    if step <= timedelta(0):
        raise ValueError(f"a bin width or grid step must be positive, not {step}")
    return to_micros(step)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the epoch. Naive datetimes are treated as UTC."""
    return to_micros((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - EPOCH)


def parse_moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal that supports predicate pushdown."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def shift(time: Column | str, duration: timedelta) -> Column:
    """Shift ``time`` by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def ago(duration: timedelta, now: datetime | None = None) -> Column:
    """Return the timestamp ``duration`` before ``now``, which defaults to the query start time."""
    return shift(
        F.current_timestamp() if now is None else timestamp_lit(now), -duration
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def bin_time(time: Column | str, width: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned bin. The bin start is inclusive."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros(width))))


def ceil_to_grid(
    time: Column | str, step: timedelta, origin: Column | str | None = None
) -> Column:
    """Return the first grid timestamp at or after ``time``. The grid is aligned to ``origin`` (default: the epoch)."""
    micros = F.unix_micros(time)
    origin_micros = F.lit(0) if origin is None else F.unix_micros(origin)
    return F.timestamp_micros(
        micros + F.pmod(origin_micros - micros, F.lit(step_micros(step)))
    )


def utc_date(time: Column | str) -> Column:
    """Return the calendar date of ``time`` in UTC."""
    return F.date_from_unix_date(
        (F.unix_micros(bin_time(time, DAY)) / to_micros(DAY)).cast("int")
    )


def utc_text(time: Column | str) -> Column:
    """Format ``time`` as a UTC string, e.g. ``2025-03-10 00:00:05.000000``."""
    # Avoid date_format, which uses the session time zone even for TIMESTAMP_NTZ values.
    since_epoch = F.expr("INTERVAL 1 SECOND") * F.unix_seconds(time)
    datetime_str = (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
        "string"
    )
    micros_str = F.pmod(F.unix_micros(time), F.lit(to_micros(SECOND))).cast("string")
    return F.concat(datetime_str, F.lit("."), F.lpad(micros_str, 6, "0"))
