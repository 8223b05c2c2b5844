"""Date and time helpers for the shop's local time zone.

Timestamps are represented as epoch milliseconds. Dates, hours and datetime strings use the shop's time zone, a
fixed offset set by ``spark.tillhouse.utcOffset``. No expression here depends on the session or JVM time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    datediff,
    lit,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_millis,
    unix_millis,
    unix_seconds,
    when,
)

from tillhouse.functions.numbers import integer_divide

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

UTC_OFFSET_KEY = "spark.tillhouse.utcOffset"
DEFAULT_UTC_OFFSET = "+08:00"

_EPOCH = date(1970, 1, 1)
_CALENDAR_MS = ((date.max - date.min).days + 1) * DAY_MS

# Five 400-year Gregorian cycles, so the shift preserves the month, day and weekday.
_EVENT_TIME_SHIFT_MS = 5 * 146_097 * DAY_MS

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_millis(duration)} milliseconds"


def _local_epoch() -> Column:
    return lit(_EPOCH.isoformat()).cast("timestamp_ntz")


def utc_offset() -> timedelta:
    """Return the shop's configured UTC offset."""
    offset_str = SparkSession.active().conf.get(UTC_OFFSET_KEY, DEFAULT_UTC_OFFSET)
    return datetime.strptime(offset_str, "%z").utcoffset()


def day_start(day: date) -> int:
    """Return the start of a local day in epoch milliseconds."""
    return to_millis(day - _EPOCH - utc_offset())


def floor_to(moment: Column, bucket_ms: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket. Supports timestamps before 1970."""
    return moment - pmod(moment, lit(bucket_ms))


def time_bucket_index(moment: Column, bucket_ms: int) -> Column:
    """Return the index of a timestamp's epoch-aligned bucket, without overflowing on extreme values."""
    return integer_divide(moment, bucket_ms) - (moment % bucket_ms < 0).cast("int")


def parse_datetime(text: Column) -> Column:
    """Parse a local ``yyyy-MM-dd HH:mm:ss`` string to epoch milliseconds, or null if invalid (e.g. 30 February)."""
    seconds = (text.try_cast("timestamp_ntz") - _local_epoch()).cast("bigint")
    return when(
        text.rlike(_DATE_PATTERN + _TIME_PATTERN + r"\z"),
        seconds * SECOND_MS - to_millis(utc_offset()),
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string to a date, or null if invalid."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def clamp_to_date_range(moment: Column) -> Column:
    """Clamp a timestamp to the supported date range, years 1 to 9999. Use to derive dates, never for comparisons."""
    min_ms = day_start(date.min)
    max_ms = min_ms + _CALENDAR_MS - 1
    return when(moment < min_ms, min_ms).when(moment > max_ms, max_ms).otherwise(moment)


def _local_bucket_index(moment: Column, bucket_ms: int) -> Column:
    return integer_divide(
        floor_to(clamp_to_date_range(moment) + to_millis(utc_offset()), bucket_ms),
        bucket_ms,
    )


def format_datetime(moment: Column) -> Column:
    """Format a timestamp as local ``yyyy-MM-dd HH:mm:ss``, truncated to the second."""
    return timestamp_add(
        "SECOND", _local_bucket_index(moment, SECOND_MS), _local_epoch()
    ).cast("string")


def local_day(moment: Column) -> Column:
    """Return the local date of a timestamp."""
    return date_from_unix_date(_local_bucket_index(moment, DAY_MS).cast("int"))


def local_hour(moment: Column) -> Column:
    """Return the local hour of a timestamp, from 0 to 23."""
    return pmod(_local_bucket_index(moment, HOUR_MS), lit(24)).cast("int")


def extract_date_string(datetime_str: Column) -> Column:
    """Extract the ``yyyy-MM-dd`` part of a valid datetime string."""
    return substring(datetime_str, 1, 10)


def extract_hour_string(datetime_str: Column) -> Column:
    """Extract the two-digit hour from a valid datetime string."""
    return substring(datetime_str, 12, 2)


def day_key(datetime_str: Column) -> Column:
    """Convert a valid datetime string to an integer ``yyyyMMdd`` date key."""
    return replace(extract_date_string(datetime_str), lit("-"), lit("")).try_cast("int")


def event_time(moment: Column) -> Column:
    """Convert epoch milliseconds to the event time used by watermarks, windows and stream joins.

    Spark's watermark starts at the Unix epoch and drops rows at or before it, even in the first batch, but
    devices with reset clocks report such timestamps. Event time is therefore shifted forward by exactly 2000 years:
    a watermark of 4024-03-01 in a progress report means 2024-03-01. Shifted values are never written to outputs.
    """
    return timestamp_millis(clamp_to_date_range(moment) + _EVENT_TIME_SHIFT_MS)


def event_time_to_epoch_ms(event_timestamp: Column) -> Column:
    """Convert a shifted :func:`event_time` timestamp back to epoch milliseconds."""
    return unix_millis(event_timestamp) - _EVENT_TIME_SHIFT_MS


def emit_time() -> Column:
    """Return the current processing time in epoch milliseconds, truncated to the second."""
    return unix_seconds(current_timestamp()) * SECOND_MS


def age_years(birthday: Column, as_of: date | None = None) -> Column:
    """Return the age in 365-day years, truncated toward zero, on ``as_of`` (the current local date by default)."""
    reference_date = lit(as_of) if as_of else local_day(emit_time())
    return integer_divide(datediff(reference_date, birthday), 365).cast("int")
