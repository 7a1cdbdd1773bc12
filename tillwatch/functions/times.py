"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
    window,
)

# Format for writing event times in messages: UTC, microsecond precision, no zone offset.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Pattern accepted on read. Producers may truncate or omit the fractional seconds.
_WIRE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

# Other unambiguous timestamp formats, accepted by lenient parsing.
_LENIENT_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_EPOCH_MILLIS_PATTERN = r"\d{13}"

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def parse_event_time(text: Column) -> Column:
    """Parse a wire-format timestamp. Return null for other formats and invalid dates."""
    utc_timestamp = concat(text, lit("Z")).try_cast("timestamp")
    return when(text.rlike(_WIRE_TIME_PATTERN), utc_timestamp)


def parse_event_time_lenient(text: Column) -> Column:
    """Parse a timestamp in the wire format or another unambiguous format.

    Accepts a zone offset, a space separator, up to nine fractional digits, or epoch milliseconds.
    """
    return (
        when(
            text.rlike(rf"\A{_LENIENT_TIME_PATTERN}\z"),
            concat(text, lit("Z")).try_cast("timestamp"),
        )
        .when(
            text.rlike(rf"\A{_LENIENT_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"),
            text.try_cast("timestamp"),
        )
        .when(
            text.rlike(rf"\A{_EPOCH_MILLIS_PATTERN}\z"),
            timestamp_millis(text.try_cast("long")),
        )
    )


def add_duration(time: Column, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + micros(duration))


def window_start(time: Column, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned window that contains the timestamp."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(duration))))


def window_index(time: Column, duration: timedelta) -> Column:
    """Return the index of the timestamp's window, counted from the epoch (negative before 1970)."""
    start_micros = unix_micros(window_start(time, duration))
    return call_function("div", start_micros, lit(micros(duration)))


def tumbling_window(time: Column, duration: timedelta) -> Column:
    """Return a tumbling `window` struct that supports watermarks. Drops rows with a null time."""
    return window(time, interval(duration))


def utc_day(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(time, DAY).cast("int"))


def date_literal(day: date) -> Column:
    """Build a date literal. `F.lit` fails on years before 1000, which unset clocks can produce."""
    return lit(day.isoformat()).cast("date")


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a timestamp literal that allows predicate pushdown."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")
