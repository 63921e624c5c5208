"""Exact timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The collectors' local time zone, assumed for timestamps without a UTC offset.
COLLECTOR_ZONE = "Asia/Singapore"

_LOCAL_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?"


def parse_timestamp(text: Column, zone: str = COLLECTOR_ZONE) -> Column:
    """Parse an ISO 8601 timestamp, truncated to microseconds. Return null for any other input.

    The format is validated first because a plain cast also accepts bare years and dates.
    """
    zoned_text = F.when(
        text.rlike(_LOCAL_DATETIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"), text
    ).when(
        text.rlike(_LOCAL_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit(f" {zone}"))
    )
    return zoned_text.try_cast("timestamp_ltz")


def utc_timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from an ISO 8601 date or datetime, defaulting to UTC."""
    parsed = datetime.fromisoformat(text)
    return F.lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Divide and round toward negative infinity, using integer arithmetic only."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length `seconds` containing `timestamp`."""
    return floor_div(F.unix_micros(timestamp), seconds * MICROS)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period of length `seconds` containing `timestamp`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of `timestamp` in UTC."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int | Column) -> Column:
    """Add `seconds` to `timestamp`."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, rounded down: 0 for +0.6 s and -1 for -0.5 s."""
    return floor_div(micros_between(start, end), MICROS)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in minutes, rounded down: 0 for +59.6 s and -1 for -0.5 s."""
    return floor_div(micros_between(start, end), MINUTE * MICROS)
