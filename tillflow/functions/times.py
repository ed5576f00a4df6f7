"""Parsing, formatting and bucketing timestamps."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    pmod,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    when,
)

MINUTE = timedelta(minutes=1)
TEN_MINUTES = timedelta(minutes=10)
HOUR = timedelta(hours=1)

# The timestamp format of payloads and exports, as a Spark pattern and as a regular expression.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d{1,6})?"


def parse_time(text: Column, allow_fraction: bool = True) -> Column:
    """Parse a UTC timestamp in `TIME_FORMAT`; null if invalid, such as 31 April or a bare date."""
    pattern = _TIME_PATTERN + (_FRACTION_PATTERN if allow_fraction else "")
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp"))


def format_time(timestamp: Column) -> Column:
    """Format a payload timestamp as `TIME_FORMAT`, appending six-digit microseconds if nonzero."""
    is_whole_second = unix_micros(timestamp) % 1_000_000 == 0
    return when(is_whole_second, date_format(timestamp, TIME_FORMAT)).otherwise(
        date_format(timestamp, f"{TIME_FORMAT}.SSSSSS")
    )


def period_start(timestamp: Column | str, length: timedelta) -> Column:
    """Floor `timestamp` to the start of its epoch-aligned period of the given length."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_to_micros(length))))


def day_start(day: date) -> Column:
    """Return midnight UTC on `day`. A `datetime` literal would use the system time zone."""
    return lit(day).cast("timestamp")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return trunc(to_date(timestamp), "month")


def format_interval(length: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{_to_micros(length)} microseconds"


def _to_micros(length: timedelta) -> int:
    return length // timedelta(microseconds=1)
