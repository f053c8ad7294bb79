"""Timestamp strings and calendar periods, in UTC regardless of the session time zone.

A timestamp string is valid if it is a real date ``YYYY-MM-DD``, alone or followed by ``T`` or a space
and a time ``hh:mm:ss`` with optional fractional seconds and an optional zone (``Z`` or ``+hh:mm``).
The time defaults to midnight and the zone to UTC.
"""

import re
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"{_DATE}(?:[T ]{_HOUR_AND_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_AND_MINUTE})?)?"
_DATE_LENGTH = len("YYYY-MM-DD")
_OFFSET_LENGTH = len("+hh:mm")
# Additional formats accepted in user input. Ambiguous ones, such as 01/02/2020, are excluded.
_INPUT_DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%d %b %Y",
    "%d %B %Y",
    "%b %d %Y",
    "%B %d %Y",
    "%d-%b-%Y",
    "%d-%B-%Y",
)
_INPUT_TIME_FORMATS = ("", " %H:%M", " %H:%M:%S")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string with microsecond precision, or return null if it is invalid."""

    def parse_as_utc(local_text: Column) -> Column:
        return F.concat(local_text, F.lit("Z")).try_cast("timestamp")

    # Apply the offset manually because Spark only parses offsets of up to 18 hours.
    offset = F.right(text, F.lit(_OFFSET_LENGTH)).try_cast("interval hour to minute")
    timestamp = (
        F.when(text.endswith("Z"), text.try_cast("timestamp"))
        .when(
            F.octet_length(text) == _DATE_LENGTH,
            parse_as_utc(F.concat(text, F.lit("T00:00:00"))),
        )
        .when(
            _has_offset(text),
            parse_as_utc(F.left(text, F.octet_length(text) - _OFFSET_LENGTH)) - offset,
        )
        .otherwise(parse_as_utc(text))
    )
    return F.when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), timestamp)


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string that ``parse_timestamp`` accepts."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def format_with_offset(text: Column) -> Column:
    """Format a valid timestamp string as ``YYYY-MM-DDThh:mm:ss+hh:mm``, preserving its local time and offset."""
    date_part = F.substring(text, 1, _DATE_LENGTH)
    time_part = F.substring(text, _DATE_LENGTH + 2, len("hh:mm:ss"))
    offset = F.when(_has_offset(text), F.right(text, F.lit(_OFFSET_LENGTH))).otherwise(
        "+00:00"
    )
    return F.when(
        text == date_part, F.concat(date_part, F.lit("T00:00:00+00:00"))
    ).otherwise(F.concat(date_part, F.lit("T"), time_part, offset))


def _has_offset(datetime_text: Column) -> Column:
    return F.substring(datetime_text, -_OFFSET_LENGTH, 1).isin("+", "-")


def parse_time_argument(text: str) -> datetime:
    """Parse a job's time argument by the same rules as ``parse_timestamp``, or raise ValueError."""
    if not re.fullmatch(_TIMESTAMP_PATTERN, text, re.ASCII):
        raise ValueError(
            f"unreadable time {text!r}: expected a form like 2020-10-01T00:00:00Z"
        )
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"unreadable time {text!r}: {error}") from error
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def normalize_time_input(user_input: str) -> str:
    """Convert user input such as ``1 Oct 2020`` to an ISO 8601 timestamp string, or raise ValueError."""
    normalized = " ".join(user_input.replace(", ", " ").split())
    with suppress(ValueError):
        return datetime.fromisoformat(normalized).isoformat()
    for fmt in (
        date_fmt + time_fmt
        for date_fmt in _INPUT_DATE_FORMATS
        for time_fmt in _INPUT_TIME_FORMATS
    ):
        with suppress(ValueError):
            return datetime.strptime(normalized, fmt).isoformat()
    raise ValueError(
        f"unreadable time {user_input!r}: expected a form like 2020-10-01 or 1 Oct 2020 14:30"
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return F.timestamp_seconds(F.unix_seconds(timestamp))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_MILLI)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def month_key(date: Column | str) -> Column:
    """Return a date's month as ``YYYYMM``."""
    return F.date_format(date, "yyyyMM")


def month_start(month: Column | str) -> Column:
    """Return the first day of the month ``YYYYMM``."""
    return F.make_date(
        F.substring(month, 1, 4).cast("int"),
        F.substring(month, 5, 2).cast("int"),
        F.lit(1),
    )


def iso_week_year(date: Column) -> Column:
    """Return a date's ISO week-numbering year, such as 2020 for 2021-01-01."""
    return F.extract(F.lit("YEAROFWEEK"), date)


def week_key(date: Column, calendar_year: bool = False) -> Column:
    """Return a date's ISO week as ``YYYYWW``.

    ``calendar_year`` pairs the week with the date's calendar year instead. This gives dates around
    New Year the wrong key and exists only for compatibility with stores already named that way.
    """
    year = F.year(date) if calendar_year else iso_week_year(date)
    return F.lpad((year * 100 + F.weekofyear(date)).cast("string"), 6, "0")
