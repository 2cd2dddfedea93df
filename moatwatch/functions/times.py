"""Timestamp parsing, time zone conversion and bucketing, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    format_string,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    regexp_extract,
    rpad,
    timestamp_add,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    weekofyear,
    when,
)

from moatwatch.functions.numbers import div, floor_to_multiple

LOCAL_ZONE = "Europe/Moscow"

# Special time format value that accepts any ISO-8601 representation.
ANY_ISO = "iso"

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

WEEK_DAYS = 7

# The regexes validate the format; the cast then rejects invalid dates, times and offsets.
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_DATETIME = rf"{_DATE}[T ]{_TIME_OF_DAY}(?:\.\d{{1,6}}+)?+"
_TIME_WITH_OFFSET = rf"{_DATETIME}(?:Z|[+-]\d\d(?::?\d\d)?+)\z"
_TIME_WITHOUT_OFFSET = rf"{_DATETIME}\z"
_PERIOD_BOUND = rf"{_DATE} {_TIME_OF_DAY}[+-]\d\d:\d\d\z"
_ANY_ISO_TIME = (
    r"\A(?!0000)(\d{4})-?(?:(\d\d)-?(\d\d)|W(\d\d)-?([1-7])|(\d{3}))"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def parse_event_time(text: Column, time_format: str | None = None) -> Column:
    """Parse an extended-format ISO-8601 timestamp, returning null for anything else.

    Values without an offset are treated as UTC. A plain cast is too lenient: it parses ``14:05:09``
    using today's date. ``time_format`` adds a fallback format; see ``parse_by_pattern``.
    """
    with_offset = when(text.rlike(_TIME_WITH_OFFSET), text).when(
        text.rlike(_TIME_WITHOUT_OFFSET), concat(text, lit("Z"))
    )
    ts = with_offset.try_cast("timestamp")
    return coalesce(ts, parse_by_pattern(text, time_format)) if time_format else ts


def normalize_event_time(text: Column, time_format: str) -> Column:
    """Convert values that parse only with ``time_format`` to ISO-8601, leaving others unchanged."""
    ts = when(parse_event_time(text).isNull(), parse_by_pattern(text, time_format))
    return coalesce(
        concat(to_local_timestamp(ts, "UTC").cast("string"), lit("Z")), text
    )


def parse_by_pattern(text: Column, time_format: str) -> Column:
    """Parse with a Spark datetime pattern or ``ANY_ISO``; null if invalid. Zone defaults to UTC."""
    if time_format == ANY_ISO:
        return parse_any_iso_time(text)
    has_zone = re.search("[VzOXxZ]", re.sub("'[^']*'", "", time_format))
    if not has_zone:
        text = concat(text, lit(" Z"))
        time_format = f"{time_format} X"
    return try_to_timestamp(text, lit(time_format))


def parse_any_iso_time(text: Column) -> Column:
    """Parse any complete ISO-8601 date with an optional time, returning null if invalid.

    Supports calendar, week and ordinal dates, with or without separators, times with hour or minute
    precision, and 24:00. Much slower than ``parse_event_time``.
    """
    year, month, day, week, weekday, ordinal, hour, minute, second, fraction, offset = (
        regexp_extract(text, _ANY_ISO_TIME, group) for group in range(1, 12)
    )
    year_start = concat(year, lit("-01-01")).try_cast("date")
    ordinal_date = date_add(year_start, ordinal.try_cast("int") - 1)
    # ISO week 1 is the week that contains 4 January.
    day_offset = 7 * (week.try_cast("int") - 1) + weekday.try_cast("int") - 1
    week_date = date_add(
        year_start, 3 - F.weekday(date_add(year_start, 3)) + day_offset
    )
    date = (
        when(day != "", concat_ws("-", year, month, day).try_cast("date"))
        .when(weekofyear(week_date) == week.try_cast("int"), week_date)
        .when(F.year(ordinal_date) == F.year(year_start), ordinal_date)
    )
    is_end_of_day = concat(hour, minute, second, fraction).rlike(r"\A240*\z")
    hour = when(is_end_of_day, "00").otherwise(hour)
    time_parts = (lpad(part, 2, "0") for part in (hour, minute, second))
    datetime_text = format_string("%s %s:%s:%s.", date.cast("string"), *time_parts)
    zone = when(offset == "", "Z").otherwise(offset)
    ts = concat(datetime_text, rpad(fraction, 6, "0"), zone).try_cast("timestamp")
    return timestamp_micros(unix_micros(ts) + is_end_of_day.cast("long") * DAY)


def parse_period_bound(text: Column) -> Column:
    """Parse a value such as ``2024-03-04 00:00:00+03:00``, returning null for any other format."""
    return when(text.rlike(_PERIOD_BOUND), text).try_cast("timestamp")


def format_report_date(text: Column) -> Column:
    """Format a period bound as ``dd.MM.yyyy`` in its original offset, returning null if invalid.

    The date is taken from the string because the parsed timestamp loses its offset, and local
    midnight is often the previous day in UTC.
    """
    formatted = concat_ws(".", text.substr(9, 2), text.substr(6, 2), text.substr(1, 4))
    return when(parse_period_bound(text).isNotNull(), formatted)


def _to_local_micros(ts: Column, zone: str) -> Column:
    return unix_micros(from_utc_timestamp(ts, zone))


def to_local_timestamp(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as a ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", _to_local_micros(ts, zone), epoch)


def local_day(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the timestamp's date in ``zone``."""
    return date_from_unix_date(
        div(floor_to_multiple(_to_local_micros(ts, zone), DAY), DAY).cast("int")
    )


def local_hour(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the timestamp's hour of day (0 to 23) in ``zone``."""
    return div(pmod(_to_local_micros(ts, zone), lit(DAY)), HOUR).cast("int")


def time_bucket_start(ts: Column, width: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of ``width`` microseconds."""
    return timestamp_micros(floor_to_multiple(unix_micros(ts), width))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / SECOND
