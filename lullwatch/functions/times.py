"""Column expressions for UTC timestamps (`timestamp_ntz`) and exact durations in microseconds.

All expressions are independent of the session time zone.
"""

import re
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    octet_length,
    pmod,
    substring,
    substring_index,
    trunc,
    try_make_timestamp_ntz,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Format name for ISO 8601, which is parsed by `parse_utc`.
ISO = "iso"

# Regex pattern for each supported timestamp format field.
_FIELD_PATTERNS = {
    "±hhmm": "[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)",
    "YYYY": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "DD": "[0-9]{2}",
    "hh": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_ISO_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
)
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp, or null if invalid. No offset means UTC.

    Spark's built-in cast is more lenient (it trims, and accepts a bare year) and drops the offset,
    so the format is validated first and the offset is applied explicitly.
    """
    sign = substring(text, -6, 1)
    length = octet_length(text)
    hours, minutes = (substring(text, pos, 2).try_cast("int") for pos in (-5, -2))
    offset_minutes = when(sign == "+", 1).otherwise(-1) * (60 * hours + minutes)
    offset = expr("INTERVAL 1 MINUTE") * offset_minutes
    with_offset = substring(text, 1, length - 6).try_cast("timestamp_ntz") - offset
    without_offset = substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    utc = when(
        sign.isin("+", "-") & (length > len("YYYY-MM-DD")), with_offset
    ).otherwise(without_offset)
    return when(text.rlike(_ISO_TIME_PATTERN), utc)


def parse_format(text: Column, layout: str) -> Column:
    """Parse `text` as a UTC timestamp, or null if it does not match `layout` exactly.

    A layout is either ISO or a format string with YYYY, MM, DD, and optionally hh, mm, ss and a
    ±hhmm offset of at most 18 hours. All other characters are matched literally.
    """
    if layout == ISO:
        return parse_utc(text)
    tokens = list(re.finditer("|".join([*_FIELD_PATTERNS, "."]), layout, re.DOTALL))
    fields = [token for token in tokens if token[0] in _FIELD_PATTERNS]
    field_values = {
        field[0]: substring(text, field.start() + 1, len(field[0])).try_cast("int")
        for field in fields
    }
    if len(field_values) < len(fields) or not {"YYYY", "MM", "DD"} <= set(field_values):
        raise ValueError(
            f"A time format needs YYYY, MM and DD, and no field twice: {layout!r}"
        )
    offset, *datetime_parts = (
        field_values.get(name, lit(0)) for name in _FIELD_PATTERNS
    )
    offset_minutes = call_function("div", offset, lit(100)) * 60 + offset % 100
    utc = add_micros(try_make_timestamp_ntz(*datetime_parts), -offset_minutes * MINUTE)
    pattern = "".join(
        _FIELD_PATTERNS.get(token[0], re.escape(token[0])) for token in tokens
    )
    return when(text.rlike(rf"\A{pattern}\z"), utc)


def parse_formats(text: Column, layouts: Sequence[str]) -> Column:
    """Parse `text` as a UTC timestamp using the first matching layout."""
    return coalesce(*(parse_format(text, layout) for layout in layouts))


def find_matching_format(text: Column, layouts: Sequence[str]) -> Column:
    """Return the 1-based index of the first layout that parses `text`."""
    matches = (parse_format(text, layout).isNotNull() for layout in layouts)
    return coalesce(
        *(when(is_match, index) for index, is_match in enumerate(matches, start=1))
    )


def timestamp_literal(value: datetime | date | str) -> Column:
    """Build a UTC timestamp literal. Dates map to midnight; naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        value = datetime.fromisoformat(str(value))
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return call_function("div", end - start, expr(_MICROSECOND))


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of full 24-hour days from `start` to a later `end`."""
    return call_function("div", micros_between(start, end), lit(DAY))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, for ordering and bucketing."""
    return micros_between(expr(_EPOCH), timestamp)


def add_micros(timestamp: Column, micros: Column | int) -> Column:
    """Add a number of microseconds to `timestamp`."""
    return timestamp + expr(_MICROSECOND) * micros


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of `epoch_micros`."""
    return add_micros(expr(_EPOCH), micros)


def period_number(
    timestamp: Column, period_micros: int, origin: Column | None = None
) -> Column:
    """Return the index of the period containing `timestamp`; 0 starts at `origin` or the epoch."""
    micros = (
        epoch_micros(timestamp) if origin is None else micros_between(origin, timestamp)
    )
    return call_function(
        "div", micros - pmod(micros, period_micros), lit(period_micros)
    )


def days(n_days: float) -> int:
    """Convert a number of 24-hour days to microseconds."""
    return round(n_days * DAY)


def truncate_to_week(timestamp: Column) -> Column:
    """Return the Monday on or before `timestamp` as a date."""
    return trunc(timestamp.cast("date"), "week")
