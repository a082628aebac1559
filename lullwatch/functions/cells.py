"""Expressions for spreadsheet values and addresses in the long-format table (one row per cell)."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when, year

from lullwatch.functions.times import (
    DAY,
    SECOND,
    timestamp_literal,
    micros_between,
    add_micros,
)

ADDRESS = r"[A-Z]++[0-9]++"
CELL_KEY = ("file_path", "sheet", "address")

# Spreadsheets store a timestamp as the number of days since this date.
SERIAL_EPOCH = date(1899, 12, 30)
# Epoch for workbooks that use the 1904 date system.
SERIAL_EPOCH_1904 = date(1904, 1, 1)

_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"


def effective_value() -> Column:
    """Return the cell's literal value, or the cached result if it has a formula."""
    return when(col("formula").isNull(), col("literal")).otherwise(col("cached"))


def resolution() -> Column:
    """Return the source of `effective_value`: 'literal', 'cached' or 'unevaluated'."""
    return (
        when(col("formula").isNull(), "literal")
        .when(col("cached").isNotNull(), "cached")
        .otherwise("unevaluated")
    )


def is_finite(number: Column) -> Column:
    """Check that `number` is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(number) < float("inf")


def parse_finite_number(text: Column) -> Column:
    """Parse `text` as a double, or return null if it is not a finite decimal number."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def numeric_value() -> Column:
    """Return the effective value of a numeric cell; null for other types, even numeric strings."""
    return when(col("value_type") == "number", parse_finite_number(effective_value()))


def format_cell_number(number: Column) -> Column:
    """Format a number for storage: integers as plain digits, other values at full precision."""
    integer = number.try_cast("bigint")
    return when(integer == number, integer.cast("string")).otherwise(
        number.cast("string")
    )


def format_cell_boolean(condition: Column) -> Column:
    """Format a boolean as 'TRUE' or 'FALSE', treating null as false."""
    return when(condition, "TRUE").otherwise("FALSE")


def time_to_serial(timestamp: Column) -> Column:
    return micros_between(timestamp_literal(SERIAL_EPOCH), timestamp) / DAY


def serial_to_time(serial: Column) -> Column:
    """Convert a serial date to a timestamp, rounded to the nearest second.

    Return null outside the plausible range of 1 to 100000.
    """
    seconds = floor(serial * (DAY // SECOND) + 0.5)
    return when(
        serial.between(1, 100_000),
        add_micros(timestamp_literal(SERIAL_EPOCH), seconds * SECOND),
    )


def date_cell_time(serial: Column, date_system: Column) -> Column:
    """Convert a date cell's serial value to a timestamp, rounded to the nearest millisecond.

    Return null for serials below 1 or dates after the year 9999. The 1900 date system includes the
    nonexistent 29 February 1900, so earlier dates need a one-day correction.
    """
    leap_day_offset = when(serial < 60, DAY).otherwise(0)
    epoch = when(
        date_system == 1900,
        add_micros(timestamp_literal(SERIAL_EPOCH), leap_day_offset),
    ).when(date_system == 1904, timestamp_literal(SERIAL_EPOCH_1904))
    timestamp = add_micros(epoch, floor(serial * (DAY // 1000) + 0.5) * 1000)
    max_serial = (date.max - SERIAL_EPOCH).days
    return when(
        serial.between(1, max_serial + 1),
        when(year(timestamp) <= date.max.year, timestamp),
    )
