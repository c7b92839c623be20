"""Parsing and formatting of the integer strings used by the monitors and the store."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, greatest, length, lit, lpad, ltrim, when

INTEGER_PATTERN = "[+-]?[0-9]+"

# Zero-padding widths for monitor ids and speeds.
MONITOR_DIGITS = 4
SPEED_DIGITS = 3


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer. Return null on overflow or any other input.

    A plain cast would also accept surrounding spaces and newlines.
    """
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("int"))


def zero_pad(number: Column, min_digits: int) -> Column:
    """Zero-pad a number to at least ``min_digits`` digits without truncating, keeping any minus sign in front."""
    magnitude = ltrim(number.cast("string"), lit("-"))
    padded = lpad(magnitude, greatest(length(magnitude), lit(min_digits)), lit("0"))
    return concat(when(number < 0, "-").otherwise(""), padded)
