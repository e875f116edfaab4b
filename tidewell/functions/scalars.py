"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, point and exponent, surrounded by
# optional white space.  Group 1 is the number itself.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# An ISO-8601 date-time: date, 'T' or space, clock time, and an optional 'Z'
# or numeric offset.  Groups 1 and 2 are the date and the clock time.
ISO_DATETIME_TEXT = (
    r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]"
    r"([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)"
    r"(?:Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)?\s*$"
)

SECONDS_PER_HOUR = 3600.0
KELVIN_OFFSET = 273.15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c) -> Column:
    """Text read as a decimal number; anything else (junk, empty, NULL) is NULL."""
    c = _col(c)
    return F.regexp_extract(c, DECIMAL_TEXT, 1).try_cast("double")


def lenient_int(c) -> Column:
    """Text read as a decimal number, rounded half to even to an integer.

    The number is read as an exact decimal so that 8.5 gives 8 and 9.5 gives
    10; text that is not a number, or a value outside the integer range, is NULL.
    """
    c = _col(c)
    # Eleven digits before the point hold every integer; the rest keeps the
    # fraction, so that it is rounded once.
    exact = F.regexp_extract(c, DECIMAL_TEXT, 1).try_cast("decimal(38,27)")
    return F.bround(exact, 0).try_cast("int")


def lenient_local_timestamp(c) -> Column:
    """ISO-8601 date-time text as a zoneless timestamp.

    A trailing 'Z' or offset is dropped without shifting the clock time; text
    that is not a valid date-time is NULL.
    """
    c = _col(c)
    local = F.concat_ws(" ", F.regexp_extract(c, ISO_DATETIME_TEXT, 1),
                        F.regexp_extract(c, ISO_DATETIME_TEXT, 2))
    return F.when(c.rlike(ISO_DATETIME_TEXT), local.try_cast("timestamp_ntz"))


def kelvin_to_fahrenheit(c) -> Column:
    """(K - 273.15) * 9 / 5 + 32, evaluated in that order in double arithmetic."""
    return (((_col(c) - F.lit(KELVIN_OFFSET)) * F.lit(9.0)) / F.lit(5.0)) + F.lit(32.0)


def seconds_to_hours(c) -> Column:
    return _col(c) / F.lit(SECONDS_PER_HOUR)


def round_half_up(c, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    return F.round(_col(c), digits)


def week_start(day) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(_col(day), "week")


def first_element(arr) -> Column:
    """First element of a list, NULL when the list is NULL or empty."""
    return F.try_element_at(_col(arr), F.lit(1))


# Largest magnitude of epoch seconds whose instant fits in microseconds since 1970.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def epoch_seconds_to_instant(c) -> Column:
    """The instant ``c`` seconds after 1970-01-01 UTC; NULL when it cannot be represented."""
    c = _col(c)
    return F.when(F.abs(c) <= F.lit(MAX_EPOCH_SECONDS), F.timestamp_seconds(c))


def iso_instant(c) -> Column:
    """ISO-8601 date-time text as an instant: its offset counts, and text without one is UTC.

    Text that is not a valid date-time is NULL.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME_TEXT), F.try_to_timestamp(c))
