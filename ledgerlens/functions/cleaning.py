"""Column expressions that parse raw transfer fields into typed values without dropping rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.catalog import UNKNOWN, UNKNOWN_HOUR

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Strings that represent a missing value in source files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# A cast alone would also accept "NaN", "Infinity", "250d" and hexadecimal.
_NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_TIME_OF_DAY_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
_PADDED_DIGITS = tuple(f"0{digit}" for digit in range(10))


def null_if_missing(text: Column) -> Column:
    """Replace any value in ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def is_number(text: Column) -> Column:
    """Check for a decimal number with optional sign, point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def try_parse_number(text: Column) -> Column:
    """Parse a numeric string as a double, returning null for anything else."""
    return F.when(is_number(text), text.try_cast("double"))


def try_cast_int(value: Column) -> Column:
    """Cast a double to a 32-bit integer, returning null if it is fractional or out of range."""
    return F.when(value == F.rint(value), value.try_cast("int"))


def nan_to_null(amount: Column) -> Column:
    """Cast an amount to double and replace NaN with null so that aggregates ignore it."""
    return F.nanvl(amount.cast("double"), F.lit(None).cast("double"))


def is_time_of_day(time: Column) -> Column:
    """Check whether a string is a valid 24-hour ``H:M:S`` time with one or two digits per field."""
    return time.rlike(_TIME_OF_DAY_PATTERN)


def extract_hour(time: Column) -> Column:
    """Extract the hour from a time string, returning -1 if it is missing or malformed."""
    hour = F.substring_index(time, ":", 1).try_cast("int")
    return F.when(is_time_of_day(time), hour).otherwise(UNKNOWN_HOUR)


def to_event_seconds(day: Column, time: Column) -> Column:
    """Return ``day * 86400`` plus seconds since midnight, or null unless both inputs are valid."""
    hours, minutes, seconds = (
        F.substring_index(F.substring_index(time, ":", field), ":", -1).try_cast("long")
        for field in (1, 2, 3)
    )
    second_of_day = hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    return F.when(
        is_time_of_day(time), day.cast("long") * SECONDS_PER_DAY + second_of_day
    )


def day_to_week(day: Column) -> Column:
    """Convert a day number to a week number, where days 1 to 7 are week 1."""
    return (F.floor((day.cast("long") - 1) / 7) + 1).cast("int")


def fill_missing_currency(currency: Column) -> Column:
    """Replace a null currency with ``UNK``."""
    return F.coalesce(currency, F.lit(UNKNOWN))


def normalize_channel(channel: Column) -> Column:
    """Unpad two-digit codes (``03`` to ``3``), leaving others such as ``003`` or null unchanged."""
    return F.when(channel.isin(*_PADDED_DIGITS), F.substring(channel, 2, 1)).otherwise(
        channel
    )
