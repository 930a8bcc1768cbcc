"""Strict number parsing, rounding, and time arithmetic that ignores the session's time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
UNIX_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Compare ratios at this precision so that summation order cannot change a ranking.
RATIO_DECIMALS = 12


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null. Unlike a cast, this rejects ``1d``."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def parse_unix_seconds(text: Column) -> Column:
    """Parse a string of one to ten digits as Unix seconds, or return null."""
    return F.when(text.rlike(UNIX_SECONDS_PATTERN), text.try_cast("bigint"))


def round_float(number: Column, decimals: int) -> Column:
    """Round off floating-point error without the per-value allocation of Spark's ``round``."""
    scale = 10.0**decimals
    is_within_precision = F.abs(number) < 2**53 / scale
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(is_within_precision, F.rint(number * scale) / scale + 0.0).otherwise(
        number
    )


def round_ratio(ratio: Column) -> Column:
    """Round a ratio to ``RATIO_DECIMALS`` decimal places."""
    return round_float(ratio, RATIO_DECIMALS)


def floor_time(timestamp: Column | str, interval_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length UTC interval."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(interval_seconds * 1_000_000))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )
