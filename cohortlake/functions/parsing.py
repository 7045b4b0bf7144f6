"""Parsers for manually entered text. Invalid input returns null instead of raising.

Spark's casts are too lenient (``2024-3`` casts to a date, `` 7 `` to an integer), so every parser validates
the format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    lpad,
    ltrim,
    regexp_extract,
    regexp_substr,
    rpad,
    rtrim,
    substr,
    substring,
    when,
)

from cohortlake.functions import ColumnOrName, as_column

# Capture groups: sign, integer digits, fraction digits, exponent.
DECIMAL_NUMBER = r"^([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\z"
# Two-digit years at or above the pivot are parsed as 19xx.
CENTURY_PIVOT = 30
BIGINT_DIGITS = 19


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text).cast("string")
    return when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, r"(?!0000)\d{4}-\d\d-\d\d", "date")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a timezone-naive timestamp in strict ``yyyy-MM-ddTHH:mm:ss`` format."""
    return _cast_if_matches(
        text, r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "timestamp_ntz"
    )


def integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer from digits with an optional sign."""
    return _cast_if_matches(text, r"[+-]?\d+", "int")


def padded_key(text: ColumnOrName) -> Column:
    """Parse a warehouse key from zero-padded digits, the format of patient and episode IDs in notes."""
    return _cast_if_matches(text, r"\d+", "bigint")


def _parse_day_first_date(
    text: ColumnOrName, separator: str, year_pattern: str
) -> Column:
    pattern = rf"^(\d\d?){separator}(\d\d?){separator}({year_pattern})\z"
    day, month, year = (regexp_extract(text, pattern, group) for group in (1, 2, 3))
    century = (
        when(length(year) != 2, "")
        .when(year.try_cast("int") < CENTURY_PIVOT, "20")
        .otherwise("19")
    )
    return iso_date(
        concat_ws("-", concat(century, year), lpad(month, 2, "0"), lpad(day, 2, "0"))
    )


def dotted_date(text: ColumnOrName) -> Column:
    """Parse a dot-separated, day-first date such as ``5.3.1965``."""
    return _parse_day_first_date(text, r"\.", r"\d{4}")


def european_date(text: ColumnOrName) -> Column:
    """Parse an ISO date, or a day-first date separated by ``/``, ``-`` or ``.``, such as ``5/3/65``."""
    return coalesce(
        iso_date(text), _parse_day_first_date(text, r"[/.-]", r"\d{4}|\d\d")
    )


def local_date(time: ColumnOrName) -> Column:
    """Extract the date from a timestamp or ISO string, ignoring any UTC offset."""
    return iso_date(substring(as_column(time).cast("string"), 1, 10))


def local_time(time: ColumnOrName) -> Column:
    """Extract ``HH:mm:ss`` from a timestamp or ISO string. Returns null for date-only values."""
    return regexp_substr(
        as_column(time).cast("string"), lit(r"(?<=^.{10}[T ])\d\d:\d\d:\d\d")
    )


def rounded_id(text: ColumnOrName) -> Column:
    """Parse a patient ID that a spreadsheet may have reformatted (``12.0``, ``1.2E5``), rounding half to even.

    Rounding operates on the digit string, because a double's precision loss could silently turn a long ID into
    another patient's. Values that overflow 64 bits return null.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, DECIMAL_NUMBER, n) for n in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    shift = coalesce(exponent.try_cast("double"), lit(0))
    # Number of digits before the decimal point. Safe to clamp: widths below 0 give zero and widths above 19 overflow.
    width = length(digits) - length(fraction) + shift
    width = least(greatest(width, lit(-1)), lit(BIGINT_DIGITS + 1)).cast("int")

    truncated = concat(lit("0"), rpad(digits, width, "0")).cast("decimal(21,0)")
    remainder = when(width >= 0, rtrim(substr(digits, width + 1), lit("0")))
    magnitude = truncated + when(remainder == "5", truncated % 2).when(
        remainder > "5", 1
    ).otherwise(0)
    rounded = (magnitude * when(sign == "-", -1).otherwise(1)).try_cast("bigint")
    return coalesce(
        padded_key(text), when(as_column(text).rlike(DECIMAL_NUMBER), rounded)
    )
