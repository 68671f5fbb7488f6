"""Strict parsers for the string fields in the feeds.

Spark's casts are lenient: they accept ``1e3`` as an amount and ``2025-06-14T12:30`` as a timestamp. Each
parser here first validates against the feed's format and returns null for anything else, so malformed values
are never silently coerced. None of them depends on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    replace,
    substring_index,
    trim,
    when,
)

from tillmart.functions.columns import as_column, reusable
from tillmart.functions.money import AMOUNT_TYPE

# Regex patterns for the number, date and timestamp formats used in the feeds.
_INTEGER = r"-?\d{1,4}"
_AMOUNT = r"-?\d{1,12}(?:\.\d\d?)?"
_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_PERIOD = rf"{_YEAR}/\d\d"
_ISO_TIME = rf"{_DATE} \d\d:\d\d:\d\d"
_DAY_FIRST_TIME = rf"\d\d?/\d\d?/{_YEAR} \d\d?:\d\d"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


@reusable
def read_integer(text: Column | str) -> Column:
    """Parse an integer of up to four digits."""
    text = as_column(text)
    # Fast path: most quantities and line numbers are one character, which the cast validates without the regex.
    return when(
        (octet_length(text) == 1) | _matches_pattern(text, _INTEGER),
        text.try_cast("int"),
    )


@reusable
def read_amount(text: Column | str) -> Column:
    """Parse an amount with up to twelve integer digits and two decimal places."""
    text = as_column(text)
    # Fast path: most lines have no discount, so "0.00" skips the regex and the cast.
    return when(text == "0.00", 0).when(
        _matches_pattern(text, _AMOUNT), text.try_cast(AMOUNT_TYPE)
    )


@reusable
def read_date(text: Column | str) -> Column:
    """Parse a date in ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return when(_matches_pattern(text, _DATE), text.try_cast("date"))


@reusable
def read_period(text: Column | str) -> Column:
    """Parse a ledger period in ``yyyy/MM`` format and return its first day."""
    text = as_column(text)
    return when(
        _matches_pattern(text, _PERIOD),
        replace(text, lit("/"), lit("-")).try_cast("date"),
    )


def is_day_first(text: Column | str) -> Column:
    """Check for the slash that distinguishes day-first till timestamps from ISO ones, without validating them."""
    return as_column(text).contains("/")


@reusable
def read_till_time(text: Column | str) -> Column:
    """Parse a till's local timestamp in ``yyyy-MM-dd HH:mm:ss`` or day-first ``d/M/yyyy H:mm`` format."""
    text = as_column(text)
    day_first = when(
        _matches_pattern(text, _DAY_FIRST_TIME), _to_year_first(trim(text))
    )
    iso = when(is_day_first(text), day_first).when(
        _matches_pattern(text, _ISO_TIME), text
    )
    return iso.try_cast("timestamp_ntz")


def _to_year_first(text: Column) -> Column:
    """``3/4/2024 9:05`` as ``2024-4-3 9:05``, which a cast reads without involving a time zone."""
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year_and_time = substring_index(text, "/", -1)
    dash = lit("-")
    return concat(
        year_and_time.substr(1, 4), dash, month, dash, day, year_and_time.substr(5, 6)
    )
