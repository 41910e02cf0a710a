"""Expressions that build dates from a year, a month name and a day. Invalid parts yield null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    lit,
    lpad,
    nullif,
    try_add,
    try_multiply,
    when,
)

# Recognized month abbreviations, in calendar order.
MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def month_number(month_name: Column) -> Column:
    """Map ``JAN`` through ``DEC`` to 1 through 12. Anything but an exact match yields null."""
    return nullif(array_position(lit(list(MONTH_NAMES)), month_name), lit(0))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date, or null for a null part, an invalid date or a year outside 1-9999.

    In ANSI mode ``make_date`` raises on dates such as 30 February, so this parses a string instead.
    """
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    padded_year = lpad(year.cast("string"), 4, "0")
    date_str = concat_ws("-", padded_year, month.cast("string"), day.cast("string"))
    return when(in_range, date_str.try_cast("date"))


def day_ordinal(year: Column, month: Column, day: Column) -> Column:
    """Return an approximate day number for plotting: ``year * 365 + (month - 1) * 30 + day``.

    This is not a true calendar ordinal: invalid dates still get a value, and 31 January collides
    with 1 February. Returns null if any part is null or on overflow.
    """
    month_start = try_add(try_multiply(year.cast("bigint"), lit(365)), (month - 1) * 30)
    return try_add(month_start, day)
