"""Parsing of integer-encoded dates, and date arithmetic for reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_date,
    dayofmonth,
    expr,
    lit,
    month,
    substring,
    when,
    year,
)

UNKNOWN_MONTH = "unknown"
DAYS_IN_MONTH = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def _is_valid_date_sql(column: str) -> str:
    """Build a SQL predicate that is true for a valid eight-digit yyyymmdd integer, otherwise false or null.

    Keep it short: Spark inlines it into filters, and the JVM does not JIT-compile oversized methods.
    """
    # Subtracting 1 wraps day 00 to 99, so one comparison checks both bounds.
    day_in_range_sql = f"({column} - 1) % 100 < get(array{(0, *DAYS_IN_MONTH)}, int({column} DIV 100 % 100))"
    # February 29 is valid in years divisible by 4, except century years not divisible by 400.
    leap_day_sql = f"{column} % 40000 = 229 AND NOT array_contains(array(1000229, 2000229, 3000229), {column} % 4000000)"
    return f"{column} BETWEEN 10000000 AND 99999999 AND ({day_in_range_sql} OR {leap_day_sql})"


def int_to_date(column: str) -> Column:
    """Convert a yyyymmdd integer column to a date, or null if it is not a valid eight-digit date.

    Uses integer arithmetic because parsing three strings per order line would dominate the cleaning time.
    """
    parts = f"int({column} DIV 10000), int({column} DIV 100 % 100), int({column} % 100)"
    return expr(f"IF({_is_valid_date_sql(column)}, make_date({parts}), NULL)")


def is_impossible_date(column: str) -> Column:
    """Return true if an integer has eight characters, including any minus sign, but is not a valid date."""
    return expr(
        f"IF({_is_valid_date_sql(column)}, false, length(string({column})) <=> 8)"
    )


def date_to_int(day: date) -> int:
    """Convert a date to a yyyymmdd integer, so filters can be pushed down to the raw table scan."""
    return day.year * 10_000 + day.month * 100 + day.day


def null_if_after(day: Column, limit: date | None = None) -> Column:
    """Replace dates after ``limit`` (default: today) with null."""
    return when(day <= (current_date() if limit is None else lit(limit)), day)


def month_label(day: Column) -> Column:
    """Format a date as ``YYYY-MM``, or ``unknown`` if it is null."""
    return coalesce(substring(day.cast("string"), 1, 7), lit(UNKNOWN_MONTH))


def age_on(birthdate: Column, day: Column) -> Column:
    """Return the age in whole years on ``day``, or null if either date is null or ``birthdate`` is later."""

    def to_month_day(value: Column) -> Column:
        return month(value) * 100 + dayofmonth(value)

    is_before_birthday = (to_month_day(day) < to_month_day(birthdate)).cast("int")
    return when(birthdate <= day, year(day) - year(birthdate) - is_before_birthday)
