"""Validate and parse uploaded CSV lines: comma-delimited, no quoting, empty fields read as null.

Spark's CSV reader is too permissive to enforce the feed schemas. It drops blank lines, accepts ``+1``
as an integer, ignores length limits and cannot report which field is invalid. Each line is therefore
validated before parsing, against a single regex built from its feed's schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, split
from pyspark.sql.types import DateType, LongType

from tillhouse.feeds import Feed, Field

INTEGER = "-?[0-9]{1,18}"

DAY_OF_EVERY_MONTH = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
DAY_OF_LONGER_MONTH = "(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
LEAP_DAY = f"(?:[0-9][0-9]{MULTIPLE_OF_FOUR}|{MULTIPLE_OF_FOUR}00)-02-29"
DATE_PATTERN = (
    f"(?!0000)[0-9]{{4}}-(?:{DAY_OF_EVERY_MONTH}|{DAY_OF_LONGER_MONTH})|{LEAP_DAY}"
)


def _get_validation_rule(field: Field) -> tuple[str, str]:
    """Return the regex a field must match and the rejection reason for a mismatch."""
    if field.data_type == LongType():
        return f"(?:{INTEGER})?", "bad_integer"
    if field.data_type == DateType():
        return f"(?:{DATE_PATTERN})?", "bad_date"
    return f"[^,]{{0,{field.max_length}}}", "too_long"


def defect_position(line: str, feed: Feed) -> Column:
    """Validate the string column ``line``, returning null if valid or a code for :func:`describe_defect`.

    The code is 0 for a field count mismatch, otherwise the 1-based position of the first invalid field.
    """
    patterns = [pattern for pattern, _ in map(_get_validation_rule, feed.fields)]
    line_pattern = rf"\A{','.join(patterns)}\r?\z"
    prefix_pattern = ""
    for pattern in reversed(patterns[:-1]):
        prefix_pattern = f"(?:{pattern},{prefix_pattern})?"
    return expr(f"""
        CASE WHEN {line} RLIKE r'{line_pattern}' THEN NULL
             WHEN size(split({line}, ',')) != {len(patterns)} THEN 0
             ELSE size(split(regexp_extract({line}, r'{prefix_pattern}', 0), ','))
        END""")


def describe_defect(position: str, feed: Feed) -> Column:
    """Map a :func:`defect_position` code to a struct of ``reason`` and ``column_name``."""
    error_structs = ["named_struct('reason', 'field_count', 'column_name', NULL)"]
    error_structs += [
        f"named_struct('reason', '{_get_validation_rule(field)[1]}', 'column_name', '{field.name}')"
        for field in feed.fields
    ]
    return expr(f"get(array({', '.join(error_structs)}), {position})")


def strip_carriage_return(line: str) -> Column:
    """Remove one trailing carriage return, if present, from the string column ``line``."""
    return expr(
        rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def split_fields(line: str) -> Column:
    """Split the string column ``line`` into an array of fields."""
    return split(strip_carriage_return(line), ",")


def cast_fields(fields_col: str, feed: Feed) -> list[Column]:
    """Cast the elements of the array ``fields_col`` to the feed's columns by position. Assumes a valid line."""
    return [
        expr(
            f"cast(nullif({fields_col}[{position}], '') AS {field.data_type.simpleString()}) AS {field.name}"
        )
        for position, field in enumerate(feed.fields)
    ]
