"""Column expressions for per-row array operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    floor,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

CHUNK_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every array element, and the optimizer may
    inline a column's definition there. Binding the value to a lambda argument prevents this.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Adds the array to itself shifted by 1, 2, 4 and so on. Appending one sum at a time would be quadratic.
    """

    def add_shifted(sums: Column, step: Column) -> Column:
        shift = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - shift), lit(0)))

    def build_steps(values: Column) -> Column:
        return sequence(lit(0), floor(log2(size(values) + 1)).cast("int"))

    return let(
        numbers, lambda values: aggregate(build_steps(values), values, add_shifted)
    )


def substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Extract the substring for each ``[start, end)`` range of 0-based code points, or null if ``end < start``.

    ``substring`` scans from the beginning on every call, which is quadratic for many substrings of a long text.
    Instead, the text is split into fixed-size chunks once, and each substring reads only the chunks it overlaps.
    """

    def extract_spans(chunks: Column) -> Column:
        def extract_span(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                floor(offset / CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            joined_chunks = array_join(
                transform(sequence(first_chunk, last_chunk), lambda i: get(chunks, i)),
                "",
            )
            return when(
                end >= start,
                substring(joined_chunks, start % CHUNK_CHARS + 1, end - start),
            )

        return zip_with(starts, ends, extract_span)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0), extract_spans
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
