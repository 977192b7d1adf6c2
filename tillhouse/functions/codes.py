"""Normalize source-system codes and keys to the warehouse format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    replace,
    substr,
    substring,
    trim,
    try_element_at,
    upper,
    when,
)

UNKNOWN = "n/a"


def translate(key: Column, labels: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``labels`` by exact match, returning null if it is not found."""
    return try_element_at(map_from_arrays(lit([*labels]), lit([*labels.values()])), key)


def coalesce_unknown(label: Column | str) -> Column:
    """Replace a null label with ``n/a``."""
    return coalesce(label, lit(UNKNOWN))


def decode(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces. Unmapped codes become ``n/a``."""
    return coalesce_unknown(translate(upper(trim(code)), labels))


def standardise(name: Column, aliases: Mapping[str, str]) -> Column:
    """Trim a name and map aliases to their canonical form. Only null or blank values become ``n/a``."""
    trimmed = trim(name)
    return coalesce(translate(trimmed, {**aliases, "": UNKNOWN}), trimmed, lit(UNKNOWN))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading occurrence of ``prefix`` (case-sensitive)."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def remove_separator(text: Column, separator: str) -> Column:
    """Remove all occurrences of ``separator``."""
    return replace(text, lit(separator))


def category_id(composite_key: Column) -> Column:
    """Extract the category ID from a product key in ERP format: ``SL-TA-X1`` becomes ``SL_TA``."""
    return replace(substring(composite_key, 1, 5), lit("-"), lit("_"))


def product_number(composite_key: Column) -> Column:
    """Extract the product number that order lines reference: ``SL-TA-X1`` becomes ``X1``."""
    return substr(composite_key, lit(7))
