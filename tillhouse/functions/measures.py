"""Amount, quantity and price expressions. Row-level rules never fail on division by zero or 64-bit overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)


def total(measure: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(measure), lit(0))


def repaired_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``quantity * abs(price)``. If that is null, fall back to ``amount`` when it is positive."""
    # abs() overflows on the minimum 64-bit value, so apply the price's sign to the quantity instead.
    signed_quantity = try_multiply(quantity, when(price < 0, -1).otherwise(1))
    computed_amount = when(price == -1, quantity).otherwise(
        try_multiply(signed_quantity, price)
    )
    return coalesce(computed_amount, when(amount > 0, amount))


def repaired_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``price`` if positive, otherwise ``amount / quantity`` rounded half away from zero."""
    unit_price = try_divide(
        amount.cast("decimal(19, 0)"), quantity.cast("decimal(19, 0)")
    )
    return when(price > 0, price).otherwise(F.round(unit_price).try_cast("bigint"))


def implied_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Like :func:`repaired_price`, but return an unrounded double."""
    return when(price > 0, price.cast("double")).otherwise(try_divide(amount, quantity))


def measures_conflict(amount: Column, quantity: Column, price: Column) -> Column:
    """Return true unless all three measures are positive and ``amount == quantity * price``. Never null."""
    is_consistent = (
        (quantity > 0) & (price > 0) & (amount == try_multiply(quantity, price))
    )
    return ~coalesce(is_consistent, lit(False))


def margin(amount: Column, quantity: Column, unit_cost: Column) -> Column:
    """Return ``amount - quantity * unit_cost``, using slower decimal arithmetic only on 64-bit overflow."""
    decimal_margin = amount - quantity.cast("decimal(19, 0)") * unit_cost.cast(
        "decimal(19, 0)"
    )
    return coalesce(
        try_subtract(amount, try_multiply(quantity, unit_cost)),
        decimal_margin.try_cast("bigint"),
    )
