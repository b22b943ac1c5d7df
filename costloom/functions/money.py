"""Exact decimal arithmetic for monetary amounts.

A quantity (scale 6) times a price (scale 8) has scale 14. Spark silently reduces the scale when a
result's precision would exceed 38, so these helpers first cast to fewer integer digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

USD = "decimal(38,14)"
QUANTITY_TYPE = "decimal(38,6)"


def cost_at(price: Column | str) -> Column:
    """Multiply ``usage_quantity`` by ``price``, treating a null price as 0."""
    return (col("usage_quantity") * zeroifnull(price).cast("decimal(19,8)")).cast(USD)


def total_quantity(quantity: Column | str = "usage_quantity") -> Column:
    """Sum usage quantities."""
    return F.sum(quantity).cast(QUANTITY_TYPE)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(when(condition, col(column)))


def cast_for_addition(amount_col: str) -> Column:
    """Cast a USD column to precision 37 so that a single ``+`` or ``-`` preserves scale 14."""
    return col(amount_col).cast("decimal(37,14)")


def round_two_places(amount: Column) -> Column:
    """Round a decimal to two places, with ties away from zero (HALF_UP)."""
    return amount.cast("decimal(38,2)")


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded HALF_UP to two places, or null if ``total`` is 0.

    Decimal division rounds its last digit, which can push a value just below a tie over it. To
    avoid double rounding, subtract the remainder beyond the third place so the division is exact.
    """
    scaled = part.cast("decimal(30,14)") * 100_000
    divisor = when(total != 0, total.cast("decimal(30,14)"))
    thousandths = (scaled - scaled % divisor) / divisor
    return round_two_places(thousandths / 1000)


def apply_discount(amount_col: str, discount: float) -> Column:
    """Apply a discount, given as a fraction from 0 to 1, to a list-price column."""
    if not 0 <= discount <= 1:
        raise ValueError(f"a discount is a fraction from 0 to 1, not {discount}")
    return col(amount_col) * (1.0 - discount)
