"""Deterministic money arithmetic that does not depend on task completion order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"


def split_cents(amount: Column) -> tuple[Column, Column]:
    """Split a double into whole cents and a sub-cent remainder.

    Doubles add integers exactly (up to 2**53), so sums of cents are order-independent. The
    remainder is zero for ordinary amounts and prevents loss of sub-cent precision. An amount
    too large to represent in cents is returned entirely as the remainder.
    """
    cents = F.when(F.abs(amount) >= 2.0**53, 0.0).otherwise(F.rint(amount * 100))
    return cents, amount - cents / 100


def combine_cents(cents: Column, remainder: Column) -> Column:
    """Recombine the two outputs of ``split_cents``, or their sums, into an amount."""
    return cents / 100 + remainder


def sum_amount(column: str) -> Column:
    """Sum a double column deterministically."""
    cents, remainder = split_cents(F.col(column))
    return combine_cents(F.sum(cents), F.sum(remainder))


def to_money(value: Column) -> Column:
    """Cast to a decimal with cent precision, rounding half away from zero."""
    return value.cast(MONEY_TYPE)


def sum_money(column: str) -> Column:
    """Return the exact sum of a decimal column, or 0 if it has no non-null values."""
    return to_money(F.coalesce(F.sum(column), F.lit(0)))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
