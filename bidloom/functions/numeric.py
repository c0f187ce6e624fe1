"""Numeric expressions that treat NaN as a missing value.

Spark sorts NaN above every number, and ``least`` and ``greatest`` skip nulls, so an unguarded missing
bid would win every auction or be clipped to a bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)


def present(amount: Column | str) -> Column:
    """Return ``amount`` as a double, replacing NaN with null."""
    return nanvl(amount, lit(None))


def amount_or_zero(amount: Column | str) -> Column:
    """Return ``amount`` as a double, replacing null and NaN with 0."""
    return coalesce(present(amount), lit(0.0))


def count_or_zero(count: Column | str) -> Column:
    """Replace null with 0 in an integer or flag column."""
    return coalesce(count, lit(0))


def total(value: Column | str) -> Column:
    """Return the aggregate sum of ``value``, or 0 if there are no non-null values."""
    return count_or_zero(F.sum(value))


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip ``value`` to ``[low, high]``, applying the upper bound last. Return null for a null or NaN value."""
    return when(present(value).isNotNull(), least(greatest(value, lit(low)), lit(high)))


def ratio_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient, or 0 if the divisor is 0 or either operand is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even at ``decimals`` decimal places. Never returns negative zero."""
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def count_edges_below(
    column: str, edges: Sequence[float], *, or_equal: bool = False
) -> Column:
    """Count the ascending bin ``edges`` below a column's value, using an unrolled binary search."""
    operator = ">=" if or_equal else ">"

    def search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"if(`{column}` {operator} {edges[middle]!r}D, {search(middle + 1, high)}, {search(low, middle)})"

    return expr(search(0, len(edges)))
