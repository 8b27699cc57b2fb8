"""Exact arithmetic on prices.

Prices are stored as doubles with two decimal places. Floating-point sums depend on row order, so
prices are summed as integer cents and only converted back to doubles at the end.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(price: Column) -> Column:
    """Convert a price to integer cents, avoiding the slow string conversion of a decimal cast."""
    return F.rint(price * 100).try_cast("long")


def cents_to_euros(amount_in_cents: Column) -> Column:
    """Convert integer cents to euros, as the nearest double."""
    return (amount_in_cents * F.lit(Decimal("0.01"))).cast("double")


def cents_sum(price: Column) -> Column:
    """Sum the non-null prices in cents, using a decimal to avoid overflow."""
    return F.sum(cents(price).cast("decimal(20, 0)"))


def money_sum(price: Column) -> Column:
    """Return the exact sum of the non-null prices, or null if there are none."""
    return cents_to_euros(cents_sum(price))


def money_mean(price: Column) -> Column:
    """Return the exact mean of the non-null prices to the cent, rounding half away from zero."""
    return mean_of_cents(cents_sum(price), F.count(cents(price)))


def mean_of_cents(total: Column, count: Column) -> Column:
    """Return the mean in euros of ``count`` prices summing to ``total`` cents; null if count is 0.

    Decimal division rounds its quotient, and double rounding can be off by a cent. To avoid that,
    add half the divisor and use integer division.
    """
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    return F.when(
        count > 0, F.call_function("div", total * 2 + rounding_offset, count * 2) / 100
    )
