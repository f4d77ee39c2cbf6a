"""Exact arithmetic on money.

Amounts are summed as decimals, so results do not depend on partitioning. Spark's `avg` rounds
a decimal mean to six places, and rounding that to cents would cause double rounding, so means
are always computed from a sum and a count.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceloom.schemas import MONEY, PERCENT


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, divisor)


def mean_of(total: Column, count: Column) -> Column:
    """Return the unrounded mean as a double; null if there are no rows.

    Dividing whole cents ensures that equal means produce identical doubles.
    """
    return F.try_divide((total * 100).cast("double"), count * 100)


def rounded_mean_of(total: Column, count: Column) -> Column:
    """Round the exact mean once to cents, half away from zero; null if there are no rows."""
    return _rounded_ratio(total, count).cast(MONEY)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change, rounded to two decimals; null if `previous` is null or 0."""
    return _rounded_ratio((current - previous) * 100, previous).cast(PERCENT)


def exact_mean_sort_key(total: Column, count: Column) -> Column:
    """Build a sort key that orders groups by their exact mean, preserving ties.

    The means of two large groups can differ by less than double precision. The key is the mean
    in cents, computed by long division to 36 places, which separates any two distinct means.
    """
    quotients = []
    remainder = (total * 100).cast("decimal(38,0)")
    for _ in range(3):
        quotients.append(integer_divide(remainder, count))
        remainder = (remainder % count).cast("decimal(18,0)") * 10**18
    return F.struct(*quotients)


def _rounded_ratio(dividend: Column, divisor: Column) -> Column:
    """Truncate the exact quotient to three decimal places, then round it to two."""
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal("0.001")))
    return F.round(F.try_divide(dividend - remainder, divisor), 2)
