"""Exact arithmetic for the upper control limit: the mean plus k population standard deviations.

With n amounts, their sum S and their sum of squares Q, the limit is (S + k * sqrt(nQ - S^2)) / n.
Amounts are integers, so the limit is often exactly an integer, where floating-point error in either
direction could flip a verdict. These expressions therefore use 38-digit integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.schemas import MAX_AMOUNT


def square(value: Column) -> Column:
    """Square a 64-bit integer as a decimal to avoid overflow in the result or in a sum of squares."""
    decimal_value = value.cast("decimal(19,0)")
    return decimal_value * decimal_value


def _scaled_variance(count: Column, total: Column, sum_squares: Column) -> Column:
    """Return nQ - S^2, which is n^2 times the population variance."""
    return count * sum_squares - square(total)


def exceeds_limit(
    amount: Column, count: Column, total: Column, sum_squares: Column, factor: int
) -> Column:
    """Check whether ``amount`` is strictly above the exact control limit."""
    excess = count * amount - total
    return (excess > 0) & (
        square(excess) > _scaled_variance(count, total, sum_squares) * factor**2
    )


def floored_limit(
    count: Column, total: Column, sum_squares: Column, factor: int
) -> Column:
    """Return the exact control limit, rounded down and capped at ``MAX_AMOUNT``."""
    radicand = _scaled_variance(count, total, sum_squares) * factor**2
    rounded_root = F.round(F.sqrt(radicand)).cast("long")
    numerator = total + F.when(
        square(rounded_root) > radicand, rounded_root - 1
    ).otherwise(rounded_root)
    limit = F.call_function("div", numerator - F.pmod(numerator, count), count)
    return F.least(limit, F.lit(MAX_AMOUNT)).cast("int")
