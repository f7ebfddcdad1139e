"""Ratios and means computed with exact decimal arithmetic.

Rankings compare rates to two decimal places, so the last digit must not depend on floating-point
error or on Spark's summation order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.columns import ColumnOrName, as_column

# Doubles of at least this magnitude have no fractional part to round, so they are summed directly.
_INTEGRAL_THRESHOLD = 1e16


def _divide_and_round(numerator: Column, denominator: Column) -> Column:
    divisor = F.nullif(F.abs(denominator) * 2, F.lit(0))
    hundredths = F.call_function(
        "div", F.abs(numerator) * 200 + F.abs(denominator), divisor
    )
    return (
        F.when((numerator < 0) != (denominator < 0), -hundredths).otherwise(hundredths)
        / 100
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers, rounding half away from zero to two decimal places.

    Returns null if the denominator is zero.
    """
    return _divide_and_round(
        *(as_column(col).cast("decimal(20,0)") for col in (numerator, denominator))
    )


def percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimal places."""
    return _divide_and_round(as_column(count) * 100, as_column(total))


def exact_mean(score: ColumnOrName) -> Column:
    """Aggregate scores into their mean, rounded half away from zero to two decimal places.

    Scores must be finite or null.
    """
    score, count = as_column(score), F.nullif(F.count(score), F.lit(0))
    decimal_sum = sum_or_zero(
        F.when(F.abs(score) < _INTEGRAL_THRESHOLD, score.cast("decimal(28,12)"))
    )
    half_hundredths = F.call_function(
        "div", F.abs(decimal_sum), count * F.lit(Decimal("0.005"))
    )
    hundredths = F.shiftright(half_hundredths + 1, 1)
    large_value_sum = sum_or_zero(F.when(F.abs(score) >= _INTEGRAL_THRESHOLD, score))
    return (
        F.when(decimal_sum < 0, -hundredths).otherwise(hundredths) / 100
        + large_value_sum / count
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def non_negative_or_null(count: ColumnOrName) -> Column:
    """Replace negative counts, which are invalid, with null."""
    count = as_column(count)
    return F.when(count >= 0, count)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate values into their sum, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
