"""Exact arithmetic that avoids floating-point error in rounding and comparisons."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullifzero, when

Number = int | float | Decimal

_INTEGRAL_DECIMAL_TYPE = "decimal(38,0)"


def as_decimal(value: Number) -> Decimal:
    """Convert a number to ``Decimal`` via its string form, so that ``0.6`` is exactly six tenths."""
    return Decimal(str(value))


def to_minor_units(amount: Column, scale: int) -> Column:
    """Convert an amount with at most ``scale`` decimal places to an integer number of minor units."""
    return (amount * 10**scale).cast(_INTEGRAL_DECIMAL_TYPE)


def divide_truncated(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division, truncating towards zero. Return null on division by zero."""
    return call_function("div", numerator, nullifzero(lit(denominator)))


def divide_half_up(numerator: Column, denominator: Column | int) -> Column:
    """Divide by a non-negative denominator and round to the nearest integer, with ties away from zero."""
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return divide_truncated(2 * numerator + rounding_offset, 2 * denominator)


def from_hundredths(hundredths: Column, precision: int) -> Column:
    """Convert an integer number of hundredths to a decimal with scale 2."""
    return (hundredths * lit(Decimal("0.01"))).cast(f"decimal({precision},2)")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimals, or null if ``total`` is 0."""
    return from_hundredths(divide_half_up(part * 10_000, total), precision=5)


def compare_product(
    factor: Number, amount: Column, bound: Column, scale: int
) -> Column:
    """Return a value with the sign of ``factor * amount - bound``, for decimals of the given ``scale``.

    Spark reduces the scale when multiplying high-precision decimals, so both sides are converted to integers.
    """
    ratio = Fraction(as_decimal(factor))
    bound = bound.cast(f"decimal(38,{scale})")
    return (
        to_minor_units(amount, scale) * ratio.numerator
        - to_minor_units(bound, scale) * ratio.denominator
    )
