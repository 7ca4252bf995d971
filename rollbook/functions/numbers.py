"""Decimal arithmetic for ratios that cannot tolerate floating-point error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide

_COUNT_TYPE = "decimal(19,0)"


def decimal_literal(value: float) -> Column:
    """Return a decimal literal of ``value`` as configured, not its binary approximation."""
    return lit(Decimal(str(value)))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers as decimals so rounding is safe; return null if ``denominator`` is 0."""
    return try_divide(numerator.cast(_COUNT_TYPE), denominator.cast(_COUNT_TYPE))


def meets_ratio_threshold(
    numerator: Column, denominator: Column, threshold: float
) -> Column:
    """Check ``numerator / denominator >= threshold`` exactly, assuming a positive denominator."""
    return numerator.cast(_COUNT_TYPE) >= denominator.cast(
        _COUNT_TYPE
    ) * decimal_literal(threshold)
