"""Exact ratio and rounding helpers.

Rates are rounded half-up on integers rather than on floating point values, so
that a ratio such as 1/8 = 0.125 always rounds to 0.13 and results do not
depend on how an engine rounds a binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lanelens.functions.columns import as_column

RATE_TYPE = DecimalType(18, 2)


def half_up_hundredths(numerator, denominator, scale: int = 1) -> Column:
    """floor(scale * numerator / denominator * 100 + 1/2) for non-negative counts; null when denominator <= 0.

    The quotient is computed as ``(200 * scale * num + den) / (2 * den)``; both
    operands stay below 2**53 for any realistic count, so the double division
    is exact enough that ``floor`` lands on the right integer.
    """
    num = as_column(numerator).cast("long")
    den = as_column(denominator).cast("long")
    q = F.floor((num * F.lit(200 * scale) + den) / (den * F.lit(2)))
    return F.when(den > 0, q)


def rate_pct(numerator, denominator) -> Column:
    """numerator * 100 / denominator rounded half-up to 2 places as DECIMAL(18,2); null when denominator is 0."""
    cents = half_up_hundredths(numerator, denominator, scale=100)
    return (cents.cast(DecimalType(20, 0)) / F.lit(100)).cast(RATE_TYPE)


def share_2dp(numerator, denominator) -> Column:
    """numerator / denominator rounded half-up to 2 places as DOUBLE; null when denominator is 0."""
    return half_up_hundredths(numerator, denominator).cast("double") / F.lit(100.0)


def ratio_or(numerator, denominator, fallback=None) -> Column:
    """numerator / denominator as DOUBLE, ``fallback`` (default null) when the denominator is 0 or null."""
    num = as_column(numerator).cast("double")
    den = as_column(denominator).cast("double")
    value = F.try_divide(num, den)
    out = F.when(den != 0, value)
    return out if fallback is None else F.coalesce(out, F.lit(fallback).cast("double"))
