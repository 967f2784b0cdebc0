"""Exact means and half-up rounding.

Report means are computed from exact sums (decimal money, whole seconds) so that
a result does not depend on the order in which a cluster adds up rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as one correctly rounded double division."""
    return numerator.cast("double") / denominator.cast("double")


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero to ``places``.

    Both arguments are whole numbers and the denominator is positive. The
    rounding happens once, in integer arithmetic on ``decimal(38,0)``, so no
    intermediate double can tip a value across a half.
    """
    scale = 10**places
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    magnitude = F.abs(n) * F.lit(2 * scale) + d
    twice = d * F.lit(2)
    # Remove the remainder first so that the decimal division is exact; a plain
    # floor of the quotient could be tipped by the division's own rounding.
    quotient = ((magnitude - magnitude % twice) / twice).cast("decimal(38,0)")
    signed = F.when(n < 0, -quotient).otherwise(quotient)
    return signed.cast("double") / F.lit(float(scale))
