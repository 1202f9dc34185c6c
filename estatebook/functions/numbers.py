"""Exact decimal results with half-up rounding.

Spark's ``avg`` and decimal division round at an intermediate scale before the
final ``round``; with very many rows that double rounding can move a value
across a half-way point.  These helpers divide in integer arithmetic instead, so
the result is the exactly rounded quotient however many rows are summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    The denominator must be a positive integer count; null or zero gives null.
    The result is a decimal with ``scale`` places.
    """
    n = _col(numerator).cast("decimal(38,6)")
    d = _col(denominator).cast("decimal(38,0)")
    # floor((2|n| * 10^scale + d) / 2d), computed with an exact remainder so no
    # intermediate rounding can move the quotient.
    a = F.abs(n) * F.lit(2 * 10**scale).cast("decimal(20,0)") + d
    b = d * F.lit(2).cast("decimal(1,0)")
    magnitude = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    q = F.when(n < 0, -magnitude).otherwise(magnitude)
    value = q / F.lit(10**scale).cast("decimal(20,0)")
    return F.when(d > 0, value.cast(f"decimal(38,{scale})"))


def half_up_mean(total: Column | str, count: Column | str, scale: int) -> Column:
    """Mean from a sum and a count of non-null values, rounded half up."""
    return half_up_ratio(total, count, scale)


def money(c: Column | str) -> Column:
    """Money rounded half up to cents as ``decimal(18,2)``."""
    return F.round(_col(c), 2).cast("decimal(18,2)")


def ratio4(c: Column | str) -> Column:
    return F.round(_col(c), 4).cast("decimal(9,4)")
