"""Exact decimal arithmetic with SQL rounding (ties away from zero).

Spark's ``avg`` over ``decimal(10,2)`` rounds the quotient to six places before
any later ``round``; with large groups that can land a cent off.  These
helpers keep sums exact and divide once, in integer units, so a mean is the
exact rational rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL = "decimal(38,0)"


def div_round(num: Column, den: Column) -> Column:
    """Nearest integer to ``num / den`` (integral decimals, ``den > 0``), ties away from zero."""
    a = F.abs(num).cast(INTEGRAL) * F.lit(2) + den.cast(INTEGRAL)
    b = den.cast(INTEGRAL) * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast(INTEGRAL)
    return F.when(num < 0, -q).otherwise(q)


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` is an exact decimal sum whose scale is at most ``scale``;
    ``count`` the number of summed values.  NULL when ``count`` is 0.
    """
    units = (total * F.lit(10**scale)).cast(INTEGRAL)
    q = div_round(units, count)
    value = (q / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    return F.when(count > 0, value)


def round_half_away(value: Column, scale: int) -> Column:
    """``round`` for doubles and decimals: Spark rounds ties away from zero."""
    return F.round(value, scale)


def money(value: Column) -> Column:
    return value.cast("decimal(10,2)")


def rate(value: Column) -> Column:
    return value.cast("decimal(10,4)")
