"""Exact money arithmetic.

Ledger money is carried as decimal(38,4).  Reported figures round half away
from zero.  Ratios are computed from the exact sums with integer arithmetic, so
the rounding of a quotient never depends on an intermediate precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,4)"


def zero() -> Column:
    """0 as decimal(38,4)."""
    return F.lit(0).cast(MONEY)


def money(col: Column) -> Column:
    """Value as decimal(38,4), rounded half away from zero."""
    return col.cast(MONEY)


def rounded(col: Column, digits: int = 2) -> Column:
    """Round a decimal half away from zero and fix the result type to decimal(38, digits)."""
    return F.round(col.cast(MONEY), digits).cast(f"decimal(38,{digits})")


def _unscaled(col: Column) -> Column:
    # decimal(38,4) -> exact integer count of 1/10000 units
    return (col.cast(MONEY) * F.lit(10_000)).cast("decimal(38,0)")


def exact_ratio(numerator: Column, denominator: Column, factor: int = 1, digits: int = 2,
                zero_as: Column | None = None) -> Column:
    """factor × numerator / denominator rounded half away from zero to ``digits``.

    Both operands may be integers or decimals with at most 4 decimals.  Null when
    the denominator is 0 (or ``zero_as`` when given).
    """
    n = _unscaled(numerator) * F.lit(factor * 10 ** digits)
    d = F.nullif(_unscaled(denominator), F.lit(0).cast("decimal(38,0)"))
    # round half away from zero on magnitudes: floor((2|n| + |d|) / (2|d|)),
    # with the floor done by exact decimal remainder, not by a rounded quotient
    top = F.abs(n) * F.lit(2) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    q = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when((F.signum(n) * F.signum(d)) < 0, -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(10 ** digits)).cast(f"decimal(38,{digits})")
    fallback = zero_as if zero_as is not None else F.lit(None).cast(f"decimal(38,{digits})")
    return F.when(d.isNull(), fallback).otherwise(value)


def ratio_double(numerator: Column, denominator: Column, factor: float = 1.0) -> Column:
    """Unrounded quotient as double, null when the denominator is 0."""
    return F.lit(factor) * numerator.cast("double") / F.nullif(denominator.cast("double"), F.lit(0.0))
