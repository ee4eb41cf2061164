"""Ratios with explicit rules for a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_with_infinity(num: Column, den: Column) -> Column:
    """``num / den`` with IEEE rules at zero: +/-infinity for a non-zero numerator, null for 0/0.

    Spark's ``/`` raises under ANSI mode and ``try_divide`` gives null, so the infinity
    of a float division is produced explicitly. Null in either operand gives null.
    """
    inf = F.lit(float("inf"))
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num.cast("double") / den)
        .when(num > 0, inf)
        .when(num < 0, -inf)
        .otherwise(F.lit(None).cast("double"))
    )


def capped_ratio(num: Column, den: float, cap: float = 1.0) -> Column:
    """``min(num / den, cap)`` that keeps null as null (``least`` would turn null into the cap)."""
    r = num.cast("double") / F.lit(float(den))
    return F.when(r > cap, F.lit(float(cap))).otherwise(r)
