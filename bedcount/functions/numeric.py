"""Percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator to two decimals, halves away from zero.

    Rounded from the exact ratio with integer arithmetic, so no binary
    rounding error can move a value across a half.  Null when the denominator
    is 0 or null.  Integer inputs only (counts and bed totals).
    """
    n = numerator.cast("long") * F.lit(10_000)
    d = denominator.cast("long")
    abs_n, abs_d = F.abs(n), F.abs(d)
    remainder = F.pmod(abs_n, abs_d)
    quotient = (abs_n - remainder) / abs_d
    rounded = quotient + F.when(remainder * 2 >= abs_d, 1).otherwise(0)
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    return F.when((d != 0) & n.isNotNull(), signed.cast("double") / F.lit(100.0) + F.lit(0.0))
