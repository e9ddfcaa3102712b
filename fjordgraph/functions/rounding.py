"""The two decimal roundings the weather data needs, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_exact(value: Column, decimals: int) -> Column:
    """Round the exact binary value of a double to ``decimals`` places, ties to even.

    This is Python's ``round(x, n)``. ``format_number`` with a plain pattern uses
    ``DecimalFormat``, which rounds the exact binary value half-even; Spark's
    ``round`` and ``bround`` round the shortest decimal text instead, which differs
    on values such as 0.15.
    """
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", value, F.lit(pattern)).cast("double")


def format_fixed(value: Column, decimals: int) -> Column:
    """Text of a double with exactly ``decimals`` places, like ``f"{x:.{n}f}"``."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", value, F.lit(pattern))


def round_tenths_half_away(value: Column) -> Column:
    """``n / 10`` where ``n`` is ``value * 10`` rounded to an integer, halves away from zero."""
    return F.round(value * F.lit(10.0), 0) / F.lit(10.0)
