"""Exact rounding helpers.

Percentages and ratios are rounded half up on exact decimals, never on
binary floating point, so that 0.15 rounds to 0.2 as a person expects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, scale: int,
                  factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half up to ``scale`` places.

    Works on whole numbers, so the value is rounded exactly once, away from
    zero.  Returns a decimal; NULL when the denominator is 0 or NULL.
    """
    top = F.abs(numerator.cast("decimal(18,0)")) * F.lit(2 * factor * 10**scale).cast("decimal(10,0)")
    bottom = F.nullif(denominator, F.lit(0)).cast("decimal(18,0)")
    twice = top + bottom
    units = (twice - twice % (bottom * 2)) / (bottom * 2)
    signed = F.when(numerator < 0, -units).otherwise(units).cast("decimal(30,0)")
    return (signed * F.lit(1).cast("decimal(1,0)") / F.lit(10**scale).cast("decimal(6,0)")).cast(f"decimal(30,{scale})")


def pct_half_up(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Percentage rounded half up, as a double."""
    return ratio_half_up(numerator, denominator, scale, factor=100).cast("double")


def whole_seconds(end: Column, start: Column) -> Column:
    """Elapsed whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    # ``%`` keeps the sign of the dividend, so this is the truncated quotient.
    return ((micros - micros % 1_000_000) / 1_000_000).cast("long")
