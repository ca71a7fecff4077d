"""Numeric helpers: half-up rounding and clamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals, as a double.

    The scaled binary value is rounded (``floor(|x| * 10^k + 0.5)``), so a
    stored 0.5095 -- a binary value just below the tie -- gives 0.509, as in
    DuckDB and Python, whereas ``round`` would round its decimal text to 0.510.
    """
    v = x.cast("double")
    scale = 10.0 ** digits
    r = F.floor(F.abs(v) * scale + 0.5) / scale
    return F.when(v < 0, -r).otherwise(r)


def clamp(x: Column, lo, hi) -> Column:
    """Limit ``x`` to [lo, hi]; null stays null."""
    return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def pct(part: Column, total: Column, digits: int = 1) -> Column:
    """``part / total * 100`` rounded half up; null when total is 0."""
    return round_half_up(F.try_divide(part.cast("double") * 100.0, total.cast("double")), digits)
