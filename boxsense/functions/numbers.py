"""Exact decimal arithmetic for rounded averages and the text of rounded numbers.

Weights are read from text with a handful of decimals, so a mean rounded on
doubles can land on either side of a tie by float error. Sums are kept in
millionths as integers instead, and a mean in hundredths is rounded half-up with
integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIONTHS = 1_000_000


def to_millionths(value: Column) -> Column:
    """A decimal reading as an exact integer count of millionths."""
    return F.round(value * F.lit(float(MILLIONTHS))).cast("long")


def mean_hundredths(sum_millionths: Column, n: Column) -> Column:
    """Half-up mean in hundredths of a non-negative sum of millionths over n items."""
    n = n.cast("long")
    return F.floor((sum_millionths * 2 + n * 10_000) / (n * 20_000)).cast("long")


def mean_hundredths_signed(sum_millionths: Column, n: Column) -> Column:
    """Half-up (away from zero) mean in hundredths for a sum of either sign."""
    n = n.cast("long")
    magnitude = F.floor((F.abs(sum_millionths) * 2 + n * 10_000) / (n * 20_000)).cast("long")
    return F.when(sum_millionths < 0, -magnitude).otherwise(magnitude)


def hundredths_to_double(h: Column) -> Column:
    return h.cast("double") / F.lit(100.0)


def hundredths_text(h: Column) -> Column:
    """Shortest decimal text of h/100 with at least one digit after the point.

    1410 -> '14.1', 1300 -> '13.0', 80 -> '0.8', 5 -> '0.05', -75 -> '-0.75'.
    """
    a = F.abs(h)
    whole = (a / 100).cast("long").cast("string")
    frac = F.pmod(a, F.lit(100))
    frac_text = (
        F.when(frac == 0, F.lit("0"))
        .when(F.pmod(frac, F.lit(10)) == 0, (frac / 10).cast("long").cast("string"))
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    )
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole, F.lit("."), frac_text)
