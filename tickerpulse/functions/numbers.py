"""Rounding that agrees with rounding the exact binary value of a double.

Spark's ``round`` and ``bround`` first turn the double into its shortest
decimal string, so 0.57655 (stored as slightly above or below) may round the
other way. ``round_exact`` decides on the exact value: it scales by 10^places,
and when the scaled double sits exactly on .5 it recovers the rounding error
of the multiplication with Dekker's split to see which side the exact value
lies on; an exact tie goes to the even neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, Dekker's splitting constant for doubles


def round_exact(c, places: int = 4) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** places)
    p = x * F.lit(scale)
    f = F.floor(p).cast("double")
    frac = p - f
    split = x * F.lit(_SPLIT)
    hi = split - (split - x)
    err = (hi * F.lit(scale) - p) + (x - hi) * F.lit(scale)
    up = f + F.lit(1.0)
    even = F.when(F.pmod(f, F.lit(2.0)) == 0, f).otherwise(up)
    tie = F.when(err > 0, up).when(err < 0, f).otherwise(even)
    rounded = F.when(frac > 0.5, up).when(frac < 0.5, f).otherwise(tie)
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(F.isnan(x) | (F.abs(x) > F.lit(1e15)), x) \
        .otherwise(rounded / F.lit(scale))
