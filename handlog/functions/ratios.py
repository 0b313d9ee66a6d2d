"""Exact decimal rounding of integer ratios.

Rounding a double is engine-dependent (57/800 is 0.07125 exactly, but its
double is slightly below), so ratios of integer counts are rounded with integer
arithmetic: round(n / d, 4) half away from zero = sign * ((20000*|n| + |d|) div (2*|d|)) / 1e4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rounded_quotient(n: Column | str, d: Column | str, places: int = 4) -> Column:
    """n / d rounded half away from zero to ``places`` decimals; NULL when d is 0 or NULL."""
    n, d = _c(n).cast("long"), _c(d).cast("long")
    scale = 10**places
    # 64-bit sums times the scale need up to 24 digits; whole decimals keep them all.
    top = F.abs(n.cast("decimal(19,0)")) * F.lit(2 * scale).cast("decimal(6,0)") + F.abs(d.cast("decimal(19,0)"))
    bottom = F.abs(d.cast("decimal(19,0)")) * F.lit(2).cast("decimal(1,0)")
    steps = F.when(d != 0, (top - top % bottom) / bottom).cast("double")
    return F.when(d != 0, F.signum(n) * F.signum(d) * steps / F.lit(float(scale)))


def capped_ratio(n: Column | str, d: Column | str, places: int = 4) -> Column:
    """0 when d = 0, else the lesser of 1 and n / d rounded half-up to ``places``.

    The zero test comes first: a NULL quotient must never turn into the cap."""
    d = _c(d)
    return (
        F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0.0))
        .otherwise(F.least(F.lit(1.0), rounded_quotient(n, d, places)))
        .cast("double")
    )
