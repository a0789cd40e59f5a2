"""Exact half-up percentages.

Rates on the dashboards are ``100 * n / d`` rounded half away from zero to a
fixed number of places, and 0 when the divisor is 0.  Rounding a double gives
28.7 for 23/80 where the exact answer is 28.75 -> 28.8, so the rounding is done
on integers: ``(2 * n * 100 * 10^k + d) div (2 * d)`` is the half-up quotient
for non-negative counts.  The division runs on decimals so it stays exact for
any count a table can hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integers a and positive b, exactly."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("long")


def half_up_ratio(n, d, multiplier: int) -> Column:
    """round_half_up(multiplier * n / d) as a long; NULL when d is 0."""
    n, d = _col(n).cast("long"), _col(d).cast("long")
    q = _exact_floor_div(F.lit(2 * multiplier) * n.cast("decimal(38,0)") + d, F.lit(2) * d)
    return F.when(d != 0, q)


def pct(n, d, places: int) -> Column:
    """100*n/d rounded half up to ``places`` decimals, as a double; 0 when d is 0."""
    scale = 10 ** places
    q = half_up_ratio(n, d, 100 * scale)
    return F.coalesce(q.cast("double") / F.lit(float(scale)), F.lit(0.0))


def pct_int(n, d) -> Column:
    """100*n/d rounded half up to a whole number, as an int; 0 when d is 0."""
    return F.coalesce(half_up_ratio(n, d, 100).cast("int"), F.lit(0))


def round_mean_int(total, count) -> Column:
    """total/count rounded half up to a whole number, as an int; 0 when count is 0."""
    return F.coalesce(half_up_ratio(total, count, 1).cast("int"), F.lit(0))


def div_round(n, d, places: int) -> Column:
    """n/d rounded half up to ``places`` decimals, as a double; 0 when d is 0."""
    scale = 10 ** places
    q = half_up_ratio(n, d, scale)
    return F.coalesce(q.cast("double") / F.lit(float(scale)), F.lit(0.0))


def ratio_sort_key(n, d, digits: int = 24) -> Column:
    """floor(n * 10^digits / d) as an exact decimal, for ordering by the ratio n/d.

    Equal fractions get equal keys and, for 0 <= n <= d < 10^12, different
    fractions get different keys in the same order (they differ by at least
    1/d^2 > 10^-24) and n * 10^24 still fits 38 digits; a double ratio gives
    no such guarantee once counts pass 2^26.
    NULL when d is 0.
    """
    n, d = _col(n).cast("decimal(38,0)"), _col(d).cast("decimal(38,0)")
    scaled = n * F.lit(str(10 ** digits)).cast("decimal(38,0)")
    return F.when(d != 0, ((scaled - F.pmod(scaled, d)) / d).cast("decimal(38,0)"))
