"""Ratios that are exact for equal fractions and null for a zero or null divisor.

Rankings compare ratios, so equal fractions must give bit-identical doubles:
30/40 has to equal 90/120 and 0.3/0.4 has to equal 0.9/1.2. Decimal operands are
therefore scaled to integers (``10**scale``), cast to double -- exact below
2**53 -- and divided once, which rounds the true quotient correctly. Dividing by
zero gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SCALE = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_exact_double(value: Column, scale: int) -> Column:
    if scale == 0:
        return value.cast("double")
    return (value * F.lit(10**scale)).cast("double")


def exact_ratio(numerator: Column | str, denominator: Column | str,
                scale: int = DEFAULT_SCALE) -> Column:
    """numerator / denominator for decimal or integer sums with ``scale`` digits.

    Null when either side is null or the denominator is 0.
    """
    return F.try_divide(_as_exact_double(_col(numerator), scale),
                        _as_exact_double(_col(denominator), scale))


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole for counts; null when either is null or whole is 0.

    The multiplication happens before the single division, so the result is the
    correctly rounded value of the exact fraction.
    """
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))


def share(part: Column | str, other: Column | str, scale: int = DEFAULT_SCALE) -> Column:
    """part / (part + other) as a 0-1 fraction; null if either is null or the sum is 0."""
    p = _col(part)
    return exact_ratio(p, p + _col(other), scale)
