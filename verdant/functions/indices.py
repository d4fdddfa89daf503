"""Spectral indices as column expressions, each with its valid range.

Indices are computed per observation in double precision, before any temporal
reduction. A zero denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def ndvi(b8a: str | Column = "b8a", b04: str | Column = "b04") -> Column:
    """(B8A - B04) / (B8A + B04)."""
    n, r = _c(b8a).cast("double"), _c(b04).cast("double")
    return _ratio(n - r, n + r)


def evi(b02: str | Column = "b02", b04: str | Column = "b04", b8a: str | Column = "b8a") -> Column:
    """2.5 (n - r) / (n + 6 r - 7.5 b + 1) on reflectance (DN / 10000)."""
    n, r, b = _c(b8a), _c(b04), _c(b02)
    # Scaled to whole numbers, a zero denominator is exactly zero.
    scaled = 2 * n + 12 * r - 15 * b + 20000
    return _ratio(5.0 * (n - r), scaled)


def psri2(b03: str | Column = "b03", b05: str | Column = "b05", b07: str | Column = "b07") -> Column:
    """(B05 - B03) / B07."""
    return _ratio((_c(b05) - _c(b03)).cast("double"), _c(b07).cast("double"))


# Extension point: (name, expression, inclusive valid range).
INDICES = (
    ("ndvi", ndvi, (-1.0, 1.0)),
    ("evi", evi, (-1.0, 1.0)),
    ("psri2", psri2, (-1.0, 4.0)),
)


def in_range(value: Column, lo: float, hi: float) -> Column:
    """The value if lo <= v <= hi, else NULL."""
    return F.when(value.between(lo, hi), value)
