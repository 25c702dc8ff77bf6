"""Reproducible random draws keyed by row content.

A draw is a pure function of (seed, purpose, key columns): the md5 of those values joined by
``|``. Two 52-bit uniforms come from the first and second 13 hex digits of the digest. Because
nothing depends on row order or partitioning, a re-run, a retry after a lost executor, or a run
over a different split of the input gives the same values. The same recipe is easy to repeat in
SQL engines with ``md5`` and a hex parse, which the tests use as an independent check.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO52 = float(2 ** 52)


def _digest(seed: int, purpose: str, keys: list[Column | str]) -> Column:
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    return F.md5(F.concat_ws("|", *parts))


def _unit(hex13: Column) -> Column:
    return (F.conv(hex13, 16, 10).cast("double") + F.lit(0.5)) / F.lit(_TWO52)


def uniform(seed: int, purpose: str, keys: list[Column | str]) -> Column:
    """A uniform draw in (0, 1) from the row's key. Null keys must be filtered out first."""
    return _unit(F.substring(_digest(seed, purpose, keys), 1, 13))


def uniform_pair(seed: int, purpose: str, keys: list[Column | str]) -> tuple[Column, Column]:
    """Two independent uniforms in (0, 1) from one digest."""
    d = _digest(seed, purpose, keys)
    return _unit(F.substring(d, 1, 13)), _unit(F.substring(d, 14, 13))


def standard_normal(seed: int, purpose: str, keys: list[Column | str]) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1, u2 = uniform_pair(seed, purpose, keys)
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_between(seed: int, purpose: str, keys: list[Column | str],
                    low: float | Column, high: float | Column) -> Column:
    """A uniform draw in (low, high)."""
    lo = low if isinstance(low, Column) else F.lit(float(low))
    hi = high if isinstance(high, Column) else F.lit(float(high))
    return lo + (hi - lo) * uniform(seed, purpose, keys)
