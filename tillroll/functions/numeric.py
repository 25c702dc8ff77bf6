"""Column helpers for money and ratio arithmetic.

Money and ratios are decimals, so ``round`` is exact and rounds half away from zero.
Sums are cast back to ``decimal(18,2)`` before a division so the quotient keeps enough scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.schemas import MONEY, RATE


def r2(col: Column) -> Column:
    """Round to cents, half away from zero, as ``decimal(18,2)``."""
    return F.round(col, 2).cast(MONEY)


def r4(col: Column) -> Column:
    """Round to four places, half away from zero, as ``decimal(18,4)``."""
    return F.round(col, 4).cast(RATE)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is 0. Nulls stay null."""
    return F.when(den == 0, F.lit(0)).otherwise(F.try_divide(num, den))


def clamp(col: Column, low: float, high: float) -> Column:
    """Bound a value to ``[low, high]``. A null stays null (``greatest`` would give the bound)."""
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(col, F.lit(float(low))), F.lit(float(high))))


def money_sum(col: Column) -> Column:
    """Decimal sum narrowed back to money."""
    return F.sum(col).cast(MONEY)


def is_finite(col: Column) -> Column:
    """True for a non-null, non-NaN double."""
    return col.isNotNull() & ~F.isnan(col)


# Double factors (growth, index multipliers, margins) meet money as decimals with fifteen places, so
# the product is exact and rounding to cents is a true half-away-from-zero on the decimal value.
FACTOR = DecimalType(19, 15)


def scale_money(money: Column, factor: Column) -> Column:
    """r2(money x factor), with the double factor taken to fifteen decimal places first."""
    return r2(money.cast(MONEY) * factor.cast(FACTOR))


def double_to_money(value: Column) -> Column:
    """A double amount rounded half away from zero to cents (via its ten-place decimal)."""
    return r2(value.cast(DecimalType(28, 10)))
