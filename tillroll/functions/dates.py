"""Calendar column helpers: ISO weekdays, nth weekdays of a month, Easter, fiscal 4-4-5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last fiscal week of each of the 12 periods of a 4-4-5 year (52 weeks; ISO week 53 folds into 52).
FISCAL_PERIOD_END_WEEKS = [4, 8, 13, 17, 21, 26, 30, 34, 39, 43, 47, 52]

_DAY_ABBREV = {1: "Mon", 2: "Tue", 3: "Wed", 4: "Thu", 5: "Fri", 6: "Sat", 7: "Sun"}


def iso_weekday(d: Column) -> Column:
    """1 = Monday .. 7 = Sunday (Spark's ``dayofweek`` starts on Sunday, ``weekday`` at 0)."""
    return (F.weekday(d) + 1).cast("int")


def nth_weekday(year: Column, month: int, iso_day: int, n: int) -> Column:
    """The n-th given weekday (1 = Monday) of a month."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    return F.date_add(F.next_day(F.date_sub(first, 1), _DAY_ABBREV[iso_day]), 7 * (n - 1))


def last_weekday(year: Column, month: int, iso_day: int) -> Column:
    """The last given weekday (1 = Monday) of a month."""
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.next_day(F.date_sub(last, 7), _DAY_ABBREV[iso_day])


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday by the anonymous (Meeus/Jones/Butcher) computus."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100)
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4)
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    s = h + l_ - 7 * m + 114
    return F.make_date(y, F.floor(s / 31).cast("int"), (F.pmod(s, F.lit(31)) + 1).cast("int"))


def fiscal_week(d: Column) -> Column:
    """ISO week number, with week 53 folded into week 52."""
    return F.least(F.weekofyear(d), F.lit(52)).cast("int")


def fiscal_period(week: Column) -> Column:
    """4-4-5 period (1..12) of a fiscal week."""
    period = F.lit(1)
    for end in FISCAL_PERIOD_END_WEEKS[:-1]:
        period = period + F.when(week > end, 1).otherwise(0)
    return period.cast("int")


def iso_week_year(d: Column) -> Column:
    """The ISO week-based year: the calendar year of the Thursday of the date's ISO week."""
    return F.year(F.date_add(d, F.lit(4) - iso_weekday(d))).cast("int")
