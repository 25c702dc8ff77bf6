"""Calendar rules against plain-Python statements of the same rules, over two centuries."""

from __future__ import annotations

import datetime as dt

from dateutil.easter import easter

from tillroll.operators.calendar import fiscal_445, tag_holidays

YEARS = list(range(1950, 2101))
PERIOD_ENDS = [4, 8, 13, 17, 21, 26, 30, 34, 39, 43, 47, 52]


def _nth(year, month, iso_day, n):
    days = [dt.date(year, month, d) for d in range(1, 32) if _valid(year, month, d)]
    return [d for d in days if d.isoweekday() == iso_day][n - 1]


def _last(year, month, iso_day):
    days = [dt.date(year, month, d) for d in range(1, 32) if _valid(year, month, d)]
    return [d for d in days if d.isoweekday() == iso_day][-1]


def _valid(year, month, day):
    try:
        dt.date(year, month, day)
        return True
    except ValueError:
        return False


def _expected(year):
    rules = [
        ("New Year's Day", dt.date(year, 1, 1)),
        ("Super Bowl Sunday", _nth(year, 2, 7, 2)),
        ("Valentine's Day", dt.date(year, 2, 14)),
        ("Easter Sunday", easter(year)),
        ("Memorial Day", _last(year, 5, 1)),
        ("Independence Day", dt.date(year, 7, 4)),
        ("Labor Day", _nth(year, 9, 1, 1)),
        ("Halloween", dt.date(year, 10, 31)),
        ("Thanksgiving", _nth(year, 11, 4, 4)),
        ("Christmas Eve", dt.date(year, 12, 24)),
        ("Christmas Day", dt.date(year, 12, 25)),
        ("New Year's Eve", dt.date(year, 12, 31)),
    ]
    out = {}
    for name, day in rules:
        out[day] = name
    return out


def test_holidays_match_the_rules(spark):
    years = spark.createDataFrame([(y,) for y in YEARS] + [(2024,)], "year int")
    got = {r.date_key: r.holiday_name for r in tag_holidays(years).collect()}
    expected = {}
    for y in YEARS:
        expected.update(_expected(y))
    assert got == expected
    assert got[dt.date(2024, 11, 28)] == "Thanksgiving"
    assert got[dt.date(2025, 4, 20)] == "Easter Sunday"


def test_fiscal_weeks_and_periods(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(366 * 6)]
    df = spark.createDataFrame([(d,) for d in days], "date_key date")
    got = {r.date_key: (r.fiscal_week, r.fiscal_period) for r in fiscal_445(df).collect()}
    for d in days:
        week = min(d.isocalendar()[1], 52)
        period = next(i + 1 for i, end in enumerate(PERIOD_ENDS) if week <= end)
        assert got[d] == (week, period), d
    assert got[dt.date(2024, 7, 1)] == (27, 7)
    assert got[dt.date(2024, 12, 31)] == (1, 1)
