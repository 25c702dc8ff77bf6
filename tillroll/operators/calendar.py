"""Retail calendar: weekdays, holidays, benefit window, fiscal 4-4-5 weeks and periods, and the
date windows the daily and backfill runs select.

Calendars are built at date grain (a few thousand rows for a decade), then joined to facts on
``date_key``. Date lists made with ``explode(sequence(...))`` start as one partition; they are
tiny, and facts are never repartitioned to match them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import (easter_sunday, fiscal_period, fiscal_week, iso_week_year,
                                      iso_weekday, last_weekday, nth_weekday)
from tillroll.functions.numeric import money_sum
from tillroll.sources.tables import read_table

# The retail holiday rules, in priority order: a later rule's name wins when two share a date.
# (name, kind, month, day or weekday, n); kind "fixed" uses the day of month, "nth" the n-th
# ISO weekday, "last" the last ISO weekday, "easter" the Gregorian computus.
HOLIDAY_RULES = [
    ("New Year's Day", "fixed", 1, 1, 0),
    ("Super Bowl Sunday", "nth", 2, 7, 2),
    ("Valentine's Day", "fixed", 2, 14, 0),
    ("Easter Sunday", "easter", 0, 0, 0),
    ("Memorial Day", "last", 5, 1, 0),
    ("Independence Day", "fixed", 7, 4, 0),
    ("Labor Day", "nth", 9, 1, 1),
    ("Halloween", "fixed", 10, 31, 0),
    ("Thanksgiving", "nth", 11, 4, 4),
    ("Christmas Eve", "fixed", 12, 24, 0),
    ("Christmas Day", "fixed", 12, 25, 0),
    ("New Year's Eve", "fixed", 12, 31, 0),
]

DEFAULT_BACKFILL_END = "2025-12-31"
DEFAULT_BACKFILL_DAYS = 184


def _rule_date(year: Column, kind: str, month: int, day: int, n: int) -> Column:
    if kind == "fixed":
        return F.make_date(year, F.lit(month), F.lit(day))
    if kind == "nth":
        return nth_weekday(year, month, day, n)
    if kind == "last":
        return last_weekday(year, month, day)
    if kind == "easter":
        return easter_sunday(year)
    raise ValueError(f"unknown holiday rule kind {kind}")


def tag_holidays(years: DataFrame, rules: list[tuple] | None = None,
                 year_col: str = "year") -> DataFrame:
    """One row per holiday date falling in the given years: ``date_key, holiday_name``.

    Every rule becomes one element of an array per year, so no join is needed; collisions keep
    the name of the highest-priority (latest listed) rule.
    """
    rules = rules or HOLIDAY_RULES
    y = F.col("_y")
    entries = F.array(*[
        F.struct(_rule_date(y, kind, month, day, n).alias("date_key"),
                 F.lit(priority).alias("priority"), F.lit(name).alias("holiday_name"))
        for priority, (name, kind, month, day, n) in enumerate(rules)])
    exploded = years.select(F.col(year_col).cast("int").alias("_y")).distinct() \
        .select(F.inline(entries))
    return exploded.groupBy("date_key").agg(
        F.max_by("holiday_name", "priority").alias("holiday_name"))


def retail_calendar(dates: DataFrame, date_col: str = "date_key",
                    rules: list[tuple] | None = None) -> DataFrame:
    """Add the calendar columns to a table of distinct dates."""
    d = F.col(date_col)
    base = dates.select(d.alias("date_key")).distinct()
    holidays = tag_holidays(base.select(F.year("date_key").alias("year")), rules)
    dow = iso_weekday(F.col("date_key"))
    week = fiscal_week(F.col("date_key"))
    return base.join(holidays, "date_key", "left").select(
        "date_key",
        F.date_format("date_key", "EEEE").alias("day_of_week"),
        dow.alias("day_of_week_num"),
        (dow >= 6).alias("is_weekend"),
        F.col("holiday_name").isNotNull().alias("is_holiday"),
        "holiday_name",
        (F.dayofmonth("date_key") <= 10).alias("is_snap_window"),
        week.alias("fiscal_week"),
        fiscal_period(week).alias("fiscal_period"),
        F.month("date_key").cast("int").alias("month"),
        F.quarter("date_key").cast("int").alias("quarter"),
        F.year("date_key").cast("int").alias("year"),
    )


def date_range(spark: SparkSession, start: Column | str, end: Column | str) -> DataFrame:
    """Every date from start to end inclusive (empty when end precedes start)."""
    s = F.to_date(F.lit(start)) if isinstance(start, str) else start
    e = F.to_date(F.lit(end)) if isinstance(end, str) else end
    return spark.range(1).select(
        F.explode(F.when(s <= e, F.sequence(s, e)).otherwise(F.array())).alias("date_key"))


def detail_date_span(detail: DataFrame) -> DataFrame:
    """Every date from the first to the last ``date_key`` of a table."""
    bounds = detail.agg(F.min("date_key").alias("_lo"), F.max("date_key").alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("date_key"))


def fiscal_445(dates: DataFrame, date_col: str = "date_key") -> DataFrame:
    """Add fiscal_week (ISO week, 53 folded into 52) and its 4-4-5 fiscal_period."""
    week = fiscal_week(F.col(date_col))
    return dates.withColumns({"fiscal_week": week, "fiscal_period": fiscal_period(week)})


def reporting_dates(anchor: Column, trailing: int = 7) -> Column:
    """The daily run's dates for an anchor: the trailing days and the same date a year earlier
    (February 29 maps to February 28), as an array without repeats."""
    return F.array_union(F.sequence(F.date_sub(anchor, trailing - 1), anchor),
                         F.array(F.add_months(anchor, -12)))


def reporting_window(detail: DataFrame, anchor: str | None = None,
                     trailing: int = 7) -> DataFrame:
    """One row per required date of the anchor's run, with the detail rows stored on it.

    The anchor defaults to the latest ``date_key``. Counting is a partial aggregate per date, and
    only the requested dates' partitions are read when the detail is partitioned by date.
    """
    if anchor is None:
        anchors = detail.agg(F.max("date_key").alias("_a"))
    else:
        anchors = detail.sparkSession.range(1).select(F.to_date(F.lit(anchor)).alias("_a"))
    wanted = anchors.select(F.explode(reporting_dates(F.col("_a"), trailing)).alias("date_key"))
    counts = detail.join(F.broadcast(wanted), "date_key", "left_semi") \
        .groupBy("date_key").agg(F.count("*").alias("detail_rows"))
    return wanted.join(counts, "date_key", "left").select(
        "date_key", F.coalesce("detail_rows", F.lit(0)).cast("long").alias("detail_rows"))


def backfill_window(start: str | None = None, end: str | None = None,
                    days: int = DEFAULT_BACKFILL_DAYS) -> tuple[dt.date, dt.date]:
    """The first and last date of a backfill window, validated before any work is planned.

    ``days`` consecutive dates forward from ``start`` or back from ``end``; with neither edge the
    window ends on the default end date. Both edges, or fewer than one day, is an error.
    """
    if start is not None and end is not None:
        raise ValueError("give a start or an end date for the window, not both")
    if days < 1:
        raise ValueError(f"a window needs at least one day, not {days}")
    if start is not None:
        first = dt.date.fromisoformat(str(start))
        return first, first + dt.timedelta(days=days - 1)
    last = dt.date.fromisoformat(str(end if end is not None else DEFAULT_BACKFILL_END))
    return last - dt.timedelta(days=days - 1), last


def slice_backfill_window(facts: DataFrame, start: str | None = None, end: str | None = None,
                          days: int = DEFAULT_BACKFILL_DAYS) -> DataFrame:
    """Rows whose ``date_key`` falls in the window; a literal range, so date partitions prune."""
    first, last = backfill_window(start, end, days)
    return facts.where(F.col("date_key").between(F.lit(first), F.lit(last)))


def fiscal_period_sales(current: DataFrame) -> DataFrame:
    """Net sales, transactions and trading days per store, fiscal (ISO week) year and period."""
    week = fiscal_week(F.col("date_key"))
    keyed = current.select(
        "store_id", "date_key", "net_sales", "transactions",
        iso_week_year(F.col("date_key")).alias("fiscal_year"),
        fiscal_period(week).alias("fiscal_period"))
    return keyed.groupBy("store_id", "fiscal_year", "fiscal_period").agg(
        money_sum("net_sales").alias("net_sales_total"),
        F.sum("transactions").cast("long").alias("transactions_total"),
        F.countDistinct("date_key").alias("days"))


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def run_retail_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The retail calendar over the detail's whole date span."""
    return retail_calendar(detail_date_span(read_table(spark, root, "department_sales")))


def run_tag_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Retail holidays of every year the detail covers."""
    years = read_table(spark, root, "department_sales") \
        .select(F.year("date_key").alias("year")).distinct()
    return tag_holidays(years)


def run_fiscal_445(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal week and period of every distinct detail date."""
    dates = read_table(spark, root, "department_sales").select("date_key").distinct()
    return fiscal_445(dates)


def run_reporting_window(spark: SparkSession, root: str) -> DataFrame:
    """The latest date's daily-run window with detail row counts."""
    return reporting_window(read_table(spark, root, "department_sales"))


def run_slice_backfill_window(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows of the default backfill window (184 days ending 2025-12-31)."""
    detail = read_table(spark, root, "department_sales")
    return slice_backfill_window(detail).select(
        "date_key", "store_id", "department_id", "net_sales", "loaded_at")


def run_fiscal_period_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store sales per fiscal year and period over the current (latest-delivery) detail."""
    from tillroll.operators.current import current_detail

    return fiscal_period_sales(current_detail(read_table(spark, root, "department_sales")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named as the tables.

_FISCAL_PERIOD_SQL = """CASE WHEN w <= 4 THEN 1 WHEN w <= 8 THEN 2 WHEN w <= 13 THEN 3
  WHEN w <= 17 THEN 4 WHEN w <= 21 THEN 5 WHEN w <= 26 THEN 6 WHEN w <= 30 THEN 7
  WHEN w <= 34 THEN 8 WHEN w <= 39 THEN 9 WHEN w <= 43 THEN 10 WHEN w <= 47 THEN 11
  ELSE 12 END"""

_HOLIDAYS_SQL = """
yrs AS (SELECT DISTINCT year(date_key) AS y FROM department_sales),
nth AS (SELECT y, m, iso, n,
          make_date(y, m, 1) + CAST(((iso - isodow(make_date(y, m, 1)) + 7) % 7) + 7 * (n - 1) AS INTEGER) AS d
        FROM yrs, (VALUES (2, 7, 2), (9, 1, 1), (11, 4, 4)) t(m, iso, n)),
eas AS (SELECT y, a, b, c, d4, e, f, g, h, i, k, l,
               (a + 11 * h + 22 * l) // 451 AS mm FROM (
          SELECT y, a, b, c, b // 4 AS d4, b % 4 AS e, f, (b - f + 1) // 3 AS g,
                 (19 * a + b - b // 4 - (b - f + 1) // 3 + 15) % 30 AS h, c // 4 AS i, c % 4 AS k,
                 (32 + 2 * (b % 4) + 2 * (c // 4) - ((19 * a + b - b // 4 - (b - f + 1) // 3 + 15) % 30) - c % 4) % 7 AS l
          FROM (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c, (y // 100 + 8) // 25 AS f FROM yrs))),
rules AS (
  SELECT make_date(y, 1, 1) AS date_key, 0 AS pr, 'New Year''s Day' AS holiday_name FROM yrs
  UNION ALL SELECT d, 1, 'Super Bowl Sunday' FROM nth WHERE m = 2
  UNION ALL SELECT make_date(y, 2, 14), 2, 'Valentine''s Day' FROM yrs
  UNION ALL SELECT make_date(y, CAST((h + l - 7 * mm + 114) // 31 AS INTEGER),
                             CAST((h + l - 7 * mm + 114) % 31 + 1 AS INTEGER)), 3, 'Easter Sunday' FROM eas
  UNION ALL SELECT last_day(make_date(y, 5, 1)) - CAST((isodow(last_day(make_date(y, 5, 1))) - 1) AS INTEGER),
                   4, 'Memorial Day' FROM yrs
  UNION ALL SELECT make_date(y, 7, 4), 5, 'Independence Day' FROM yrs
  UNION ALL SELECT d, 6, 'Labor Day' FROM nth WHERE m = 9
  UNION ALL SELECT make_date(y, 10, 31), 7, 'Halloween' FROM yrs
  UNION ALL SELECT d, 8, 'Thanksgiving' FROM nth WHERE m = 11
  UNION ALL SELECT make_date(y, 12, 24), 9, 'Christmas Eve' FROM yrs
  UNION ALL SELECT make_date(y, 12, 25), 10, 'Christmas Day' FROM yrs
  UNION ALL SELECT make_date(y, 12, 31), 11, 'New Year''s Eve' FROM yrs),
hol AS (SELECT CAST(date_key AS DATE) AS date_key, arg_max(holiday_name, pr) AS holiday_name
        FROM rules GROUP BY 1)
"""

TAG_HOLIDAYS_SQL = "WITH " + _HOLIDAYS_SQL + "SELECT date_key, holiday_name FROM hol"

RETAIL_CALENDAR_SQL = "WITH " + _HOLIDAYS_SQL + """,
span AS (SELECT CAST(unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY)) AS DATE) AS date_key
         FROM department_sales),
c AS (SELECT s.date_key, h.holiday_name, least(week(s.date_key), 52) AS w FROM span s
      LEFT JOIN hol h USING (date_key))
SELECT date_key, dayname(date_key) AS day_of_week, CAST(isodow(date_key) AS INTEGER) AS day_of_week_num,
       isodow(date_key) >= 6 AS is_weekend, holiday_name IS NOT NULL AS is_holiday, holiday_name,
       day(date_key) <= 10 AS is_snap_window, CAST(w AS INTEGER) AS fiscal_week,
       CAST(""" + _FISCAL_PERIOD_SQL + """ AS INTEGER) AS fiscal_period,
       CAST(month(date_key) AS INTEGER) AS month, CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(year(date_key) AS INTEGER) AS year
FROM c
"""

FISCAL_445_SQL = """
SELECT date_key, CAST(w AS INTEGER) AS fiscal_week, CAST(""" + _FISCAL_PERIOD_SQL + """ AS INTEGER) AS fiscal_period
FROM (SELECT DISTINCT date_key, least(week(date_key), 52) AS w FROM department_sales)
"""

REPORTING_WINDOW_SQL = """
WITH a AS (SELECT max(date_key) AS a FROM department_sales),
d AS (SELECT CAST(unnest(generate_series(a - 6, a, INTERVAL 1 DAY)) AS DATE) AS date_key FROM a
      UNION SELECT CAST(a - INTERVAL 12 MONTH AS DATE) FROM a)
SELECT d.date_key, CAST(count(s.date_key) AS BIGINT) AS detail_rows
FROM d LEFT JOIN department_sales s USING (date_key) GROUP BY d.date_key
"""

SLICE_BACKFILL_WINDOW_SQL = """
SELECT date_key, store_id, department_id, net_sales, loaded_at FROM department_sales
WHERE date_key BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
"""

FISCAL_PERIOD_SALES_SQL = """
WITH cur AS (SELECT DISTINCT ON (date_key, store_id, department_id) *
             FROM department_sales ORDER BY date_key, store_id, department_id, loaded_at DESC),
k AS (SELECT store_id, date_key, net_sales, transactions, CAST(yearweek(date_key) // 100 AS INTEGER) AS fiscal_year,
             least(week(date_key), 52) AS w FROM cur)
SELECT store_id, fiscal_year, CAST(""" + _FISCAL_PERIOD_SQL + """ AS INTEGER) AS fiscal_period,
       CAST(sum(net_sales) AS DECIMAL(18,2)) AS net_sales_total,
       CAST(sum(transactions) AS BIGINT) AS transactions_total,
       CAST(count(DISTINCT date_key) AS BIGINT) AS days
FROM k GROUP BY ALL
"""
