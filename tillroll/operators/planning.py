"""Factor-based sales plans: the dense planning grid, its factors, and the planned P&L.

The grid is, by definition, one row per date, store and department. It is generated from the
store table's own partitions: each store row expands to its dates and then to the departments
by an equi-join on a few parts of the department list, whatever its length. Factors
are a few hundred rows and join by broadcast on equality keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_weekday
from tillroll.functions.numeric import double_to_money
from tillroll.operators.joins import checked_broadcast
from tillroll.operators.pnl import chain_parameter, derive_pnl, estimate_traffic
from tillroll.operators.promotions import join_promotions
from tillroll.schemas import DETAIL_COLUMNS
from tillroll.sources.tables import read_table

GRID_KEY = ["date_key", "store_id", "department_id"]

# Parts that the department list is dealt into; each store-day meets every part by an equi-join.
DEPARTMENT_PARTS = 8


def planning_grid(first_date, last_date, stores: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per date in [first_date, last_date] x store x department, with attributes."""
    dealt = departments.select(
        "department_id", "seasonal_profile", "base_margin_pct",
        F.pmod(F.xxhash64("department_id"), F.lit(DEPARTMENT_PARTS)).cast("int").alias("_part"))
    store_days = stores.select(
        "store_id", "trade_area_profile", "base_daily_revenue",
        F.explode(F.sequence(F.lit(first_date), F.lit(last_date))).alias("date_key"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(DEPARTMENT_PARTS - 1)))
    return store_days.withColumn("_part", parts).join(checked_broadcast(dealt), "_part").select(
        "date_key", "store_id", "department_id", "trade_area_profile", "base_daily_revenue",
        "seasonal_profile", "base_margin_pct")


def _kind(factors: DataFrame, kind: str, *cols: str) -> DataFrame:
    return checked_broadcast(factors.where(F.col("factor_kind") == kind).select(*cols))


def _required(col: str, what: str):
    return F.when(F.col(col).isNull(),
                  F.raise_error(F.concat(F.lit(f"missing {what} factor for store "),
                                         F.col("store_id").cast("string"), F.lit(" department "),
                                         F.col("department_id").cast("string"), F.lit(" on "),
                                         F.col("date_key").cast("string")))) \
        .otherwise(F.col(col)).alias(col)


def attach_plan_factors(grid: DataFrame, factors: DataFrame, departments: DataFrame) -> DataFrame:
    """Add share, season, weekday_factor, benefit, ticket_base and items to each grid row.

    A grid row without one of its factors fails the job instead of carrying a null.
    """
    share = _kind(factors, "dept_share", F.col("profile").alias("trade_area_profile"),
                  F.col("factor_key").try_cast("long").alias("department_id"),
                  F.col("factor").alias("share"))
    season = _kind(factors, "season", F.col("profile").alias("seasonal_profile"),
                   F.col("factor_key").try_cast("int").alias("_month"),
                   F.col("factor").alias("season"))
    weekday = _kind(factors, "weekday", F.col("profile").alias("trade_area_profile"),
                    F.col("factor_key").try_cast("int").alias("_dow"),
                    F.col("factor").alias("weekday_factor"))
    benefit = _kind(factors, "benefit_uplift", F.col("profile").alias("trade_area_profile"),
                    F.col("factor").alias("_uplift"))
    ticket = _kind(factors, "ticket_base", F.col("profile").alias("trade_area_profile"),
                   F.col("factor").alias("ticket_base"))
    items = checked_broadcast(departments.select(
        "department_id", F.col("items_per_transaction").alias("items")))
    rows = grid.withColumns({"_month": F.month("date_key"),
                             "_dow": iso_weekday(F.col("date_key"))})
    rows = rows.join(share, ["trade_area_profile", "department_id"], "left") \
        .join(season, ["seasonal_profile", "_month"], "left") \
        .join(weekday, ["trade_area_profile", "_dow"], "left") \
        .join(benefit, "trade_area_profile", "left") \
        .join(ticket, "trade_area_profile", "left") \
        .join(items, "department_id", "left")
    rows = rows.withColumn(
        "benefit", F.when(F.dayofmonth("date_key") <= 10, F.col("_uplift")).otherwise(
            F.when(F.col("_uplift").isNotNull(), F.lit(1.0))))
    checked = [_required(c, c) for c in
               ("share", "season", "weekday_factor", "benefit", "ticket_base", "items")]
    keep = [c for c in grid.columns]
    return rows.select(*keep, *checked)


def plan_sales(grid_with_factors: DataFrame, promos: DataFrame, growth_base: str,
               growth_rate: float) -> DataFrame:
    """The planned P&L of every grid row.

    gross = base revenue x share x season x weekday x benefit x lift x growth (doubles, rounded
    half away from zero to cents), then discount, net, cogs, margin and ratios, then traffic.
    """
    rows = join_promotions(grid_with_factors, promos)
    days = F.datediff(F.col("date_key"), F.to_date(F.lit(growth_base))).cast("double")
    growth = F.pow(F.lit(1.0 + growth_rate), days / F.lit(365.25))
    product = (F.col("base_daily_revenue").cast("double") * F.col("share") * F.col("season")
               * F.col("weekday_factor") * F.col("benefit")
               * F.col("lift_factor").cast("double") * growth)
    rows = rows.withColumn("gross_sales", double_to_money(product))
    rows = derive_pnl(rows)
    rows = estimate_traffic(rows)
    return rows.select(*DETAIL_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def _grid(spark: SparkSession, root: str) -> DataFrame:
    detail = read_table(spark, root, "department_sales")
    bounds = detail.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).first()
    return planning_grid(bounds["lo"], bounds["hi"], read_table(spark, root, "stores"),
                         read_table(spark, root, "departments"))


def run_planning_grid(spark: SparkSession, root: str) -> DataFrame:
    """The full grid over the detail's date span, every store and every department."""
    return _grid(spark, root)


def run_attach_plan_factors(spark: SparkSession, root: str) -> DataFrame:
    """The grid with every planning factor attached."""
    with_factors = attach_plan_factors(_grid(spark, root), read_table(spark, root, "plan_factors"),
                                       read_table(spark, root, "departments"))
    return with_factors.select(*GRID_KEY, "share", "season", "weekday_factor", "benefit",
                               "ticket_base", "items")


def run_plan_sales(spark: SparkSession, root: str) -> DataFrame:
    """The expected-sales plan with full P&L for the detail's date span."""
    factors = read_table(spark, root, "plan_factors")
    base, rate = chain_parameter(factors, "growth_rate")
    with_factors = attach_plan_factors(_grid(spark, root), factors,
                                       read_table(spark, root, "departments"))
    return plan_sales(with_factors, read_table(spark, root, "promotions"), base, rate)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named as the tables.

PLANNING_GRID_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY)) AS DATE) AS date_key
           FROM department_sales)
SELECT d.date_key, s.store_id, p.department_id, s.trade_area_profile, s.base_daily_revenue,
       p.seasonal_profile, p.base_margin_pct
FROM d, stores s, departments p
"""

_FACTORS_SQL = """
d AS (SELECT CAST(unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY)) AS DATE) AS date_key
      FROM department_sales),
g AS (SELECT d.date_key, s.store_id, p.department_id, s.trade_area_profile, s.base_daily_revenue,
             p.seasonal_profile, p.base_margin_pct, p.items_per_transaction
      FROM d, stores s, departments p),
f AS (SELECT g.*, sh.factor AS share, se.factor AS season, wd.factor AS weekday_factor,
             CASE WHEN day(g.date_key) <= 10 THEN bu.factor ELSE 1.0 END AS benefit,
             tb.factor AS ticket_base, g.items_per_transaction AS items
      FROM g
      JOIN plan_factors sh ON sh.factor_kind = 'dept_share' AND sh.profile = g.trade_area_profile
           AND CAST(sh.factor_key AS BIGINT) = g.department_id
      JOIN plan_factors se ON se.factor_kind = 'season' AND se.profile = g.seasonal_profile
           AND CAST(se.factor_key AS INTEGER) = month(g.date_key)
      JOIN plan_factors wd ON wd.factor_kind = 'weekday' AND wd.profile = g.trade_area_profile
           AND CAST(wd.factor_key AS INTEGER) = isodow(g.date_key)
      JOIN plan_factors bu ON bu.factor_kind = 'benefit_uplift' AND bu.profile = g.trade_area_profile
      JOIN plan_factors tb ON tb.factor_kind = 'ticket_base' AND tb.profile = g.trade_area_profile)
"""

ATTACH_PLAN_FACTORS_SQL = "WITH " + _FACTORS_SQL + """
SELECT date_key, store_id, department_id, share, season, weekday_factor, benefit, ticket_base, items FROM f
"""

PLAN_SALES_SQL = "WITH " + _FACTORS_SQL + """,
w AS (SELECT f.*, (SELECT min(p.promo_id) FROM promotions p
                   WHERE p.department_id = f.department_id AND p.start_date <= p.end_date
                     AND p.discount_pct IS NOT NULL
                     AND f.date_key BETWEEN p.start_date AND p.end_date) AS promo_id
      FROM f),
gr AS (SELECT factor AS rate, CAST(factor_key AS DATE) AS base FROM plan_factors
       WHERE factor_kind = 'growth_rate' AND profile = 'chain'),
a AS (SELECT w.*, p.promo_id IS NOT NULL AS promo_flag, coalesce(p.discount_pct, 0) AS discount_pct,
             CAST(round(CAST(CAST(w.base_daily_revenue AS DOUBLE) * w.share * w.season * w.weekday_factor * w.benefit
                   * CAST(coalesce(p.lift_factor, 1) AS DOUBLE)
                   * pow(1 + gr.rate, (w.date_key - gr.base) / 365.25) AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)) AS gross_sales
      FROM w LEFT JOIN promotions p USING (promo_id), gr),
b AS (SELECT *, CAST(CASE WHEN promo_flag THEN round(gross_sales * discount_pct, 2) ELSE 0 END AS DECIMAL(18,2)) AS discount_amount
      FROM a),
c AS (SELECT *, CAST(gross_sales - discount_amount AS DECIMAL(18,2)) AS net_sales FROM b),
e AS (SELECT *, CAST(round(net_sales * (1 - base_margin_pct), 2) AS DECIMAL(18,2)) AS cogs FROM c),
h AS (SELECT *, CAST(net_sales - cogs AS DECIMAL(18,2)) AS gross_margin,
             CAST(round(greatest(CAST(net_sales AS DOUBLE) / ticket_base, 1.0)) AS BIGINT) AS transactions
      FROM e)
SELECT date_key, store_id, department_id, gross_sales, discount_amount, net_sales, cogs, gross_margin,
       CAST(CASE WHEN net_sales = 0 THEN 0 ELSE round(gross_margin / net_sales, 4) END AS DECIMAL(18,4)) AS gross_margin_pct,
       transactions,
       CAST(round(greatest(transactions * items, 1)) AS BIGINT) AS units_sold,
       CAST(sign(net_sales) * ((2 * abs(CAST(net_sales * 100 AS BIGINT)) + transactions) // (2 * transactions))
            / 100 AS DECIMAL(18,2)) AS avg_ticket,
       CAST(CASE WHEN gross_sales = 0 THEN 0 ELSE round(discount_amount / gross_sales, 4) END AS DECIMAL(18,4)) AS discount_rate,
       promo_flag
FROM h
"""
