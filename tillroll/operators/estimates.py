"""Learning the sales plan from history, and holding the plan against what was sold.

The factors come from two tables of the same current detail: its rows, and its store-days. Each table is aggregated once
over several groupings at a time (grouping sets), and a factor is the ratio of two of these groups. The result has the
shape of the plan's own factor table, so a plan can be made from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_weekday
from tillroll.operators.current import current_detail
from tillroll.operators.joins import checked_broadcast
from tillroll.operators.planning import GRID_KEY, PLAN_SALES_SQL, attach_plan_factors, plan_sales
from tillroll.operators.pnl import chain_parameter
from tillroll.session import new_work_dir
from tillroll.sources.tables import read_table


def _ratios(groups: DataFrame, kind: str, profile: str, key: str | None, figure: Column, whole: Column | None = None) -> DataFrame:
    """``figure`` of each (profile, key) group, over ``whole`` of the profile's group; without a key, ``figure`` alone."""
    parts = groups.where(F.col("grouping") == (f"{profile}+{key}" if key else profile))
    if key is None:
        return parts.select(F.lit(kind).alias("factor_kind"), F.col(profile).alias("profile"), F.lit("").alias("factor_key"), figure.alias("factor"))
    all_ = groups.where(F.col("grouping") == profile).select(F.col(profile).alias("profile"), (figure if whole is None else whole).alias("_whole"))
    return parts.select(F.col(profile).alias("profile"), F.col(key).cast("string").alias("factor_key"), figure.alias("_part")) \
        .join(all_, "profile").select(F.lit(kind).alias("factor_kind"), "profile", "factor_key", F.try_divide("_part", "_whole").alias("factor"))


def _grouped(rows: DataFrame, groupings: dict[str, list[str]], **sums: str) -> DataFrame:
    """The sums and row count of several groupings in one pass; ``grouping`` names each row's."""
    columns = sorted({name for names in groupings.values() for name in names})
    sets = [[F.col(name) for name in names] for names in groupings.values()]
    name_of = F.lit(None).cast("string")
    for name, used in groupings.items():
        mark = sum(1 << (len(columns) - 1 - i) for i, column in enumerate(columns) if column not in used)
        name_of = F.when(F.grouping_id() == mark, name).otherwise(name_of)
    found = rows.groupingSets(sets, *columns).agg(name_of.alias("grouping"), F.count("*").alias("rows"), *[F.sum(c).cast("double").alias(name) for name, c in sums.items()])
    return found.checkpoint()  # A few rows per profile, which several factors then take their figures from.


def estimate_plan_factors(detail: DataFrame, stores: DataFrame, departments: DataFrame) -> DataFrame:
    """Department shares, season, weekday, benefit uplift and base ticket of a chain's own current detail.

    One row per factor: factor_kind, profile, factor_key, factor. Rows of unknown stores or departments don't count.
    Means are per detail row for the season, and per store-day for weekday and uplift. A factor without rows for either
    of its two figures is left out, as is one that would divide by 0.
    """
    spark, target = detail.sparkSession, new_work_dir(detail.sparkSession, "history")
    known = detail.join(checked_broadcast(stores.select("store_id", "trade_area_profile")), "store_id") \
        .join(checked_broadcast(departments.select("department_id", "seasonal_profile")), "department_id")
    known.select("date_key", "store_id", "department_id", "trade_area_profile", "seasonal_profile", F.month("date_key").alias("month"),
                 "gross_sales", "net_sales", "transactions").write.parquet(target)
    rows = spark.read.parquet(target)
    by_row = _grouped(rows, {
        "trade_area_profile": ["trade_area_profile"], "trade_area_profile+department_id": ["trade_area_profile", "department_id"],
        "seasonal_profile": ["seasonal_profile"], "seasonal_profile+month": ["seasonal_profile", "month"]},
        gross="gross_sales", net="net_sales", transactions="transactions")
    days = rows.groupBy("date_key", "store_id", "trade_area_profile").agg(F.sum("gross_sales").alias("gross_sales")).select(
        "*", iso_weekday(F.col("date_key")).alias("weekday"), F.when(F.dayofmonth("date_key") <= 10, "days_1_10").otherwise("other").alias("part"))
    by_day = _grouped(days, {
        "trade_area_profile": ["trade_area_profile"], "trade_area_profile+weekday": ["trade_area_profile", "weekday"],
        "trade_area_profile+part": ["trade_area_profile", "part"]}, gross="gross_sales")
    mean = F.col("gross") / F.col("rows")
    early = by_day.where("part = 'days_1_10'").select("trade_area_profile", "part", mean.alias("early"))
    other = by_day.where("part = 'other'").select("trade_area_profile", mean.alias("other"))
    uplift = early.join(other, "trade_area_profile").select(
        F.lit("benefit_uplift").alias("factor_kind"), F.col("trade_area_profile").alias("profile"), F.col("part").alias("factor_key"),
        F.try_divide("early", "other").alias("factor"))
    factors = (_ratios(by_row, "dept_share", "trade_area_profile", "department_id", F.col("gross"))
               .unionByName(_ratios(by_row, "season", "seasonal_profile", "month", mean))
               .unionByName(_ratios(by_day, "weekday", "trade_area_profile", "weekday", mean)).unionByName(uplift)
               .unionByName(_ratios(by_row, "ticket_base", "trade_area_profile", None, F.try_divide("net", "transactions"))))
    return factors.where("factor is not null")


def plan_for_rows(detail: DataFrame, stores: DataFrame, departments: DataFrame, factors: DataFrame, promotions: DataFrame) -> DataFrame:
    """The sales plan of just those dates, stores and departments that ``detail`` has and both master tables know.

    Planning them alone gives the same rows as planning every date for every store, without making all of these.
    """
    keys = detail.select(*GRID_KEY) \
        .join(checked_broadcast(stores.select("store_id", "trade_area_profile", "base_daily_revenue")), "store_id") \
        .join(checked_broadcast(departments.select("department_id", "seasonal_profile", "base_margin_pct")), "department_id")
    base, rate = chain_parameter(factors, "growth_rate")
    return plan_sales(attach_plan_factors(keys, factors, departments), promotions, base, rate)


def plan_vs_actual(detail: DataFrame, plan: DataFrame) -> DataFrame:
    """Per store and month: planned and actual net sales over the rows that have a plan, and the net sales of the others."""
    planned = plan.select(*GRID_KEY, F.col("net_sales").alias("planned"))
    rows = detail.join(planned, GRID_KEY, "left")
    money = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(18,2)")
    has_plan = F.col("planned").isNotNull()
    totals = rows.groupBy("store_id", F.trunc("date_key", "month").alias("month")).agg(
        money(F.col("planned")).alias("planned_net"), money(F.when(has_plan, F.col("net_sales"))).alias("actual_net"),
        money(F.when(~has_plan, F.col("net_sales"))).alias("unplanned_net"))
    return totals.withColumn("net_ratio", F.try_divide(F.col("actual_net").cast("double"), F.col("planned_net").cast("double")))


def run_estimate_plan_factors(spark: SparkSession, root: str) -> DataFrame:
    """The factors of the stored detail."""
    return estimate_plan_factors(current_detail(read_table(spark, root, "department_sales")), read_table(spark, root, "stores"), read_table(spark, root, "departments"))


def run_plan_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """The stored detail against the stored plan factors, month by month."""
    detail = current_detail(read_table(spark, root, "department_sales"))
    masters = [read_table(spark, root, name) for name in ("stores", "departments", "plan_factors", "promotions")]
    return plan_vs_actual(detail, plan_for_rows(detail, *masters))


# Reference SQL (DuckDB) for the jobs above, over views named as the tables.
_CURRENT_SQL = """
WITH cur AS (SELECT DISTINCT ON (date_key, store_id, department_id) * FROM department_sales
             ORDER BY date_key, store_id, department_id, loaded_at DESC)"""

ESTIMATE_PLAN_FACTORS_SQL = _CURRENT_SQL + """,
r AS (SELECT cur.*, trade_area_profile AS p, seasonal_profile AS s FROM cur JOIN stores USING (store_id) JOIN departments USING (department_id)),
d AS (SELECT date_key, store_id, p, sum(gross_sales) AS g FROM r GROUP BY ALL),
f AS (
SELECT 'dept_share' AS factor_kind, p AS profile, CAST(department_id AS VARCHAR) AS factor_key,
       CAST(sum(gross_sales) AS DOUBLE) / nullif((SELECT sum(gross_sales) FROM r x WHERE x.p = r.p), 0) AS factor FROM r GROUP BY p, department_id
UNION ALL SELECT 'season', s, CAST(month(date_key) AS VARCHAR),
       CAST(sum(gross_sales) AS DOUBLE) / count(*) / nullif((SELECT CAST(sum(gross_sales) AS DOUBLE) / count(*) FROM r x WHERE x.s = r.s), 0)
       FROM r GROUP BY s, month(date_key)
UNION ALL SELECT 'weekday', p, CAST(isodow(date_key) AS VARCHAR),
       CAST(sum(g) AS DOUBLE) / count(*) / nullif((SELECT CAST(sum(g) AS DOUBLE) / count(*) FROM d x WHERE x.p = d.p), 0) FROM d GROUP BY p, isodow(date_key)
UNION ALL SELECT 'benefit_uplift', p, 'days_1_10',
       CAST(sum(g) FILTER (day(date_key) <= 10) AS DOUBLE) / count(*) FILTER (day(date_key) <= 10)
       / nullif(CAST(sum(g) FILTER (day(date_key) > 10) AS DOUBLE) / count(*) FILTER (day(date_key) > 10), 0) FROM d GROUP BY p
UNION ALL SELECT 'ticket_base', p, '', CAST(sum(net_sales) AS DOUBLE) / nullif(sum(transactions), 0) FROM r GROUP BY p)
SELECT * FROM f WHERE factor IS NOT NULL AND isfinite(factor)
"""

PLAN_VS_ACTUAL_SQL = _CURRENT_SQL + ", plan AS (" + PLAN_SALES_SQL + """)
SELECT store_id, CAST(date_trunc('month', date_key) AS DATE) AS month,
       CAST(coalesce(sum(plan.net_sales), 0) AS DECIMAL(18,2)) AS planned_net,
       CAST(coalesce(sum(cur.net_sales) FILTER (plan.net_sales IS NOT NULL), 0) AS DECIMAL(18,2)) AS actual_net,
       CAST(coalesce(sum(cur.net_sales) FILTER (plan.net_sales IS NULL), 0) AS DECIMAL(18,2)) AS unplanned_net,
       CASE WHEN planned_net <> 0 THEN CAST(actual_net AS DOUBLE) / CAST(planned_net AS DOUBLE) END AS net_ratio
FROM cur LEFT JOIN plan USING (date_key, store_id, department_id) GROUP BY ALL
"""
