"""Watching store revenue: each store-day against the same date a year earlier and against the days before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

DAYS_BEFORE = 28
LEAST_DAYS = 14
RATIO_LIMITS = (0.5, 1.5)
Z_LIMIT = 3.0


def monitor_store_revenue(summary: DataFrame, days: int = DAYS_BEFORE, least_days: int = LEAST_DAYS,
                          ratio_limits: tuple[float, float] = RATIO_LIMITS, z_limit: float = Z_LIMIT) -> DataFrame:
    """One row per store-day with its year-ago ratio, its z-score over the ``days`` before it, and a flag for each.

    29 February is compared with 28 February. The z-score needs ``least_days`` stored days that are not all equal. Only
    earlier days count, so later ones never change a row. What can't be compared is null and not flagged.
    """
    stored = summary.groupBy("date_key", "store_id").agg(F.min("net_sales_total").alias("net_sales_total"))
    year_ago = stored.select("store_id", F.col("date_key").alias("_year_ago"), F.col("net_sales_total").alias("year_ago_net"))
    net = F.col("net_sales_total").cast("double")
    before = Window.partitionBy("store_id").orderBy(F.unix_date("date_key")).rangeBetween(-days, -1)
    varied = (F.count("*").over(before) >= least_days) & (F.min(net).over(before) < F.max(net).over(before))
    rows = stored.withColumn("z_score", F.when(varied, (net - F.avg(net).over(before)) / F.stddev_samp(net).over(before)))
    rows = rows.withColumn("_year_ago", F.add_months("date_key", -12)).join(year_ago, ["store_id", "_year_ago"], "left") \
        .withColumn("year_ratio", F.try_divide(net, F.col("year_ago_net").cast("double")))
    outside = lambda value, low, high: F.coalesce((F.col(value) < low) | (F.col(value) > high), F.lit(False))
    return rows.select("date_key", "store_id", "net_sales_total", "year_ago_net", "year_ratio", "z_score",
                       outside("year_ratio", *ratio_limits).alias("ratio_flag"), outside("z_score", -z_limit, z_limit).alias("z_flag"))


def run_monitor_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Watch all stored summaries."""
    return monitor_store_revenue(read_table(spark, root, "store_summary"))


# Reference SQL (DuckDB) for the job above.
MONITOR_STORE_REVENUE_SQL = """
WITH s AS (SELECT DISTINCT date_key, store_id, net_sales_total, CAST(net_sales_total AS DOUBLE) AS v FROM store_summary),
w AS (SELECT *, count(*) OVER b AS n, min(v) OVER b AS lo, max(v) OVER b AS hi, avg(v) OVER b AS m, stddev_samp(v) OVER b AS sd FROM s
      WINDOW b AS (PARTITION BY store_id ORDER BY date_key RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
r AS (SELECT w.date_key, w.store_id, w.net_sales_total, y.net_sales_total AS year_ago_net,
             CASE WHEN y.v <> 0 THEN w.v / y.v END AS year_ratio, CASE WHEN n >= 14 AND lo < hi THEN (w.v - m) / sd END AS z_score
      FROM w LEFT JOIN s y ON y.store_id = w.store_id AND y.date_key = CAST(w.date_key - INTERVAL 1 YEAR AS DATE))
SELECT *, coalesce(year_ratio < 0.5 OR year_ratio > 1.5, false) AS ratio_flag, coalesce(z_score < -3 OR z_score > 3, false) AS z_flag FROM r
"""
