"""The landed detail feed as a current table: one row per key, latest delivery wins.

The feed repeats rows (re-deliveries) and restates them (a later ``loaded_at``). Reducing it to
the latest delivery is an aggregate per key, so each task keeps only its latest row per key
before the shuffle. The same reduction merges a new batch into an existing current table, which
makes merging order-independent and idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import DETAIL_MEASURES
from tillroll.sources.tables import read_table

DETAIL_KEY = ["date_key", "store_id", "department_id"]
STORE_DAY = ["date_key", "store_id"]


def latest_per_key(rows: DataFrame, keys: list[str], order: str | Column = "loaded_at",
                   earliest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` value.

    Rows tied on (key, order) are identical copies in the feed, so the pick is deterministic.
    """
    payload = [c for c in rows.columns if c not in keys]
    pick = F.min_by if earliest else F.max_by
    reduced = rows.groupBy(*keys).agg(pick(F.struct(*payload), order).alias("_row"))
    return reduced.select(*keys, *[F.col("_row")[c].alias(c) for c in payload])


def current_detail(feed: DataFrame) -> DataFrame:
    """The current detail: latest ``loaded_at`` per (date, store, department)."""
    return latest_per_key(feed, DETAIL_KEY)


def current_summary(summary: DataFrame) -> DataFrame:
    """The current summary: latest ``loaded_at`` per store-day."""
    return latest_per_key(summary, STORE_DAY)


def late_arrivals(feed: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per business date: rows, rows loaded more than a day late, the longest lag, and keys
    delivered at more than one time (restated or re-sent)."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("date_key"))
    per_key = feed.groupBy(*DETAIL_KEY).agg(
        F.count("*").alias("_rows"),
        F.sum(F.when(lag > late_after_days, 1).otherwise(0)).alias("_late"),
        F.max(lag).alias("_max_lag"),
        (F.min("loaded_at") != F.max("loaded_at")).alias("_restated"))
    return per_key.groupBy("date_key").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_late").cast("long").alias("late_rows"),
        F.max("_max_lag").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("_restated"), 1)).cast("long").alias("restated_keys"))


def diff_tables(left: DataFrame, right: DataFrame, keys: list[str],
                columns: list[str]) -> DataFrame:
    """Field-level differences between two keyed versions of a table.

    One row per key and column whose values differ (null-safe), plus ``column_name = '*'`` for
    keys on one side only. Values are shown as strings.
    """
    l_ = left.select(*keys, F.struct(*columns).alias("_l"), F.lit(True).alias("_in_l"))
    r_ = right.select(*keys, F.struct(*columns).alias("_r"), F.lit(True).alias("_in_r"))
    both = l_.join(r_, keys, "full_outer")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_l")[c].cast("string").alias("left_value"),
                 F.col("_r")[c].cast("string").alias("right_value"),
                 F.col("_l")[c].eqNullSafe(F.col("_r")[c]).alias("_same"))
        for c in columns])
    one_side = F.array(F.struct(F.lit("*").alias("column_name"),
                                F.when(F.col("_in_l"), F.lit("present")).alias("left_value"),
                                F.when(F.col("_in_r"), F.lit("present")).alias("right_value"),
                                F.lit(False).alias("_same")))
    per_key = both.select(*keys, F.when(F.col("_in_l") & F.col("_in_r"), cells)
                          .otherwise(one_side).alias("_cells"))
    return per_key.select(*keys, F.inline("_cells")).where(~F.col("_same")).drop("_same")


def delivery_changes(feed: DataFrame, keys: list[str], columns: list[str],
                     order: str = "loaded_at") -> DataFrame:
    """Field-level differences between the first and the latest delivery of each key.

    Both versions come from one aggregate per key (``min_by`` and ``max_by`` side by side), so
    the feed is shuffled once and no join is needed. Every key is present in both versions.
    """
    payload = F.struct(*columns)
    both = feed.groupBy(*keys).agg(F.min_by(payload, F.col(order)).alias("_l"),
                                   F.max_by(payload, F.col(order)).alias("_r"))
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_l")[c].cast("string").alias("left_value"),
                 F.col("_r")[c].cast("string").alias("right_value"),
                 F.col("_l")[c].eqNullSafe(F.col("_r")[c]).alias("_same"))
        for c in columns])
    return both.select(*keys, F.inline(cells)).where(~F.col("_same")).drop("_same")


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def run_upsert_landed_detail(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole landed feed into a new current table and read it back."""
    from tillroll.session import new_work_dir
    from tillroll.sinks.current_table import merge_into_current

    target = new_work_dir(spark, "current-detail")
    return merge_into_current(spark, read_table(spark, root, "department_sales"), target)


def run_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrival lateness per business date over every stored row."""
    return late_arrivals(read_table(spark, root, "department_sales"))


def run_diff_table_versions(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the first and the latest delivery of each detail key."""
    feed = read_table(spark, root, "department_sales")
    return delivery_changes(feed, DETAIL_KEY, DETAIL_MEASURES)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named as the tables.

UPSERT_LANDED_DETAIL_SQL = """
SELECT DISTINCT ON (date_key, store_id, department_id) *
FROM department_sales ORDER BY date_key, store_id, department_id, loaded_at DESC
"""

LATE_ARRIVALS_SQL = """
WITH k AS (SELECT date_key, store_id, department_id, count(*) AS n,
                  sum(CASE WHEN CAST(loaded_at AS DATE) - date_key > 1 THEN 1 ELSE 0 END) AS late,
                  max(CAST(loaded_at AS DATE) - date_key) AS lag,
                  min(loaded_at) <> max(loaded_at) AS restated
           FROM department_sales GROUP BY 1, 2, 3)
SELECT date_key, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(late) AS BIGINT) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days,
       CAST(count(*) FILTER (WHERE restated) AS BIGINT) AS restated_keys
FROM k GROUP BY date_key
"""

DIFF_TABLE_VERSIONS_SQL = """
WITH f AS (SELECT DISTINCT ON (date_key, store_id, department_id) * FROM department_sales
           ORDER BY date_key, store_id, department_id, loaded_at),
l AS (SELECT DISTINCT ON (date_key, store_id, department_id) * FROM department_sales
      ORDER BY date_key, store_id, department_id, loaded_at DESC),
fl AS (SELECT * FROM (SELECT date_key, store_id, department_id,
         unnest([
           {'c': 'gross_sales', 'l': CAST(f.gross_sales AS VARCHAR), 'r': CAST(l.gross_sales AS VARCHAR)},
           {'c': 'discount_amount', 'l': CAST(f.discount_amount AS VARCHAR), 'r': CAST(l.discount_amount AS VARCHAR)},
           {'c': 'net_sales', 'l': CAST(f.net_sales AS VARCHAR), 'r': CAST(l.net_sales AS VARCHAR)},
           {'c': 'cogs', 'l': CAST(f.cogs AS VARCHAR), 'r': CAST(l.cogs AS VARCHAR)},
           {'c': 'gross_margin', 'l': CAST(f.gross_margin AS VARCHAR), 'r': CAST(l.gross_margin AS VARCHAR)},
           {'c': 'gross_margin_pct', 'l': CAST(f.gross_margin_pct AS VARCHAR), 'r': CAST(l.gross_margin_pct AS VARCHAR)},
           {'c': 'transactions', 'l': CAST(f.transactions AS VARCHAR), 'r': CAST(l.transactions AS VARCHAR)},
           {'c': 'units_sold', 'l': CAST(f.units_sold AS VARCHAR), 'r': CAST(l.units_sold AS VARCHAR)},
           {'c': 'avg_ticket', 'l': CAST(f.avg_ticket AS VARCHAR), 'r': CAST(l.avg_ticket AS VARCHAR)},
           {'c': 'discount_rate', 'l': CAST(f.discount_rate AS VARCHAR), 'r': CAST(l.discount_rate AS VARCHAR)},
           {'c': 'promo_flag', 'l': CAST(f.promo_flag AS VARCHAR), 'r': CAST(l.promo_flag AS VARCHAR)}
         ]) AS x
       FROM f JOIN l USING (date_key, store_id, department_id)))
SELECT date_key, store_id, department_id, x.c AS column_name, x.l AS left_value, x.r AS right_value
FROM fl WHERE x.l IS DISTINCT FROM x.r
"""
