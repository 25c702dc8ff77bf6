"""Profit-and-loss derivations and store-day totals.

The P&L chain runs on decimals at the same rounding steps a store's books use: discount, net,
cost of goods, margin, then the two ratios. Totals per store-day are hash aggregates, so each
task combines its rows before the shuffle and only one partial row per store-day and task moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import money_sum, r2, r4, ratio_or_zero, scale_money
from tillroll.schemas import MONEY, RATE
from tillroll.sources.tables import read_table

STORE_DAY = ["date_key", "store_id"]
DETAIL_KEY = ["date_key", "store_id", "department_id"]


def store_day_summary(detail: DataFrame) -> DataFrame:
    """Gross, net and transaction totals per store-day over the rows given, repeats included."""
    return detail.groupBy(*STORE_DAY).agg(
        money_sum("gross_sales").alias("gross_sales_total"),
        money_sum("net_sales").alias("net_sales_total"),
        F.sum("transactions").cast("long").alias("transactions_total"),
    )


def store_margin_totals(detail: DataFrame) -> DataFrame:
    """Net, transactions and the sales-weighted margin ratio per store-day, 0 on zero net."""
    totals = detail.groupBy(*STORE_DAY).agg(
        money_sum("net_sales").alias("net_sales_total"),
        money_sum("cogs").alias("cogs_total"),
        F.sum("transactions").cast("long").alias("transactions_total"),
    )
    margin = (F.col("net_sales_total") - F.col("cogs_total")).cast(MONEY)
    return totals.select(
        *STORE_DAY, "net_sales_total", "transactions_total",
        r4(ratio_or_zero(margin, F.col("net_sales_total"))).alias("margin_ratio"),
    )


def derive_pnl(rows: DataFrame, gross: str = "gross_sales", discount_pct: str = "discount_pct",
               promo_flag: str = "promo_flag", base_margin: str = "base_margin_pct") -> DataFrame:
    """Add the P&L chain to rows carrying gross sales, a discount, a flag and a base margin.

    discount = r2(gross x pct) when promoted, else 0; net = gross - discount;
    cogs = r2(net x (1 - base margin)); margin = net - cogs; margin_pct = r4(margin / net);
    discount_rate = r4(discount / gross). Zero denominators give 0.
    """
    g = F.col(gross).cast(MONEY)
    discount = F.when(F.col(promo_flag), r2(g * F.col(discount_pct).cast(RATE))) \
        .otherwise(F.lit(0).cast(MONEY))
    staged = rows.withColumn("discount_amount", discount.cast(MONEY))
    staged = staged.withColumn("net_sales", (g - F.col("discount_amount")).cast(MONEY))
    staged = staged.withColumn(
        "cogs", r2(F.col("net_sales") * (F.lit(1) - F.col(base_margin).cast(RATE))))
    return apply_margin(staged).withColumn(
        "discount_rate", r4(ratio_or_zero(F.col("discount_amount"), g)))


def apply_margin(rows: DataFrame) -> DataFrame:
    """Recompute gross margin and its ratio from net sales and cost of goods."""
    staged = rows.withColumn("gross_margin", (F.col("net_sales") - F.col("cogs")).cast(MONEY))
    return staged.withColumn(
        "gross_margin_pct", r4(ratio_or_zero(F.col("gross_margin"), F.col("net_sales"))))


def estimate_traffic(rows: DataFrame, ticket_base: str = "ticket_base", items: str = "items",
                     ticket_factor: Column | float = 1.0,
                     units_factor: Column | float = 1.0) -> DataFrame:
    """Transactions, units and average ticket from net sales and basket parameters.

    transactions = round(max(net / (ticket x ticket_factor), 1));
    units = round(max(transactions x items x units_factor, 1)); avg_ticket = r2(net / transactions).
    A row without a ticket base, as rows of unknown stores have none, fails the job.
    """
    tf = ticket_factor if isinstance(ticket_factor, Column) else F.lit(float(ticket_factor))
    uf = units_factor if isinstance(units_factor, Column) else F.lit(float(units_factor))
    ticket = require(ticket_base, "ticket base for the store of a detail row")
    raw_txn = F.col("net_sales").cast("double") / (ticket.cast("double") * tf)
    staged = rows.withColumn(
        "transactions", F.round(F.greatest(raw_txn, F.lit(1.0)), 0).cast("long"))
    units = F.col("transactions") * F.col(items).cast(RATE)
    units = F.when(uf == 1.0, units).otherwise(units.cast("double") * uf)
    staged = staged.withColumn(
        "units_sold", F.round(F.greatest(units, F.lit(1)), 0).cast("long"))
    return staged.withColumn(
        "avg_ticket", r2(ratio_or_zero(F.col("net_sales"), F.col("transactions"))))


def compound_growth(dates: DataFrame, base_date: str, rate: float,
                    date_col: str = "date_key") -> DataFrame:
    """Add ``growth_factor = (1 + rate) ^ (days since base / 365.25)``; exactly 1 on the base."""
    days = F.datediff(F.col(date_col), F.to_date(F.lit(base_date)))
    return dates.withColumn(
        "growth_factor", F.pow(F.lit(1.0 + rate), days.cast("double") / F.lit(365.25)))


def estimate_labor(summary: DataFrame, store_rates: DataFrame, base_year: int, drift: float,
                   factor: Column | float = 1.0) -> DataFrame:
    """Labor cost and share of net from the store's rate, stepping by a yearly drift.

    ``store_rates`` has ``store_id, labor_rate``; a summary row whose store has no rate fails.
    labor = r2(net x rate x (1 + drift) ^ (year - base_year) x factor); pct = r4(labor / net).
    """
    f = factor if isinstance(factor, Column) else F.lit(float(factor))
    joined = summary.join(store_rates, "store_id", "left")
    rate = F.when(F.col("labor_rate").isNull(),
                  F.raise_error(F.concat(F.lit("no labor rate for store "),
                                         F.col("store_id").cast("string")))) \
        .otherwise(F.col("labor_rate"))
    step = F.pow(F.lit(1.0 + drift), (F.year("date_key") - F.lit(base_year)).cast("double"))
    staged = joined.withColumn("labor_cost",
                               scale_money(F.col("net_sales_total"), rate * step * f))
    return staged.withColumn(
        "labor_cost_pct", r4(ratio_or_zero(F.col("labor_cost"), F.col("net_sales_total"))))


# ---------------------------------------------------------------------------------------------
# Parameter lookups from the long-format factor table.


def chain_parameter(factors: DataFrame, kind: str) -> tuple[str, float]:
    """The (factor_key, factor) of a chain-wide parameter such as growth_rate or labor_drift."""
    row = factors.where((F.col("factor_kind") == kind) & (F.col("profile") == "chain")) \
        .select("factor_key", "factor").first()
    if row is None:
        raise ValueError(f"plan factors have no chain-wide {kind}")
    return row["factor_key"], float(row["factor"])


def profile_factor(factors: DataFrame, kind: str, name: str) -> DataFrame:
    """A per-profile factor with an empty key (ticket_base, labor_rate) as ``profile, name``."""
    return factors.where(F.col("factor_kind") == kind) \
        .select(F.col("profile").alias("trade_area_profile"), F.col("factor").alias(name))


def store_factor(stores: DataFrame, factors: DataFrame, kind: str, name: str) -> DataFrame:
    """A per-profile factor resolved to each store: ``store_id, name``."""
    return stores.select("store_id", "trade_area_profile") \
        .join(profile_factor(factors, kind, name), "trade_area_profile", "left") \
        .select("store_id", name)


def require(col: str, what: str) -> Column:
    """The column's value, or a job failure naming what was missing."""
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(f"missing {what}"))) \
        .otherwise(F.col(col)).alias(col)


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def run_store_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store-day totals over the detail as stored (repeats and restatements included)."""
    return store_day_summary(read_table(spark, root, "department_sales"))


def run_store_margin_totals(spark: SparkSession, root: str) -> DataFrame:
    """Store-day net, transactions and weighted margin over the detail as stored."""
    return store_margin_totals(read_table(spark, root, "department_sales"))


def run_derive_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Re-derive each stored detail row's P&L from its gross, live promotion and base margin."""
    from tillroll.operators.promotions import join_promotions

    detail = read_table(spark, root, "department_sales").select(*DETAIL_KEY, "gross_sales")
    promos = read_table(spark, root, "promotions")
    departments = read_table(spark, root, "departments").select(
        "department_id", "base_margin_pct")
    with_promo = join_promotions(detail, promos)
    rows = with_promo.join(departments, "department_id", "left")
    return derive_pnl(rows).select(
        *DETAIL_KEY, "gross_sales", "promo_flag", "discount_amount", "net_sales", "cogs",
        "gross_margin", "gross_margin_pct", "discount_rate")


def run_estimate_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Estimate each stored row's transactions, units and ticket from its net sales."""
    detail = read_table(spark, root, "department_sales").select(*DETAIL_KEY, "net_sales")
    stores = read_table(spark, root, "stores")
    factors = read_table(spark, root, "plan_factors")
    departments = read_table(spark, root, "departments").select(
        "department_id", F.col("items_per_transaction").alias("items"))
    tickets = stores.select("store_id", "trade_area_profile") \
        .join(profile_factor(factors, "ticket_base", "ticket_base"), "trade_area_profile", "left")
    rows = detail.join(tickets, "store_id", "left") \
        .withColumn("trade_area_profile", require("trade_area_profile", "store for a detail row")) \
        .withColumn("ticket_base", require("ticket_base", "ticket base for a store profile")) \
        .join(departments, "department_id", "left")
    return estimate_traffic(rows).select(
        *DETAIL_KEY, "net_sales", "transactions", "units_sold", "avg_ticket")


def run_compound_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth factor for every distinct detail date, from the chain's growth parameter."""
    factors = read_table(spark, root, "plan_factors")
    base, rate = chain_parameter(factors, "growth_rate")
    dates = read_table(spark, root, "department_sales").select("date_key").distinct()
    return compound_growth(dates, base, rate)


def run_estimate_labor(spark: SparkSession, root: str) -> DataFrame:
    """Labor estimate for every stored summary row from the store profile's rate and drift."""
    factors = read_table(spark, root, "plan_factors")
    base_year, drift = chain_parameter(factors, "labor_drift")
    stores = read_table(spark, root, "stores")
    summary = read_table(spark, root, "store_summary").select(*STORE_DAY, "net_sales_total")
    rates = store_factor(stores, factors, "labor_rate", "labor_rate")
    known = summary.join(stores.select("store_id", F.lit(True).alias("_known")), "store_id",
                         "left").withColumn("_known", require("_known", "store for a summary"))
    out = estimate_labor(known.drop("_known"), rates, int(base_year), drift)
    return out.select(*STORE_DAY, "net_sales_total", "labor_cost", "labor_cost_pct")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named as the tables.

STORE_DAY_SUMMARY_SQL = """
SELECT date_key, store_id,
       CAST(SUM(gross_sales) AS DECIMAL(18,2)) AS gross_sales_total,
       CAST(SUM(net_sales) AS DECIMAL(18,2)) AS net_sales_total,
       CAST(SUM(transactions) AS BIGINT) AS transactions_total
FROM department_sales GROUP BY date_key, store_id
"""

STORE_MARGIN_TOTALS_SQL = """
WITH t AS (
  SELECT date_key, store_id, CAST(SUM(net_sales) AS DECIMAL(18,2)) AS n,
         CAST(SUM(cogs) AS DECIMAL(18,2)) AS c, CAST(SUM(transactions) AS BIGINT) AS tx
  FROM department_sales GROUP BY date_key, store_id)
SELECT date_key, store_id, n AS net_sales_total, tx AS transactions_total,
       CAST(CASE WHEN n = 0 THEN 0 ELSE round((n - c) / n, 4) END AS DECIMAL(18,4)) AS margin_ratio
FROM t
"""

COMPOUND_GROWTH_SQL = """
WITH p AS (SELECT CAST(factor_key AS DATE) AS base, factor AS rate FROM plan_factors
           WHERE factor_kind = 'growth_rate' AND profile = 'chain')
SELECT d.date_key, pow(1 + p.rate, (d.date_key - p.base) / 365.25) AS growth_factor
FROM (SELECT DISTINCT date_key FROM department_sales) d, p
"""

ESTIMATE_LABOR_SQL = """
WITH p AS (SELECT CAST(factor_key AS INT) AS base_year, factor AS drift FROM plan_factors
           WHERE factor_kind = 'labor_drift' AND profile = 'chain'),
r AS (SELECT s.store_id, f.factor AS rate FROM stores s JOIN plan_factors f
      ON f.factor_kind = 'labor_rate' AND f.profile = s.trade_area_profile),
l AS (SELECT ss.date_key, ss.store_id, ss.net_sales_total,
             CAST(round(ss.net_sales_total * CAST(r.rate * pow(1 + p.drift, year(ss.date_key) - p.base_year)
                  AS DECIMAL(19,15)), 2) AS DECIMAL(18,2)) AS labor_cost
      FROM store_summary ss JOIN r USING (store_id), p)
SELECT date_key, store_id, net_sales_total, labor_cost,
       CAST(CASE WHEN net_sales_total = 0 THEN 0
            ELSE round(labor_cost / net_sales_total, 4) END AS DECIMAL(18,4)) AS labor_cost_pct
FROM l
"""

DERIVE_PNL_SQL = """
WITH d AS (SELECT *, row_number() OVER () AS rid FROM department_sales),
w AS (SELECT d.rid, min(p.promo_id) AS promo_id FROM d LEFT JOIN promotions p
        ON p.department_id = d.department_id AND p.start_date <= p.end_date
       AND p.discount_pct IS NOT NULL AND d.date_key BETWEEN p.start_date AND p.end_date
      GROUP BY d.rid),
j AS (SELECT d.date_key, d.store_id, d.department_id, d.gross_sales,
             w.promo_id IS NOT NULL AS promo_flag, coalesce(p.discount_pct, 0) AS pct,
             dep.base_margin_pct AS bm
      FROM d JOIN w USING (rid) LEFT JOIN promotions p ON p.promo_id = w.promo_id
      LEFT JOIN departments dep ON dep.department_id = d.department_id),
a AS (SELECT *, CAST(CASE WHEN promo_flag THEN round(gross_sales * pct, 2) ELSE 0 END
                     AS DECIMAL(18,2)) AS discount_amount FROM j),
b AS (SELECT *, CAST(gross_sales - discount_amount AS DECIMAL(18,2)) AS net_sales FROM a),
c AS (SELECT *, CAST(round(net_sales * (1 - bm), 2) AS DECIMAL(18,2)) AS cogs FROM b)
SELECT date_key, store_id, department_id, gross_sales, promo_flag, discount_amount, net_sales, cogs,
       CAST(net_sales - cogs AS DECIMAL(18,2)) AS gross_margin,
       CAST(CASE WHEN net_sales = 0 THEN 0
                 ELSE round(CAST(net_sales - cogs AS DECIMAL(38,12)) / net_sales, 4) END
            AS DECIMAL(18,4)) AS gross_margin_pct,
       CAST(CASE WHEN gross_sales = 0 THEN 0
                 ELSE round(CAST(discount_amount AS DECIMAL(38,12)) / gross_sales, 4) END
            AS DECIMAL(18,4)) AS discount_rate
FROM c
"""

ESTIMATE_TRAFFIC_SQL = """
WITH t AS (SELECT d.date_key, d.store_id, d.department_id, d.net_sales,
                  CAST(round(greatest(CAST(d.net_sales AS DOUBLE) / f.factor, 1.0)) AS BIGINT) AS transactions,
                  dep.items_per_transaction AS items
           FROM department_sales d
           JOIN stores s ON s.store_id = d.store_id
           JOIN plan_factors f ON f.factor_kind = 'ticket_base' AND f.profile = s.trade_area_profile
           LEFT JOIN departments dep ON dep.department_id = d.department_id)
SELECT date_key, store_id, department_id, net_sales, transactions,
       CAST(round(greatest(transactions * items, 1)) AS BIGINT) AS units_sold,
       CAST(sign(c) * ((2 * abs(c) + transactions) // (2 * transactions)) AS DECIMAL(18,2)) / 100
         AS avg_ticket
FROM (SELECT *, CAST(net_sales * 100 AS BIGINT) AS c FROM t)
"""
