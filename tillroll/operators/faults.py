"""Labelled fault injection: make a faulty copy of clean detail and summary, with a log of each
planted fault, for exercising data-quality checks.

All faults are applied in one pass: the detail meets its targets in a single join, each row
becomes zero, one or two rows (``explode(array_repeat(...))``), and only the store-days that
lost a row have their summary totals recomputed. Every random draw is keyed by seed and row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keyed_random import uniform
from tillroll.functions.numeric import scale_money
from tillroll.operators.pnl import apply_margin, store_day_summary
from tillroll.operators.sampling import (DEFAULT_SEED, FAULT_RATE, SAMPLE_FAULT_TARGETS_SQL,
                                         uniform_sql, sample_fault_targets)
from tillroll.schemas import LOG_COLUMNS, MONEY
from tillroll.sinks.outputs import store_outputs
from tillroll.sources.tables import read_table

DETAIL_KEY = ["date_key", "store_id", "department_id"]
STORE_DAY = ["date_key", "store_id"]

# Default fault sizes: the breach offset range, the negative-margin cost multiple range and the
# high-margin cost share.
BREACH_RANGE = (50.0, 200.0)
NEGATIVE_MARGIN_RANGE = (1.05, 1.30)
HIGH_MARGIN_COST_SHARE = 0.05


def _targets(rows: DataFrame, targets: DataFrame, kind: str | None = None) -> DataFrame:
    t = targets if kind is None else targets.where(F.col("anomaly_type") == kind)
    marked = t.select(*DETAIL_KEY).distinct().withColumn("_target", F.lit(True))
    return rows.join(marked, DETAIL_KEY, "left") \
        .withColumn("_target", F.coalesce("_target", F.lit(False)))


def breach_offset(seed: int) -> F.Column:
    """The signed breach offset of a row, in cents: +-U(50, 200)."""
    sign = F.when(uniform(seed, "breach:sign", DETAIL_KEY) < 0.5, -1.0).otherwise(1.0)
    size = F.lit(BREACH_RANGE[0]) + F.lit(BREACH_RANGE[1] - BREACH_RANGE[0]) \
        * uniform(seed, "breach:size", DETAIL_KEY)
    return scale_money(F.lit(1).cast(MONEY), sign * size)


def outlier_cogs(seed: int) -> tuple[F.Column, F.Column]:
    """The outlier cost of goods of a row and whether it is the negative-margin kind."""
    negative = uniform(seed, "margin:kind", DETAIL_KEY) < 0.5
    multiple = F.lit(NEGATIVE_MARGIN_RANGE[0]) \
        + F.lit(NEGATIVE_MARGIN_RANGE[1] - NEGATIVE_MARGIN_RANGE[0]) \
        * uniform(seed, "margin:multiple", DETAIL_KEY)
    factor = F.when(negative, multiple).otherwise(F.lit(HIGH_MARGIN_COST_SHARE))
    return scale_money(F.col("net_sales"), factor), negative


def inject_integrity_breach(detail: DataFrame, targets: DataFrame,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a signed U(50, 200) offset to net sales of target rows only; adds ``offset``."""
    rows = _targets(detail, targets)
    offset = F.when(F.col("_target"), breach_offset(seed)).otherwise(F.lit(0).cast(MONEY))
    return rows.withColumn("offset", offset.cast(MONEY)) \
        .withColumn("net_sales", (F.col("net_sales") + F.col("offset")).cast(MONEY)) \
        .drop("_target")


def inject_margin_outlier(detail: DataFrame, targets: DataFrame,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Set target rows' cogs to net x U(1.05, 1.30) or net x 0.05, and recompute margin."""
    rows = _targets(detail, targets)
    cogs, _ = outlier_cogs(seed)
    rows = rows.withColumn("cogs", F.when(F.col("_target"), cogs).otherwise(F.col("cogs")))
    return _keep_untargeted_margin(rows)


def _keep_untargeted_margin(rows: DataFrame) -> DataFrame:
    recomputed = apply_margin(rows.withColumns({"_gm": F.col("gross_margin"),
                                                "_gmp": F.col("gross_margin_pct")}))
    return recomputed.withColumns({
        "gross_margin": F.when(F.col("_target"), F.col("gross_margin")).otherwise(F.col("_gm")),
        "gross_margin_pct": F.when(F.col("_target"), F.col("gross_margin_pct"))
        .otherwise(F.col("_gmp")),
    }).drop("_target", "_gm", "_gmp")


def inject_duplicate_rows(detail: DataFrame, targets: DataFrame) -> DataFrame:
    """All rows plus one exact copy of each target row."""
    rows = _targets(detail, targets)
    cols = [c for c in detail.columns]
    copies = F.when(F.col("_target"), 2).otherwise(1)
    return rows.select(F.explode(F.array_repeat(F.struct(*cols), copies)).alias("_r")) \
        .select("_r.*")


def recompute_missing_totals(remaining: DataFrame, summary: DataFrame,
                             store_days: DataFrame) -> DataFrame:
    """Summary rows of the given store-days get totals over their remaining detail (0 if none);
    labor columns and every other store-day stay as they were."""
    affected = store_days.select(*STORE_DAY).distinct().withColumn("_hit", F.lit(True))
    totals = store_day_summary(remaining.join(affected, STORE_DAY, "left_semi")) \
        .select(*STORE_DAY, F.col("gross_sales_total").alias("_g"),
                F.col("net_sales_total").alias("_n"), F.col("transactions_total").alias("_t"))
    joined = summary.join(affected, STORE_DAY, "left").join(totals, STORE_DAY, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.withColumns({
        "gross_sales_total": F.when(hit, F.coalesce("_g", F.lit(0).cast(MONEY)))
        .otherwise(F.col("gross_sales_total")),
        "net_sales_total": F.when(hit, F.coalesce("_n", F.lit(0).cast(MONEY)))
        .otherwise(F.col("net_sales_total")),
        "transactions_total": F.when(hit, F.coalesce("_t", F.lit(0).cast("long")))
        .otherwise(F.col("transactions_total")),
    }).drop("_hit", "_g", "_n", "_t")


def inject_missing_rows(detail: DataFrame, summary: DataFrame,
                        targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove target rows and recompute their store-days' totals; returns (detail, summary)."""
    remaining = detail.join(targets.select(*DETAIL_KEY), DETAIL_KEY, "left_anti")
    return remaining, recompute_missing_totals(remaining, summary, targets)


def _description() -> F.Column:
    """The column a fault changed and how, from the values planted."""
    kind = F.col("anomaly_type")
    return (F.when(kind == "integrity_breach", F.concat(F.lit("net_sales: "), F.when(F.col("offset") > 0, "+").otherwise(""),
                                                        F.col("offset").cast("string")))
            .when(kind == "margin_outlier", F.concat(F.lit("cogs: net_sales * "), F.format_number("_multiple", 2)))
            .when(kind == "missing_department", F.lit("rows: 1 -> 0"))
            .otherwise(F.lit("rows: 1 -> 2")))


def inject_faults(detail: DataFrame, summary: DataFrame, seed: int = DEFAULT_SEED,
                  rate: float = FAULT_RATE, weights: dict | None = None
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plant at most one fault per store-day; returns (faulty detail, summary, log)."""
    targets = sample_fault_targets(detail, seed, rate, weights)
    marked = targets.select(*DETAIL_KEY, "anomaly_type")
    rows = detail.join(marked, DETAIL_KEY, "left")
    kind = F.col("anomaly_type")
    cogs, negative = outlier_cogs(seed)
    rows = rows.withColumns({
        "_offset": F.when(kind == "integrity_breach", breach_offset(seed)),
        "_negative": F.when(kind == "margin_outlier", negative),
    })
    rows = rows.withColumns({
        "net_sales": F.when(kind == "integrity_breach",
                            (F.col("net_sales") + F.col("_offset")).cast(MONEY))
        .otherwise(F.col("net_sales")),
        "cogs": F.when(kind == "margin_outlier", cogs).otherwise(F.col("cogs")),
    })
    rows = rows.withColumns({"_gm": F.col("gross_margin"), "_gmp": F.col("gross_margin_pct")})
    rows = apply_margin(rows)
    rows = rows.withColumns({
        "gross_margin": F.when(kind == "margin_outlier", F.col("gross_margin"))
        .otherwise(F.col("_gm")),
        "gross_margin_pct": F.when(kind == "margin_outlier", F.col("gross_margin_pct"))
        .otherwise(F.col("_gmp")),
    })
    copies = F.when(kind == "missing_department", 0) \
        .when(kind == "duplicate_row", 2).otherwise(1)
    cols = detail.columns
    faulty = rows.select(F.explode(F.array_repeat(F.struct(*cols), copies)).alias("_r")) \
        .select("_r.*")
    missing = targets.where(kind == "missing_department")
    new_summary = recompute_missing_totals(faulty, summary, missing)
    log = rows.where(kind.isNotNull()).withColumns({
        "offset": F.col("_offset"),
        "_multiple": F.try_divide(F.col("cogs"), F.col("net_sales")).cast("double"),
    }).select(*DETAIL_KEY, "anomaly_type", _description().alias("description"))
    return faulty, new_summary, log.select(*LOG_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def _current(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    from tillroll.operators.current import current_detail, current_summary

    return (current_detail(read_table(spark, root, "department_sales")),
            current_summary(read_table(spark, root, "store_summary")))


def run_inject_integrity_breach(spark: SparkSession, root: str) -> DataFrame:
    """Breach faults planted on the sampled breach targets of the current detail."""
    detail, _ = _current(spark, root)
    targets = sample_fault_targets(detail).where(F.col("anomaly_type") == "integrity_breach")
    return inject_integrity_breach(detail, targets).select(*DETAIL_KEY, "net_sales", "offset")


def run_inject_missing_rows(spark: SparkSession, root: str) -> DataFrame:
    """The current summary after removing the sampled missing-department targets.

    The remaining detail is stored beside it.
    """
    detail, summary = _current(spark, root)
    targets = sample_fault_targets(detail).where(F.col("anomaly_type") == "missing_department")
    remaining, new_summary = inject_missing_rows(detail, summary, targets)
    stored = store_outputs(spark, "missing-rows", summary=new_summary, detail=remaining)
    return stored["summary"].select("date_key", "store_id", "gross_sales_total", "net_sales_total",
                              "transactions_total", "labor_cost", "labor_cost_pct")


def run_inject_margin_outlier(spark: SparkSession, root: str) -> DataFrame:
    """Margin outliers planted on the sampled margin targets of the current detail."""
    detail, _ = _current(spark, root)
    targets = sample_fault_targets(detail).where(F.col("anomaly_type") == "margin_outlier")
    return inject_margin_outlier(detail, targets).select(
        *DETAIL_KEY, "cogs", "gross_margin", "gross_margin_pct")


def run_inject_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """The current detail with a copy of each sampled duplicate target."""
    detail, _ = _current(spark, root)
    targets = sample_fault_targets(detail).where(F.col("anomaly_type") == "duplicate_row")
    return inject_duplicate_rows(detail, targets).select(*DETAIL_KEY, "net_sales", "loaded_at")


def run_inject_faults(spark: SparkSession, root: str) -> DataFrame:
    """The fault log of a labelled faulty copy of the current detail and summary, stored beside it."""
    detail, summary = _current(spark, root)
    faulty, new_summary, log = inject_faults(detail, summary)
    return store_outputs(spark, "faults", log=log, detail=faulty, summary=new_summary)["log"]


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named as the tables, with the keyed draws
# restated in DuckDB.

def _sql_double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


_CURRENT_SQL = """cur AS (SELECT DISTINCT ON (date_key, store_id, department_id) * FROM department_sales
        ORDER BY date_key, store_id, department_id, loaded_at DESC)"""


def _with_targets(kind: str) -> str:
    return (f"WITH {_CURRENT_SQL},\nt AS (SELECT date_key, store_id, department_id FROM "
            f"({SAMPLE_FAULT_TARGETS_SQL}) WHERE anomaly_type = '{kind}'),\n"
            "m AS (SELECT c.*, t.date_key IS NOT NULL AS hit FROM cur c "
            "LEFT JOIN t USING (date_key, store_id, department_id))")


_BREACH_SIGNED = (f"(CASE WHEN {uniform_sql('breach:sign', DETAIL_KEY)} < 0.5 THEN -1.0 ELSE 1.0 END"
                  f" * ({_sql_double(BREACH_RANGE[0])} + "
                  f"{_sql_double(BREACH_RANGE[1] - BREACH_RANGE[0])} * "
                  f"{uniform_sql('breach:size', DETAIL_KEY)}))")

INJECT_INTEGRITY_BREACH_SQL = _with_targets("integrity_breach") + f"""
SELECT date_key, store_id, department_id, CAST(net_sales + o AS DECIMAL(18,2)) AS net_sales, o AS offset
FROM (SELECT *, CASE WHEN hit THEN CAST(round(1.00 * CAST({_BREACH_SIGNED} AS DECIMAL(18,10)), 2)
                                        AS DECIMAL(18,2))
                     ELSE CAST(0 AS DECIMAL(18,2)) END AS o FROM m)
"""

_OUTLIER_FACTOR = (f"(CASE WHEN {uniform_sql('margin:kind', DETAIL_KEY)} < 0.5 THEN "
                   f"{_sql_double(NEGATIVE_MARGIN_RANGE[0])} + "
                   f"{_sql_double(NEGATIVE_MARGIN_RANGE[1] - NEGATIVE_MARGIN_RANGE[0])} * "
                   f"{uniform_sql('margin:multiple', DETAIL_KEY)} "
                   f"ELSE {_sql_double(HIGH_MARGIN_COST_SHARE)} END)")

INJECT_MARGIN_OUTLIER_SQL = _with_targets("margin_outlier") + f"""
SELECT date_key, store_id, department_id, c AS cogs,
       CASE WHEN hit THEN CAST(net_sales - c AS DECIMAL(18,2)) ELSE gross_margin END AS gross_margin,
       CASE WHEN NOT hit THEN gross_margin_pct WHEN net_sales = 0 THEN CAST(0 AS DECIMAL(18,4))
            ELSE CAST(round(CAST(net_sales - c AS DECIMAL(38,12)) / net_sales, 4) AS DECIMAL(18,4))
       END AS gross_margin_pct
FROM (SELECT *, CASE WHEN hit THEN CAST(round(net_sales * CAST({_OUTLIER_FACTOR} AS DECIMAL(19,15)), 2)
                                        AS DECIMAL(18,2))
                     ELSE cogs END AS c FROM m)
"""

INJECT_DUPLICATE_ROWS_SQL = _with_targets("duplicate_row") + """
SELECT date_key, store_id, department_id, net_sales, loaded_at FROM m
UNION ALL SELECT date_key, store_id, department_id, net_sales, loaded_at FROM m WHERE hit
"""

INJECT_MISSING_ROWS_SQL = _with_targets("missing_department") + """,
s AS (SELECT DISTINCT ON (date_key, store_id) * FROM store_summary ORDER BY date_key, store_id, loaded_at DESC),
hitdays AS (SELECT DISTINCT date_key, store_id FROM m WHERE hit),
tot AS (SELECT date_key, store_id, CAST(sum(gross_sales) AS DECIMAL(18,2)) AS g,
               CAST(sum(net_sales) AS DECIMAL(18,2)) AS n, CAST(sum(transactions) AS BIGINT) AS x
        FROM m WHERE NOT hit AND (date_key, store_id) IN (SELECT (date_key, store_id) FROM hitdays)
        GROUP BY date_key, store_id)
SELECT s.date_key, s.store_id,
       CASE WHEN h.date_key IS NULL THEN s.gross_sales_total ELSE coalesce(tot.g, 0) END AS gross_sales_total,
       CASE WHEN h.date_key IS NULL THEN s.net_sales_total ELSE coalesce(tot.n, 0) END AS net_sales_total,
       CASE WHEN h.date_key IS NULL THEN s.transactions_total ELSE coalesce(tot.x, 0) END AS transactions_total,
       s.labor_cost, s.labor_cost_pct
FROM s LEFT JOIN hitdays h USING (date_key, store_id) LEFT JOIN tot USING (date_key, store_id)
"""
