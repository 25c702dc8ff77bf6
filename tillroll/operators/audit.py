"""Data-quality audits: P&L identities, summary reconciliation, key grain, value bands, margin
benchmarks, calibrated bands, quarantine of invalid rows, and the closed loop that scores the
audits against a fault log.

Each audit returns its findings as rows. Row rules are evaluated in one projection per scan
(an array of rule names, compacted and exploded), and store-day checks run on the aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import money_sum
from tillroll.operators.current import current_summary
from tillroll.operators.pnl import store_day_summary
from tillroll.operators.promotions import PROMO_LENGTH_BAND, type_bands
from tillroll.schemas import MONEY
from tillroll.sources.tables import read_table

DETAIL_KEY = ["date_key", "store_id", "department_id"]
STORE_DAY = ["date_key", "store_id"]

MONEY_TOLERANCE = 0.02
RATIO_TOLERANCE = 0.001
SUMMARY_MONEY_TOLERANCE = 0.05

# Default bands (inclusive): (measure, category or None, low, high).
DEFAULT_BANDS = [
    ("store_net_sales", None, 30000.0, 140000.0),
    ("avg_ticket", None, 8.0, 65.0),
    ("store_transactions", None, 800.0, 4500.0),
    ("labor_cost_pct", None, 0.09, 0.145),
    ("gross_margin_pct", None, 0.0, 0.85),
    ("promo_days", None, float(PROMO_LENGTH_BAND[0]), float(PROMO_LENGTH_BAND[1])),
] + [(m, t, lo, hi) for m, t, lo, hi in type_bands()]

# Default margin benchmarks: (department name or None for the chain, low, high).
MARGIN_BENCHMARKS = [
    (None, 0.26, 0.38),
    ("Produce", 0.42, 0.58),
    ("Bakery", 0.47, 0.63),
    ("Grocery (Center Store)", 0.22, 0.33),
]

CALIBRATION_QUANTILES = (0.01, 0.99)


def _over(diff: Column, tolerance: float) -> Column:
    return F.abs(diff) > F.lit(tolerance)


def identity_rules(df: DataFrame) -> Column:
    """The names of the P&L identity and validity rules a row breaks, as an array.

    A null operand skips the rule; ratio rules skip a zero denominator.
    """
    c = F.col
    rules = [
        ("net_mismatch", _over(c("net_sales") - (c("gross_sales") - c("discount_amount")),
                               MONEY_TOLERANCE)),
        ("margin_mismatch", _over(c("gross_margin") - (c("net_sales") - c("cogs")),
                                  MONEY_TOLERANCE)),
        ("ticket_mismatch", _over(c("avg_ticket") - F.try_divide(c("net_sales"), c("transactions")),
                                  MONEY_TOLERANCE)),
        ("margin_pct_mismatch", (c("net_sales") != 0) & _over(
            c("gross_margin_pct") - F.try_divide(c("gross_margin"), c("net_sales")),
            RATIO_TOLERANCE)),
        ("discount_rate_mismatch", (c("gross_sales") != 0) & _over(
            c("discount_rate") - F.try_divide(c("discount_amount"), c("gross_sales")),
            RATIO_TOLERANCE)),
        ("discount_without_promo", (c("discount_amount") > 0)
         & ~F.coalesce(c("promo_flag"), F.lit(False))),
        ("negative_gross", c("gross_sales") < 0),
        ("no_transactions", c("transactions") < 1),
        ("no_units", c("units_sold") < 1),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def audit_identities(detail: DataFrame) -> DataFrame:
    """One row per stored detail row and rule it breaks."""
    return detail.select(*DETAIL_KEY, "loaded_at", F.explode(identity_rules(detail)).alias("rule"))


def reconcile_summary(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Disagreements between summary rows and totals of the detail, one row per finding.

    Money totals differ by more than 0.05, transactions differ at all, the labor ratio is off
    by more than 0.001 from labor / net, or the store-day is on one side only.
    """
    d = store_day_summary(detail).select(
        *STORE_DAY, F.col("gross_sales_total").alias("d_gross"),
        F.col("net_sales_total").alias("d_net"), F.col("transactions_total").alias("d_tx"),
        F.lit(True).alias("_in_d"))
    s = summary.select(
        *STORE_DAY, F.col("gross_sales_total").alias("s_gross"),
        F.col("net_sales_total").alias("s_net"), F.col("transactions_total").alias("s_tx"),
        "labor_cost", "labor_cost_pct", F.lit(True).alias("_in_s"))
    both = d.join(s, STORE_DAY, "full_outer")
    in_d, in_s = F.coalesce("_in_d", F.lit(False)), F.coalesce("_in_s", F.lit(False))
    def dbl(name: str) -> Column:
        return F.col(name).cast("double")

    labor_ratio = F.try_divide(F.col("labor_cost"), F.col("s_net"))
    findings = F.array(
        F.when(in_d & in_s & _over(F.col("d_gross") - F.col("s_gross"), SUMMARY_MONEY_TOLERANCE),
               F.struct(F.lit("gross_total").alias("finding"), dbl("d_gross").alias("detail_value"),
                        dbl("s_gross").alias("summary_value"))),
        F.when(in_d & in_s & _over(F.col("d_net") - F.col("s_net"), SUMMARY_MONEY_TOLERANCE),
               F.struct(F.lit("net_total").alias("finding"), dbl("d_net").alias("detail_value"),
                        dbl("s_net").alias("summary_value"))),
        F.when(in_d & in_s & (F.col("d_tx") != F.col("s_tx")),
               F.struct(F.lit("transactions_total").alias("finding"),
                        dbl("d_tx").alias("detail_value"), dbl("s_tx").alias("summary_value"))),
        F.when(in_s & (F.col("s_net") != 0)
               & _over(labor_ratio - F.col("labor_cost_pct"), RATIO_TOLERANCE),
               F.struct(F.lit("labor_pct").alias("finding"),
                        labor_ratio.cast("double").alias("detail_value"),
                        dbl("labor_cost_pct").alias("summary_value"))),
        F.when(in_d & ~in_s,
               F.struct(F.lit("only_in_detail").alias("finding"),
                        dbl("d_net").alias("detail_value"),
                        F.lit(None).cast("double").alias("summary_value"))),
        F.when(in_s & ~in_d,
               F.struct(F.lit("only_in_summary").alias("finding"),
                        F.lit(None).cast("double").alias("detail_value"),
                        dbl("s_net").alias("summary_value"))),
    )
    return both.select(*STORE_DAY, F.inline(F.array_compact(findings)))


def expected_store_day_keys(detail: DataFrame) -> DataFrame:
    """Per store-day present, every department that store reports on any date."""
    store_days = detail.select(*STORE_DAY).distinct()
    store_depts = detail.select("store_id", "department_id").distinct()
    return store_days.join(store_depts, "store_id").select(*DETAIL_KEY)


def audit_grain(detail: DataFrame, expected: DataFrame, stores: DataFrame | None = None,
                departments: DataFrame | None = None) -> DataFrame:
    """Missing, duplicated and unknown keys of the detail; one row per key and finding.

    ``missing``: expected but absent (row_count 0). ``duplicate``: the same key and loaded_at
    more than once (row_count = those rows). ``unknown``: store or department not in the given
    dimensions (row_count = rows of the key).
    """
    present = detail.select(*DETAIL_KEY).distinct()
    missing = expected.select(*DETAIL_KEY).distinct().join(present, DETAIL_KEY, "left_anti") \
        .select(*DETAIL_KEY, F.lit("missing").alias("finding"),
                F.lit(0).cast("long").alias("row_count"))
    per_delivery = detail.groupBy(*DETAIL_KEY, "loaded_at").agg(F.count("*").alias("_n"))
    duplicate = per_delivery.where(F.col("_n") > 1).groupBy(*DETAIL_KEY).agg(
        F.sum("_n").cast("long").alias("row_count")) \
        .select(*DETAIL_KEY, F.lit("duplicate").alias("finding"), "row_count")
    out = missing.unionByName(duplicate)
    if stores is not None and departments is not None:
        per_key = per_delivery.groupBy(*DETAIL_KEY).agg(F.sum("_n").cast("long").alias("row_count"))
        known_s = stores.select("store_id", F.lit(True).alias("_ks"))
        known_d = departments.select("department_id", F.lit(True).alias("_kd"))
        unknown = per_key.join(known_s, "store_id", "left").join(known_d, "department_id", "left") \
            .where(F.col("_ks").isNull() | F.col("_kd").isNull()) \
            .select(*DETAIL_KEY, F.lit("unknown").alias("finding"), "row_count")
        out = out.unionByName(unknown)
    return out


def band_values(detail: DataFrame | None, summary: DataFrame | None,
                promos: DataFrame | None) -> DataFrame:
    """Every audited value as (measure, category, entity, value), nulls dropped."""
    parts = []
    def key_text(cols: list[str]) -> Column:
        return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])

    if detail is not None:
        parts.append(detail.select(
            F.inline(F.array(*[
                F.struct(F.lit(m).alias("measure"), F.lit(None).cast("string").alias("category"),
                         key_text(DETAIL_KEY).alias("entity"),
                         F.col(c).cast("double").alias("value"))
                for m, c in (("avg_ticket", "avg_ticket"),
                             ("gross_margin_pct", "gross_margin_pct"))]))))
    if summary is not None:
        parts.append(summary.select(
            F.inline(F.array(*[
                F.struct(F.lit(m).alias("measure"), F.lit(None).cast("string").alias("category"),
                         key_text(STORE_DAY).alias("entity"),
                         F.col(c).cast("double").alias("value"))
                for m, c in (("store_net_sales", "net_sales_total"),
                             ("store_transactions", "transactions_total"),
                             ("labor_cost_pct", "labor_cost_pct"))]))))
    if promos is not None:
        length = (F.datediff("end_date", "start_date") + 1).cast("double")
        parts.append(promos.select(
            F.inline(F.array(
                F.struct(F.lit("promo_days").alias("measure"),
                         F.lit(None).cast("string").alias("category"),
                         F.col("promo_id").cast("string").alias("entity"), length.alias("value")),
                F.struct(F.lit("promo_discount").alias("measure"),
                         F.col("promo_type").alias("category"),
                         F.col("promo_id").cast("string").alias("entity"),
                         F.col("discount_pct").cast("double").alias("value")),
                F.struct(F.lit("promo_lift").alias("measure"),
                         F.col("promo_type").alias("category"),
                         F.col("promo_id").cast("string").alias("entity"),
                         F.col("lift_factor").cast("double").alias("value"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def audit_bands(values: DataFrame, bands: list[tuple] | None = None) -> DataFrame:
    """Values outside their inclusive band; a band with a category applies to that category."""
    spark = values.sparkSession
    band_df = spark.createDataFrame(
        bands or DEFAULT_BANDS, "measure string, band_category string, low double, high double")
    cond = (values["measure"] == band_df["measure"]) & (
        band_df["band_category"].isNull() | (values["category"] == band_df["band_category"]))
    joined = values.join(F.broadcast(band_df), cond)
    return joined.where((F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))) \
        .select(values["measure"], "entity", "value", "low", "high")


def margin_benchmarks(detail: DataFrame, departments: DataFrame,
                      benchmarks: list[tuple] | None = None) -> DataFrame:
    """The chain's weighted margin and each department's mean row margin, against bands.

    One rollup computes both levels in a single aggregation.
    """
    spark = detail.sparkSession
    rolled = detail.rollup("department_id").agg(
        F.grouping("department_id").alias("_chain"),
        money_sum("gross_margin").alias("_gm"), money_sum("net_sales").alias("_net"),
        F.avg(F.col("gross_margin_pct").cast("double")).alias("_avg"))
    margin = F.when(F.col("_chain") == 1,
                    F.when(F.col("_net") == 0, F.lit(0.0))
                    .otherwise(F.try_divide(F.col("_gm"), F.col("_net")).cast("double"))) \
        .otherwise(F.coalesce(F.col("_avg"), F.lit(0.0)))
    levels = rolled.select(F.when(F.col("_chain") == 0, F.col("department_id")).alias("department_id"),
                           margin.alias("margin"), "_chain")
    raw = spark.createDataFrame(benchmarks or MARGIN_BENCHMARKS,
                                "department_name string, low double, high double")
    named = raw.join(departments.select("department_id", "department_name"), "department_name",
                     "left").select("department_id", "low", "high",
                                    F.col("department_name").isNull().alias("_for_chain"))
    band_chain = named.where("_for_chain").select(F.col("low").alias("c_low"),
                                                  F.col("high").alias("c_high"))
    band_dept = named.where(~F.col("_for_chain")).select("department_id", "low", "high")
    out = levels.join(F.broadcast(band_dept), "department_id", "left") \
        .join(F.broadcast(band_chain), F.col("_chain") == 1, "left")
    low = F.coalesce("low", "c_low")
    high = F.coalesce("high", "c_high")
    return out.select("department_id", "margin", low.alias("low"), high.alias("high"),
                      F.when(low.isNotNull() & high.isNotNull(),
                             F.col("margin").between(low, high)).alias("in_band"))


def calibrate_bands(detail: DataFrame, summary: DataFrame,
                    quantiles: tuple[float, float] = CALIBRATION_QUANTILES,
                    accuracy: int = 10000) -> DataFrame:
    """Approximate low and high quantiles of each audited measure, per department where
    relevant; ``percentile_approx`` merges partial sketches, so no group is gathered whole."""
    qs = F.array(F.lit(quantiles[0]), F.lit(quantiles[1]))
    per_dept = detail.select(
        F.col("department_id").cast("string").alias("category"),
        F.inline(F.array(
            F.struct(F.lit("gross_margin_pct").alias("measure"),
                     F.col("gross_margin_pct").cast("double").alias("value")),
            F.struct(F.lit("avg_ticket").alias("measure"),
                     F.col("avg_ticket").cast("double").alias("value")))))
    chain = summary.select(
        F.lit("all").alias("category"),
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("value"))
            for m, c in (("net_sales_total", "net_sales_total"),
                         ("transactions_total", "transactions_total"),
                         ("labor_cost_pct", "labor_cost_pct"))])))
    values = per_dept.unionByName(chain).where(F.col("value").isNotNull())
    agg = values.groupBy("measure", "category").agg(
        F.percentile_approx("value", qs, accuracy).alias("_q"), F.count("*").alias("n"))
    return agg.select("measure", "category", F.col("_q")[0].alias("low"),
                      F.col("_q")[1].alias("high"), "n")


def quarantine_reasons(detail: DataFrame, stores: DataFrame, departments: DataFrame) -> DataFrame:
    """Each stored row with the sorted distinct reasons it fails (empty when valid)."""
    known_s = stores.select("store_id", F.lit(True).alias("_ks"))
    known_d = departments.select("department_id", F.lit(True).alias("_kd"))
    rows = detail.join(known_s, "store_id", "left").join(known_d, "department_id", "left")
    checks = F.array_compact(F.array(
        F.when(F.col("units_sold").isNull(), F.lit("null_units_sold")),
        F.when(F.col("avg_ticket").isNull(), F.lit("null_avg_ticket")),
        F.when(F.col("promo_flag").isNull(), F.lit("null_promo_flag")),
        F.when(F.col("_ks").isNull(), F.lit("unknown_store")),
        F.when(F.col("_kd").isNull(), F.lit("unknown_department"))))
    reasons = F.array_sort(F.array_distinct(F.concat(checks, identity_rules(rows))))
    return rows.withColumn("reasons", reasons).drop("_ks", "_kd")


def closed_loop(detail: DataFrame, summary: DataFrame, log: DataFrame) -> DataFrame:
    """Score the audits against a fault log, per fault type: logged, found, recall, and the
    store-days the type's audit flags that carry no log row at all."""
    spark = detail.sparkSession
    cur_summary = current_summary(summary)
    identity = audit_identities(detail).where(F.col("rule") == "net_mismatch") \
        .select(*STORE_DAY)
    recon = reconcile_summary(detail, cur_summary).where(F.col("finding") == "net_total") \
        .select(*STORE_DAY)
    # What a store-day reports now, and what the log says was taken from it.
    expected = detail.select(*DETAIL_KEY).unionByName(
        log.where(F.col("anomaly_type") == "missing_department").select(*DETAIL_KEY)).distinct()
    grain = audit_grain(detail, expected)
    missing = grain.where(F.col("finding") == "missing").select(*STORE_DAY)
    duplicate = grain.where(F.col("finding") == "duplicate").select(*STORE_DAY)
    margin = audit_bands(band_values(detail, None, None),
                         [("gross_margin_pct", None, 0.0, 0.85)]) \
        .select(F.split("entity", r"\|").alias("_k")) \
        .select(F.to_date(F.col("_k")[0]).alias("date_key"),
                F.col("_k")[1].cast("long").alias("store_id"))
    flagged = identity.unionByName(recon).withColumn("anomaly_type", F.lit("integrity_breach")) \
        .unionByName(missing.withColumn("anomaly_type", F.lit("missing_department"))) \
        .unionByName(margin.withColumn("anomaly_type", F.lit("margin_outlier"))) \
        .unionByName(duplicate.withColumn("anomaly_type", F.lit("duplicate_row"))) \
        .distinct()
    logged_days = log.select(*STORE_DAY, "anomaly_type")
    per_log = logged_days.join(flagged.withColumn("_found", F.lit(True)),
                               [*STORE_DAY, "anomaly_type"], "left")
    scores = per_log.groupBy("anomaly_type").agg(
        F.count("*").alias("logged"), F.count("_found").alias("found"))
    unexplained = flagged.join(log.select(*STORE_DAY).distinct(), STORE_DAY, "left_anti") \
        .groupBy("anomaly_type").agg(F.count("*").alias("unexplained"))
    del spark
    return scores.join(unexplained, "anomaly_type", "left").select(
        "anomaly_type", "logged", "found",
        (F.col("found") / F.col("logged")).cast("double").alias("recall"),
        F.coalesce("unexplained", F.lit(0)).cast("long").alias("unexplained"))


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def run_audit_identities(spark: SparkSession, root: str) -> DataFrame:
    """Identity and validity findings over every stored detail row."""
    return audit_identities(read_table(spark, root, "department_sales"))


def run_reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored detail totals against the current summary."""
    return reconcile_summary(read_table(spark, root, "department_sales"),
                             current_summary(read_table(spark, root, "store_summary")))


def run_audit_grain(spark: SparkSession, root: str) -> DataFrame:
    """Missing, duplicated and unknown detail keys."""
    detail = read_table(spark, root, "department_sales")
    return audit_grain(detail, expected_store_day_keys(detail), read_table(spark, root, "stores"),
                       read_table(spark, root, "departments"))


def run_audit_bands(spark: SparkSession, root: str) -> DataFrame:
    """Stored values outside the default bands."""
    values = band_values(read_table(spark, root, "department_sales"),
                         read_table(spark, root, "store_summary"),
                         read_table(spark, root, "promotions"))
    return audit_bands(values)


def run_margin_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Chain and department margins against the default benchmarks."""
    return margin_benchmarks(read_table(spark, root, "department_sales"),
                             read_table(spark, root, "departments"))


def run_calibrate_bands(spark: SparkSession, root: str) -> DataFrame:
    """1st and 99th percentile bands of the audited measures."""
    return calibrate_bands(read_table(spark, root, "department_sales"),
                           current_summary(read_table(spark, root, "store_summary")))


def run_quarantine_invalid_detail(spark: SparkSession, root: str) -> DataFrame:
    """Split the landed detail into valid and quarantined rows, written side by side."""
    from tillroll.session import new_work_dir

    classified = quarantine_reasons(read_table(spark, root, "department_sales"),
                                    read_table(spark, root, "stores"),
                                    read_table(spark, root, "departments"))
    target = new_work_dir(spark, "quarantine")
    split = classified.withColumn("quarantined", F.size("reasons") > 0)
    split.write.partitionBy("quarantined").parquet(target)
    return spark.read.schema(split.schema).parquet(target).where("quarantined").select(
        *DETAIL_KEY, "loaded_at", "reasons")


def run_audit_closed_loop(spark: SparkSession, root: str) -> DataFrame:
    """How well the audits find the logged faults of the stored data."""
    return closed_loop(read_table(spark, root, "department_sales"),
                       read_table(spark, root, "store_summary"),
                       read_table(spark, root, "anomaly_log"))


# ---------------------------------------------------------------------------------------------
# Default SQL (DuckDB) for the jobs above, over views named as the tables.

AUDIT_IDENTITIES_SQL = """
SELECT date_key, store_id, department_id, loaded_at, rule FROM (
  SELECT *, unnest([
    CASE WHEN abs(net_sales - (gross_sales - discount_amount)) > 0.02 THEN 'net_mismatch' END,
    CASE WHEN abs(gross_margin - (net_sales - cogs)) > 0.02 THEN 'margin_mismatch' END,
    CASE WHEN transactions <> 0 AND abs(avg_ticket - net_sales / transactions) > 0.02 THEN 'ticket_mismatch' END,
    CASE WHEN net_sales <> 0 AND abs(gross_margin_pct - gross_margin / net_sales) > 0.001 THEN 'margin_pct_mismatch' END,
    CASE WHEN gross_sales <> 0 AND abs(discount_rate - discount_amount / gross_sales) > 0.001 THEN 'discount_rate_mismatch' END,
    CASE WHEN discount_amount > 0 AND NOT coalesce(promo_flag, false) THEN 'discount_without_promo' END,
    CASE WHEN gross_sales < 0 THEN 'negative_gross' END,
    CASE WHEN transactions < 1 THEN 'no_transactions' END,
    CASE WHEN units_sold < 1 THEN 'no_units' END]) AS rule
  FROM department_sales)
WHERE rule IS NOT NULL
"""

RECONCILE_SUMMARY_SQL = """
WITH d AS (SELECT date_key, store_id, sum(gross_sales) AS g, sum(net_sales) AS n, sum(transactions) AS t
           FROM department_sales GROUP BY 1, 2),
s AS (SELECT DISTINCT ON (date_key, store_id) * FROM store_summary
      ORDER BY date_key, store_id, loaded_at DESC),
j AS (SELECT coalesce(d.date_key, s.date_key) AS date_key, coalesce(d.store_id, s.store_id) AS store_id,
             d.g, d.n, d.t, s.gross_sales_total AS sg, s.net_sales_total AS sn, s.transactions_total AS st,
             s.labor_cost, s.labor_cost_pct, d.date_key IS NOT NULL AS in_d, s.date_key IS NOT NULL AS in_s
      FROM d FULL OUTER JOIN s ON d.date_key = s.date_key AND d.store_id = s.store_id)
SELECT date_key, store_id, 'gross_total' AS finding, CAST(g AS DOUBLE) AS detail_value, CAST(sg AS DOUBLE) AS summary_value
  FROM j WHERE in_d AND in_s AND abs(g - sg) > 0.05
UNION ALL SELECT date_key, store_id, 'net_total', CAST(n AS DOUBLE), CAST(sn AS DOUBLE) FROM j
  WHERE in_d AND in_s AND abs(n - sn) > 0.05
UNION ALL SELECT date_key, store_id, 'transactions_total', CAST(t AS DOUBLE), CAST(st AS DOUBLE) FROM j
  WHERE in_d AND in_s AND t <> st
UNION ALL SELECT date_key, store_id, 'labor_pct', CAST(labor_cost / sn AS DOUBLE), CAST(labor_cost_pct AS DOUBLE) FROM j
  WHERE in_s AND sn <> 0 AND abs(labor_cost / sn - labor_cost_pct) > 0.001
UNION ALL SELECT date_key, store_id, 'only_in_detail', CAST(n AS DOUBLE), NULL FROM j WHERE in_d AND NOT in_s
UNION ALL SELECT date_key, store_id, 'only_in_summary', NULL, CAST(sn AS DOUBLE) FROM j WHERE in_s AND NOT in_d
"""

AUDIT_GRAIN_SQL = """
WITH present AS (SELECT DISTINCT date_key, store_id, department_id FROM department_sales),
exp AS (SELECT sd.date_key, sd.store_id, dp.department_id
        FROM (SELECT DISTINCT date_key, store_id FROM department_sales) sd
        JOIN (SELECT DISTINCT store_id, department_id FROM department_sales) dp USING (store_id)),
per AS (SELECT date_key, store_id, department_id, loaded_at, count(*) AS n FROM department_sales GROUP BY ALL),
keys AS (SELECT date_key, store_id, department_id, sum(n) AS n FROM per GROUP BY ALL)
SELECT date_key, store_id, department_id, 'missing' AS finding, CAST(0 AS BIGINT) AS row_count
  FROM (SELECT * FROM exp EXCEPT SELECT * FROM present)
UNION ALL SELECT date_key, store_id, department_id, 'duplicate', CAST(sum(n) AS BIGINT)
  FROM per WHERE n > 1 GROUP BY ALL
UNION ALL SELECT k.date_key, k.store_id, k.department_id, 'unknown', CAST(k.n AS BIGINT) FROM keys k
  WHERE k.store_id NOT IN (SELECT store_id FROM stores)
     OR k.department_id NOT IN (SELECT department_id FROM departments)
"""

AUDIT_BANDS_SQL = """
WITH bands(measure, cat, low, high) AS (VALUES
  ('store_net_sales', NULL, 30000.0, 140000.0), ('avg_ticket', NULL, 8.0, 65.0),
  ('store_transactions', NULL, 800.0, 4500.0), ('labor_cost_pct', NULL, 0.09, 0.145),
  ('gross_margin_pct', NULL, 0.0, 0.85), ('promo_days', NULL, 3.0, 10.0),
  ('promo_discount', 'pct_off', 0.10, 0.25), ('promo_lift', 'pct_off', 1.10, 1.20),
  ('promo_discount', 'bogo', 0.40, 0.50), ('promo_lift', 'bogo', 1.25, 1.40),
  ('promo_discount', 'bundle', 0.08, 0.15), ('promo_lift', 'bundle', 1.08, 1.15),
  ('promo_discount', 'loss_leader', 0.25, 0.35), ('promo_lift', 'loss_leader', 1.30, 1.50)),
v AS (
  SELECT 'avg_ticket' AS measure, NULL AS cat, concat_ws('|', date_key, store_id, department_id) AS entity,
         CAST(avg_ticket AS DOUBLE) AS value FROM department_sales
  UNION ALL SELECT 'gross_margin_pct', NULL, concat_ws('|', date_key, store_id, department_id),
         CAST(gross_margin_pct AS DOUBLE) FROM department_sales
  UNION ALL SELECT 'store_net_sales', NULL, concat_ws('|', date_key, store_id), CAST(net_sales_total AS DOUBLE) FROM store_summary
  UNION ALL SELECT 'store_transactions', NULL, concat_ws('|', date_key, store_id), CAST(transactions_total AS DOUBLE) FROM store_summary
  UNION ALL SELECT 'labor_cost_pct', NULL, concat_ws('|', date_key, store_id), CAST(labor_cost_pct AS DOUBLE) FROM store_summary
  UNION ALL SELECT 'promo_days', NULL, CAST(promo_id AS VARCHAR), CAST(end_date - start_date + 1 AS DOUBLE) FROM promotions
  UNION ALL SELECT 'promo_discount', promo_type, CAST(promo_id AS VARCHAR), CAST(discount_pct AS DOUBLE) FROM promotions
  UNION ALL SELECT 'promo_lift', promo_type, CAST(promo_id AS VARCHAR), CAST(lift_factor AS DOUBLE) FROM promotions)
SELECT v.measure, v.entity, v.value, b.low, b.high FROM v JOIN bands b
  ON v.measure = b.measure AND (b.cat IS NULL OR v.cat = b.cat)
WHERE v.value IS NOT NULL AND (v.value < b.low OR v.value > b.high)
"""

MARGIN_BENCHMARKS_SQL = """
WITH b(name, low, high) AS (VALUES (NULL, 0.26, 0.38), ('Produce', 0.42, 0.58), ('Bakery', 0.47, 0.63),
                                   ('Grocery (Center Store)', 0.22, 0.33)),
bd AS (SELECT d.department_id, b.low, b.high FROM b JOIN departments d ON d.department_name = b.name),
chain AS (SELECT NULL::BIGINT AS department_id,
                 CASE WHEN sum(net_sales) = 0 THEN 0.0 ELSE CAST(sum(gross_margin) AS DOUBLE) / CAST(sum(net_sales) AS DOUBLE) END AS margin,
                 (SELECT low FROM b WHERE name IS NULL) AS low, (SELECT high FROM b WHERE name IS NULL) AS high
          FROM department_sales),
dept AS (SELECT s.department_id, avg(CAST(s.gross_margin_pct AS DOUBLE)) AS margin FROM department_sales s GROUP BY 1)
SELECT department_id, margin, low, high, margin BETWEEN low AND high AS in_band FROM chain
UNION ALL
SELECT d.department_id, d.margin, bd.low, bd.high,
       CASE WHEN bd.low IS NOT NULL THEN d.margin BETWEEN bd.low AND bd.high END
FROM dept d LEFT JOIN bd USING (department_id)
"""

QUARANTINE_INVALID_DETAIL_SQL = """
WITH r AS (SELECT d.*, row_number() OVER () AS rid,
                  s.store_id IS NOT NULL AS ks, dep.department_id IS NOT NULL AS kd
           FROM department_sales d
           LEFT JOIN (SELECT DISTINCT store_id FROM stores) s ON s.store_id = d.store_id
           LEFT JOIN (SELECT DISTINCT department_id FROM departments) dep
             ON dep.department_id = d.department_id),
f AS (SELECT rid, date_key, store_id, department_id, loaded_at, unnest([
        CASE WHEN units_sold IS NULL THEN 'null_units_sold' END,
        CASE WHEN avg_ticket IS NULL THEN 'null_avg_ticket' END,
        CASE WHEN promo_flag IS NULL THEN 'null_promo_flag' END,
        CASE WHEN NOT ks THEN 'unknown_store' END,
        CASE WHEN NOT kd THEN 'unknown_department' END,
        CASE WHEN abs(net_sales - (gross_sales - discount_amount)) > 0.02 THEN 'net_mismatch' END,
        CASE WHEN abs(gross_margin - (net_sales - cogs)) > 0.02 THEN 'margin_mismatch' END,
        CASE WHEN transactions <> 0 AND abs(avg_ticket - net_sales / transactions) > 0.02 THEN 'ticket_mismatch' END,
        CASE WHEN net_sales <> 0 AND abs(gross_margin_pct - gross_margin / net_sales) > 0.001 THEN 'margin_pct_mismatch' END,
        CASE WHEN gross_sales <> 0 AND abs(discount_rate - discount_amount / gross_sales) > 0.001 THEN 'discount_rate_mismatch' END,
        CASE WHEN discount_amount > 0 AND NOT coalesce(promo_flag, false) THEN 'discount_without_promo' END,
        CASE WHEN gross_sales < 0 THEN 'negative_gross' END,
        CASE WHEN transactions < 1 THEN 'no_transactions' END,
        CASE WHEN units_sold < 1 THEN 'no_units' END]) AS reason
      FROM r)
SELECT date_key, store_id, department_id, loaded_at, list(DISTINCT reason ORDER BY reason) AS reasons
FROM f WHERE reason IS NOT NULL GROUP BY rid, date_key, store_id, department_id, loaded_at
"""
