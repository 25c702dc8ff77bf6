"""Promotion interval operators: the live promotion per fact row, every live promotion per date,
overlap detection, greedy conflict resolution and schedule validation.

Interval joins are resolved at department-day grain first: each valid promotion is expanded to its
days and reduced to one winner per (department, day). That table is bounded by departments x days
whatever the number of promotions, and the facts then meet it in a plain equi-join, so a fact row
matches at most one row and no department's promotions are compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schemas import RATE
from tillroll.sources.tables import read_table

# Default discount and lift bands per promotion type (inclusive): type, discount low/high,
# lift low/high.
PROMO_TYPE_BANDS = [
    ("pct_off", 0.10, 0.25, 1.10, 1.20),
    ("bogo", 0.40, 0.50, 1.25, 1.40),
    ("bundle", 0.08, 0.15, 1.08, 1.15),
    ("loss_leader", 0.25, 0.35, 1.30, 1.50),
]

# Default promotion length band, in days (inclusive).
PROMO_LENGTH_BAND = (3, 10)


def valid_intervals(promos: DataFrame) -> DataFrame:
    """Promotions whose interval is well formed (start on or before end)."""
    return promos.where(F.col("start_date") <= F.col("end_date"))


def promotion_days(promos: DataFrame, *cols: str) -> DataFrame:
    """One row per valid promotion and day it is live, with the requested columns."""
    return valid_intervals(promos).select(
        *cols, F.explode(F.sequence("start_date", "end_date")).alias("date_key"))


def winning_promotion_days(promos: DataFrame) -> DataFrame:
    """The winning promotion per (department, day): lowest promo_id among valid live ones."""
    live = promos.where(F.col("discount_pct").isNotNull())
    days = promotion_days(live, "department_id", "promo_id")
    winners = days.groupBy("department_id", "date_key").agg(F.min("promo_id").alias("promo_id"))
    terms = live.select("promo_id", "discount_pct", "lift_factor")
    return winners.join(terms, "promo_id")


def join_promotions(facts: DataFrame, promos: DataFrame) -> DataFrame:
    """Attach the first live promotion of each fact row's department and date.

    Adds promo_id (null when none), discount_pct (0 when none), lift_factor (1 when none) and
    promo_flag. Rows never multiply: each (department, day) has at most one winner.
    """
    winners = winning_promotion_days(promos)
    joined = facts.join(winners, ["department_id", "date_key"], "left")
    return joined.withColumns({
        "discount_pct": F.coalesce(F.col("discount_pct"), F.lit(0)).cast(RATE),
        "lift_factor": F.coalesce(F.col("lift_factor"), F.lit(1)).cast(RATE),
        "promo_flag": F.col("promo_id").isNotNull(),
    })


def active_promotions(dates: DataFrame, promos: DataFrame, departments: DataFrame) -> DataFrame:
    """Every valid promotion live on each given date, labelled for a report line."""
    days = promotion_days(promos, "promo_id", "department_id", "promo_name", "discount_pct",
                          "end_date")
    live = days.join(dates.select("date_key").distinct(), "date_key")
    names = departments.select("department_id", "department_name")
    return live.join(names, "department_id", "left").select(
        "date_key", "promo_id", "promo_name",
        F.coalesce(F.col("department_name"), F.col("department_id").cast("string"))
        .alias("department_name"),
        F.round(F.col("discount_pct") * 100, 0).cast("int").alias("discount_whole"),
        F.concat_ws("/", F.month("end_date").cast("string"), F.dayofmonth("end_date")
                    .cast("string")).alias("ends"),
    )


def promotion_overlaps(promos: DataFrame) -> DataFrame:
    """Promotions that start on or before the latest end of any earlier-starting promotion of
    their department (ordered by start date, then promo_id); nested intervals are all found.

    The running maximum is split by start month so no department is sorted in one task: the
    latest end among earlier months comes from a small per-(department, month) table, and only
    the rows of one department-month are ordered together.
    """
    valid = valid_intervals(promos).select(
        "promo_id", "department_id", "start_date", "end_date",
        F.trunc("start_date", "month").alias("_month"))
    per_month = valid.groupBy("department_id", "_month").agg(F.max("end_date").alias("_m_end"))
    earlier = Window.partitionBy("department_id").orderBy("_month") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior_months = per_month.select(
        "department_id", "_month", F.max("_m_end").over(earlier).alias("_prior_end"))
    within = Window.partitionBy("department_id", "_month").orderBy("start_date", "promo_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = valid.withColumn("_within_end", F.max("end_date").over(within)) \
        .join(prior_months, ["department_id", "_month"], "left")
    blocking = F.greatest("_within_end", "_prior_end")
    return ranked.withColumn("blocking_end", blocking) \
        .where(F.col("start_date") <= F.col("blocking_end")) \
        .select("promo_id", "department_id", "start_date", "end_date", "blocking_end")


def resolve_promotion_conflicts(candidates: DataFrame, horizon_start: str, horizon_end: str,
                                quota: int | None = None) -> DataFrame:
    """Accept proposed promotions greedily in ascending promo_id within each start month.

    A candidate is accepted when it shares no day with an already accepted promotion of its
    department; a rejected one blocks nothing. Ends are clipped to the start month and the
    horizon. With a quota, a month stops after ``quota`` acceptances or ``8 x quota`` tries.
    Accepted promotions are numbered 1, 2, ... by month, then acceptance order.
    """
    clipped = valid_intervals(candidates) \
        .where(F.col("start_date").between(F.to_date(F.lit(horizon_start)),
                                           F.to_date(F.lit(horizon_end)))) \
        .select("promo_id", "department_id", "start_date",
                F.least("end_date", F.last_day("start_date"),
                        F.to_date(F.lit(horizon_end))).alias("end_date"),
                F.trunc("start_date", "month").alias("_month"))
    # Each promotion covers days of a single month, so a 31-bit day mask describes it.
    day_mask = F.expr("shiftleft(1L, day(end_date)) - shiftleft(1L, day(start_date) - 1)")
    masked = clipped.withColumn("_mask", day_mask)
    if quota is None:
        accepted = _accept_unlimited(masked)
    else:
        accepted = _accept_with_quota(masked, quota)
    return _number_by_month(accepted)


def _accept_unlimited(masked: DataFrame) -> DataFrame:
    # Without a quota each (month, department) decides alone. Of candidates with the same
    # interval only the first can ever be accepted, so each group folds over at most
    # 31 x 32 / 2 distinct intervals, whatever the number of candidates.
    distinct = masked.groupBy("_month", "department_id", "_mask").agg(
        F.min("promo_id").alias("promo_id"))
    groups = distinct.groupBy("_month", "department_id").agg(
        F.sort_array(F.collect_list(F.struct("promo_id", "_mask"))).alias("_c"))
    folded = groups.select(
        "_month", "department_id",
        F.aggregate(
            "_c", F.struct(F.lit(0).cast("long").alias("taken"),
                           F.array().cast("array<long>").alias("ids")),
            lambda acc, c: F.when(
                (acc["taken"].bitwiseAND(c["_mask"])) == 0,
                F.struct((acc["taken"].bitwiseOR(c["_mask"])).alias("taken"),
                         F.array_append(acc["ids"], c["promo_id"]).alias("ids")))
            .otherwise(acc))["ids"].alias("_ids"))
    ids = folded.select("_month", F.explode("_ids").alias("promo_id"))
    return masked.join(ids, ["_month", "promo_id"])


def _accept_with_quota(masked: DataFrame, quota: int) -> DataFrame:
    # With a quota only the first 8 x quota candidates of a month can be tried, so each month's
    # fold is bounded by the parameter; the department masks travel in the accumulator.
    first = Window.partitionBy("_month").orderBy("promo_id")
    tried = masked.withColumn("_rank", F.row_number().over(first)) \
        .where(F.col("_rank") <= 8 * quota)
    groups = tried.groupBy("_month").agg(
        F.sort_array(F.collect_list(F.struct("promo_id", "department_id", "_mask"))).alias("_c"))
    start = F.struct(F.lit(0).alias("n"), F.create_map().cast("map<bigint,bigint>").alias("m"),
                     F.array().cast("array<long>").alias("ids"))

    def step(acc, c):
        taken = F.coalesce(F.element_at(acc["m"], c["department_id"]), F.lit(0).cast("long"))
        ok = (acc["n"] < quota) & (taken.bitwiseAND(c["_mask"]) == 0)
        updated = F.map_concat(
            F.map_filter(acc["m"], lambda k, v: k != c["department_id"]),
            F.create_map(c["department_id"], taken.bitwiseOR(c["_mask"])))
        return F.when(ok, F.struct((acc["n"] + 1).alias("n"), updated.alias("m"),
                                   F.array_append(acc["ids"], c["promo_id"]).alias("ids"))) \
            .otherwise(acc)

    folded = groups.select("_month", F.aggregate("_c", start, step)["ids"].alias("_ids"))
    ids = folded.select("_month", F.explode("_ids").alias("promo_id"))
    return masked.join(ids, ["_month", "promo_id"])


def _number_by_month(accepted: DataFrame) -> DataFrame:
    # Offsets per month come from a running sum over the small per-month count table.
    counts = accepted.groupBy("_month").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_month",
        (F.sum("_n").over(Window.orderBy("_month")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    within = Window.partitionBy("_month").orderBy("promo_id")
    numbered = accepted.withColumn("_pos", F.row_number().over(within)) \
        .join(offsets, "_month")
    return numbered.select(
        (F.coalesce("_offset", F.lit(0)) + F.col("_pos")).cast("long").alias("new_id"),
        "promo_id", "department_id", "start_date", "end_date")


def type_bands() -> list[tuple[str, str, float, float]]:
    """Discount and lift bands as (measure, promo_type, low, high) rows."""
    rows = []
    for ptype, dlo, dhi, llo, lhi in PROMO_TYPE_BANDS:
        rows.append(("promo_discount", ptype, dlo, dhi))
        rows.append(("promo_lift", ptype, llo, lhi))
    return rows


def validate_promotions(promos: DataFrame, length_band: tuple[int, int] = PROMO_LENGTH_BAND,
                        bands: list[tuple[str, float, float, float, float]] | None = None
                        ) -> DataFrame:
    """One row per promotion and failed check; the checks are independent."""
    spark = promos.sparkSession
    band_df = spark.createDataFrame(
        bands or PROMO_TYPE_BANDS,
        "promo_type string, d_lo double, d_hi double, l_lo double, l_hi double")
    length = F.datediff("end_date", "start_date") + 1
    disc = F.col("discount_pct").cast("double")
    lift = F.col("lift_factor").cast("double")
    checked = promos.join(F.broadcast(band_df), "promo_type", "left").select(
        "promo_id",
        F.array_compact(F.array(
            F.when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start")),
            F.when((F.col("start_date") <= F.col("end_date"))
                   & ~length.between(length_band[0], length_band[1]),
                   F.lit("length_out_of_band")),
            F.when(~disc.between(F.col("d_lo"), F.col("d_hi")), F.lit("discount_out_of_band")),
            F.when(~lift.between(F.col("l_lo"), F.col("l_hi")), F.lit("lift_out_of_band")),
            F.when(F.col("discount_pct").isNull(), F.lit("missing_discount")),
        )).alias("_checks"))
    per_row = checked.select("promo_id", F.explode("_checks").alias("check"))
    overlaps = promotion_overlaps(promos).select("promo_id", F.lit("overlap").alias("check"))
    return per_row.unionByName(overlaps)


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def run_join_promotions(spark: SparkSession, root: str) -> DataFrame:
    """The first live promotion of every stored detail row (repeats kept)."""
    detail = read_table(spark, root, "department_sales").select(
        "date_key", "store_id", "department_id")
    out = join_promotions(detail, read_table(spark, root, "promotions"))
    return out.select("date_key", "store_id", "department_id", "promo_id", "discount_pct",
                      "lift_factor", "promo_flag")


def run_active_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Every promotion live on each detail date, with report labels."""
    dates = read_table(spark, root, "department_sales").select("date_key")
    return active_promotions(dates, read_table(spark, root, "promotions"),
                             read_table(spark, root, "departments"))


def run_promotion_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Promotions overlapping an earlier-starting one of their department."""
    return promotion_overlaps(read_table(spark, root, "promotions"))


def run_resolve_promotion_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Greedy acceptance of the stored schedule over 2023-2025 without a monthly quota."""
    return resolve_promotion_conflicts(read_table(spark, root, "promotions"),
                                       "2023-01-01", "2025-12-31")


def run_validate_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Schedule checks: intervals, lengths, discount and lift bands, overlaps."""
    return validate_promotions(read_table(spark, root, "promotions"))


# ---------------------------------------------------------------------------------------------
# Default SQL (DuckDB) for the jobs above, over views named as the tables.

JOIN_PROMOTIONS_SQL = """
WITH w AS (
  SELECT d.date_key, d.store_id, d.department_id, d.rid,
         min(p.promo_id) AS promo_id
  FROM (SELECT *, row_number() OVER () AS rid FROM department_sales) d
  LEFT JOIN promotions p
    ON p.department_id = d.department_id AND p.start_date <= p.end_date
   AND p.discount_pct IS NOT NULL AND d.date_key BETWEEN p.start_date AND p.end_date
  GROUP BY d.date_key, d.store_id, d.department_id, d.rid)
SELECT w.date_key, w.store_id, w.department_id, w.promo_id,
       CAST(coalesce(p.discount_pct, 0) AS DECIMAL(18,4)) AS discount_pct,
       CAST(coalesce(p.lift_factor, 1) AS DECIMAL(18,4)) AS lift_factor,
       w.promo_id IS NOT NULL AS promo_flag
FROM w LEFT JOIN promotions p USING (promo_id)
"""

ACTIVE_PROMOTIONS_SQL = """
SELECT d.date_key, p.promo_id, p.promo_name,
       coalesce(dep.department_name, CAST(p.department_id AS VARCHAR)) AS department_name,
       CAST(round(p.discount_pct * 100) AS INTEGER) AS discount_whole,
       CAST(month(p.end_date) AS VARCHAR) || '/' || CAST(day(p.end_date) AS VARCHAR) AS ends
FROM (SELECT DISTINCT date_key FROM department_sales) d
JOIN promotions p ON p.start_date <= p.end_date AND d.date_key BETWEEN p.start_date AND p.end_date
LEFT JOIN departments dep ON dep.department_id = p.department_id
"""

PROMOTION_OVERLAPS_SQL = """
WITH v AS (SELECT * FROM promotions WHERE start_date <= end_date),
b AS (SELECT promo_id, department_id, start_date, end_date,
             max(end_date) OVER (PARTITION BY department_id ORDER BY start_date, promo_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS blocking_end
      FROM v)
SELECT * FROM b WHERE start_date <= blocking_end
"""

VALIDATE_PROMOTIONS_SQL = """
WITH bands(promo_type, d_lo, d_hi, l_lo, l_hi) AS (VALUES
  ('pct_off', 0.10, 0.25, 1.10, 1.20), ('bogo', 0.40, 0.50, 1.25, 1.40),
  ('bundle', 0.08, 0.15, 1.08, 1.15), ('loss_leader', 0.25, 0.35, 1.30, 1.50)),
p AS (SELECT p.*, b.d_lo, b.d_hi, b.l_lo, b.l_hi FROM promotions p LEFT JOIN bands b USING (promo_type)),
ov AS (SELECT promo_id FROM (
         SELECT promo_id, start_date, max(end_date) OVER (PARTITION BY department_id
           ORDER BY start_date, promo_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS be
         FROM promotions WHERE start_date <= end_date) WHERE start_date <= be)
SELECT promo_id, 'end_before_start' AS "check" FROM p WHERE end_date < start_date
UNION ALL SELECT promo_id, 'length_out_of_band' FROM p
  WHERE start_date <= end_date AND (end_date - start_date + 1) NOT BETWEEN 3 AND 10
UNION ALL SELECT promo_id, 'discount_out_of_band' FROM p
  WHERE CAST(discount_pct AS DOUBLE) NOT BETWEEN d_lo AND d_hi
UNION ALL SELECT promo_id, 'lift_out_of_band' FROM p
  WHERE CAST(lift_factor AS DOUBLE) NOT BETWEEN l_lo AND l_hi
UNION ALL SELECT promo_id, 'missing_discount' FROM p WHERE discount_pct IS NULL
UNION ALL SELECT promo_id, 'overlap' FROM ov
"""
