"""Keyed sampling: reproducible jitter, weighted category draws and fault-target selection.

Every draw is a hash of (seed, purpose, row key), so the result is the same under any
partitioning, row order, retry or split of the input, and the work stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keyed_random import standard_normal, uniform
from tillroll.functions.numeric import clamp, r4, scale_money
from tillroll.schemas import ANOMALY_TYPES, RATE
from tillroll.sources.tables import read_table

DETAIL_KEY = ["date_key", "store_id", "department_id"]
STORE_DAY = ["date_key", "store_id"]

DEFAULT_SEED = 42

# Default noise: sigma of the sales factor, and the clip applied to every factor.
GROSS_SIGMA = 0.04
JITTER_CLIP = (0.88, 1.12)

# Default promotion type mix outside peak months, with each type's discount range.
PROMO_TYPE_WEIGHTS = [
    ("pct_off", 0.45, 0.10, 0.25),
    ("bogo", 0.15, 0.40, 0.50),
    ("bundle", 0.30, 0.08, 0.15),
    ("loss_leader", 0.10, 0.25, 0.35),
]

# Default fault mix: the chance a store-day gets a fault, and the weight of each type.
FAULT_RATE = 0.05
FAULT_WEIGHTS = {"integrity_breach": 0.4, "missing_department": 0.3, "margin_outlier": 0.2,
                 "duplicate_row": 0.1}


def jitter_measures(df: DataFrame, keys: list[str], sigmas: dict[str, float], seed: int,
                    clip: tuple[float, float] = JITTER_CLIP) -> DataFrame:
    """For each measure m: ``m_factor = clip(1 + sigma x z)`` and ``m_jittered = r2(m x factor)``.

    z is a standard normal drawn from (seed, measure name, row key); extremes are clipped.
    """
    out = df
    for measure, sigma in sigmas.items():
        z = standard_normal(seed, f"jitter:{measure}", keys)
        factor = clamp(F.lit(1.0) + F.lit(float(sigma)) * z, *clip)
        out = out.withColumn(f"{measure}_factor", factor) \
            .withColumn(f"{measure}_jittered", scale_money(F.col(measure), F.col(f"{measure}_factor")))
    return out


def _weighted_pick(u: Column, options: list[tuple]) -> tuple[Column, Column, Column]:
    """The category whose cumulative-weight slot [lower, upper) holds u, and its value range."""
    total = float(sum(o[1] for o in options))
    lowers, edge = [], 0.0
    for option in options:
        lowers.append(edge / total)
        edge += option[1]
    # Test the highest slot first, so each row lands in the last slot whose lower edge it passes.
    ordered = list(zip(lowers, options))[::-1]
    name = lo = hi = None
    for lower, option in ordered:
        cond = u >= F.lit(lower)
        value_lo = F.lit(float(option[2])) if len(option) > 2 else F.lit(None).cast("double")
        value_hi = F.lit(float(option[3])) if len(option) > 2 else F.lit(None).cast("double")
        if name is None:
            name, lo, hi = (F.when(cond, F.lit(option[0])), F.when(cond, value_lo),
                            F.when(cond, value_hi))
        else:
            name, lo, hi = (name.when(cond, F.lit(option[0])), lo.when(cond, value_lo),
                            hi.when(cond, value_hi))
    return name, lo, hi


def assign_weighted(df: DataFrame, keys: list[str], weights, seed: int,
                    category: str = "category", value: str = "value",
                    by: str | None = None) -> DataFrame:
    """Give each row a category drawn with probability weight / total, and a value drawn
    uniformly in that category's range, rounded to four places.

    ``weights`` is a list of (category, weight, low, high); with ``by``, a dict from the stratum
    value to such a list (rows of an unlisted stratum get nulls).
    """
    u = uniform(seed, f"assign:{category}", keys)
    v = uniform(seed, f"assign:{value}", keys)
    if by is None:
        name, lo, hi = _weighted_pick(u, weights)
    else:
        name, lo, hi = (F.lit(None).cast("string"), F.lit(None).cast("double"),
                        F.lit(None).cast("double"))
        for stratum, options in weights.items():
            n, a, b = _weighted_pick(u, options)
            hit = F.col(by) == F.lit(stratum)
            name, lo, hi = (F.when(hit, n).otherwise(name), F.when(hit, a).otherwise(lo),
                            F.when(hit, b).otherwise(hi))
    return df.withColumn(category, name).withColumn(value, r4(lo + (hi - lo) * v))


def sample_fault_targets(detail: DataFrame, seed: int = DEFAULT_SEED, rate: float = FAULT_RATE,
                         weights: dict[str, float] | None = None) -> DataFrame:
    """At most one fault per store-day: chosen with probability ``rate``, given a weighted type
    and one of its present departments, uniformly.

    The choice of store-day is a function of its key alone, so rows of unchosen store-days are
    dropped in the scan; only chosen store-days are aggregated, to pick their department.
    """
    weights = weights or FAULT_WEIGHTS
    chosen = detail.where(uniform(seed, "fault:store-day", STORE_DAY) < F.lit(rate))
    ranked = chosen.select(*STORE_DAY, "department_id",
                           uniform(seed, "fault:department", DETAIL_KEY).alias("_rank"))
    picked = ranked.groupBy(*STORE_DAY).agg(F.min_by("department_id", "_rank")
                                            .alias("department_id"))
    options = [(t, float(weights[t])) for t in ANOMALY_TYPES if weights.get(t, 0) > 0]
    kind, _, _ = _weighted_pick(uniform(seed, "fault:type", STORE_DAY), options)
    return picked.withColumn("anomaly_type", kind)


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def _current(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.operators.current import current_detail

    return current_detail(read_table(spark, root, "department_sales"))


def run_jitter_measures(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible clipped jitter of gross sales on every current detail row."""
    out = jitter_measures(_current(spark, root), DETAIL_KEY, {"gross_sales": GROSS_SIGMA},
                          DEFAULT_SEED)
    return out.select(*DETAIL_KEY, F.col("gross_sales_factor").alias("factor"),
                      "gross_sales_jittered").withColumnRenamed("gross_sales_jittered",
                                                                 "gross_jittered")


def run_assign_weighted(spark: SparkSession, root: str) -> DataFrame:
    """A promotion type and discount for every stored promotion, from the default mix."""
    promos = read_table(spark, root, "promotions").select("promo_id")
    out = assign_weighted(promos, ["promo_id"], PROMO_TYPE_WEIGHTS, DEFAULT_SEED,
                          category="promo_type", value="discount_pct")
    return out.select("promo_id", "promo_type", F.col("discount_pct").cast(RATE))


def run_sample_fault_targets(spark: SparkSession, root: str) -> DataFrame:
    """Fault targets over the current detail's store-days with the default mix."""
    return sample_fault_targets(_current(spark, root)).select(
        *STORE_DAY, "department_id", "anomaly_type")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named as the tables. The keyed draws are
# restated with DuckDB's own md5 and hex parsing; the category edges are the same doubles.


def uniform_sql(purpose: str, keys: list[str], seed: int = DEFAULT_SEED) -> str:
    """The keyed uniform draw of ``keyed_random.uniform`` as a DuckDB expression."""
    parts = ", ".join([f"'{seed}'", f"'{purpose}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return ("((CAST(CAST(('0x' || substr(md5(concat_ws('|', " + parts + ")), 1, 13)) AS BIGINT)"
            " AS DOUBLE) + 0.5) / 4503599627370496.0)")


def _pick_sql(u: str, options: list[tuple]) -> tuple[str, str, str]:
    total = float(sum(o[1] for o in options))
    lowers, edge = [], 0.0
    for option in options:
        lowers.append(edge / total)
        edge += option[1]
    name, lo, hi = [], [], []
    for lower, option in list(zip(lowers, options))[::-1]:
        cond = f"{u} >= CAST('{lower!r}' AS DOUBLE)"
        name.append(f"WHEN {cond} THEN '{option[0]}'")
        if len(option) > 2:
            lo.append(f"WHEN {cond} THEN CAST('{float(option[2])!r}' AS DOUBLE)")
            hi.append(f"WHEN {cond} THEN CAST('{float(option[3])!r}' AS DOUBLE)")
    def case(arms: list[str]) -> str:
        return "CASE " + " ".join(arms) + " END" if arms else "NULL"

    return case(name), case(lo), case(hi)


_TYPE, _LO, _HI = _pick_sql("u", PROMO_TYPE_WEIGHTS)

ASSIGN_WEIGHTED_SQL = f"""
SELECT promo_id, {_TYPE} AS promo_type,
       CAST(round({_LO} + ({_HI} - {_LO}) * v, 4) AS DECIMAL(18,4)) AS discount_pct
FROM (SELECT promo_id, {uniform_sql("assign:promo_type", ["promo_id"])} AS u,
             {uniform_sql("assign:discount_pct", ["promo_id"])} AS v FROM promotions)
"""

_FAULT_TYPE, _, _ = _pick_sql(
    "u_type", [(t, float(FAULT_WEIGHTS[t])) for t in ANOMALY_TYPES if FAULT_WEIGHTS.get(t, 0) > 0])

SAMPLE_FAULT_TARGETS_SQL = f"""
WITH cur AS (SELECT DISTINCT date_key, store_id, department_id FROM department_sales),
u AS (SELECT *, {uniform_sql("fault:store-day", STORE_DAY)} AS u_day,
             {uniform_sql("fault:department", DETAIL_KEY)} AS u_dep,
             {uniform_sql("fault:type", STORE_DAY)} AS u_type FROM cur)
SELECT date_key, store_id, arg_min(department_id, u_dep) AS department_id,
       any_value({_FAULT_TYPE}) AS anomaly_type
FROM u WHERE u_day < {FAULT_RATE} GROUP BY date_key, store_id
"""
