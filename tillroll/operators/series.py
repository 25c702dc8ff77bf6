"""Economic index series: cleaning, rebasing, as-of lookup, union, coverage and profiles.

Observations are monthly and few (a handful of series); facts are many. Every lookup is
therefore computed at (date, series) grain first and joined to facts on equality keys, so the
facts never take part in a range comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import is_finite
from tillroll.sources.payloads import FLATTEN_BLS_PAYLOADS_SQL, FLATTEN_FRED_PAYLOADS_SQL
from tillroll.sources.tables import read_table

# The index series the restatement needs, by name.
REQUIRED_SERIES = [
    "SENTIMENT", "UNRATE", "AVG_WAGES", "ERS_ALL_FOOD", "ERS_FOOD_HOME", "ERS_FOOD_AWAY",
    "ERS_CEREALS", "ERS_MEATS", "ERS_DAIRY", "ERS_FRUITS_VEG", "ERS_BEVERAGES",
]


def narrow_dates(obs: DataFrame) -> DataFrame:
    """Observation rows with ``date`` = the calendar date of ``obs_date`` (time of day dropped)."""
    if "obs_date" in obs.columns:
        return obs.withColumn("date", F.to_date("obs_date")).drop("obs_date")
    return obs


def clean_observations(obs: DataFrame) -> DataFrame:
    """One usable value per (series_name, date).

    Null and NaN values are dropped. For a repeated (series, date) a row from a source other
    than ``manual`` wins, else the largest value.
    """
    usable = narrow_dates(obs).where(is_finite(F.col("value")))
    best = usable.groupBy("series_name", "date").agg(
        F.max(F.struct((F.col("source") != "manual").alias("_trusted"),
                       F.col("value").alias("value"))).alias("_best"))
    return best.select("series_name", "date", F.col("_best")["value"].alias("value"))


def series_baselines(clean: DataFrame) -> DataFrame:
    """Per series, the value at its earliest date over the whole series."""
    return clean.groupBy("series_name").agg(F.min_by("value", "date").alias("baseline"))


def rebase_series(clean: DataFrame) -> DataFrame:
    """Every observation divided by its series' earliest value (null ratio on a zero baseline).

    The baseline comes from the whole series, never from a filtered part, so a date's ratio does
    not depend on which dates are processed together.
    """
    return clean.join(series_baselines(clean), "series_name").select(
        "series_name", "date", "value", "baseline",
        F.when(F.col("baseline") != 0, F.col("value") / F.col("baseline")).alias("ratio"))


def asof_index_join(dates: DataFrame, clean: DataFrame, names: list[str]) -> DataFrame:
    """For each date and named series, the latest observation on or before the date.

    Each observation is valid from its date until the next one of its series, so the lookup is
    an equi-join on the series name with a range condition against a few dozen rows per series.
    Dates before a series' first observation get nulls.
    """
    valid = clean.where(F.col("series_name").isin(names)).select(
        "series_name", F.col("date").alias("obs_date"), "value",
        F.lead("date").over(Window.partitionBy("series_name").orderBy("date")).alias("_until"))
    grid = dates.select("date_key").distinct() \
        .select("date_key", F.explode(F.array(*[F.lit(n) for n in names])).alias("series_name"))
    cond = (grid["series_name"] == valid["series_name"]) \
        & (grid["date_key"] >= valid["obs_date"]) \
        & (valid["_until"].isNull() | (grid["date_key"] < valid["_until"]))
    return grid.join(valid, cond, "left").select(
        grid["date_key"], grid["series_name"], valid["obs_date"], valid["value"])


def index_ratios(dates: DataFrame, clean: DataFrame, names: list[str]) -> DataFrame:
    """Per date and series: the as-of value over the series baseline (null when missing)."""
    asof = asof_index_join(dates, clean, names)
    return asof.join(series_baselines(clean), "series_name", "left").select(
        "date_key", "series_name",
        F.when(F.col("baseline") != 0, F.col("value") / F.col("baseline")).alias("ratio"))


def union_series(*feeds: DataFrame) -> DataFrame:
    """Union observation feeds by name, drop null values (NaN kept), order by name and date."""
    cols = ["series_id", "series_name", "date", "value", "source"]
    out = None
    for feed in feeds:
        part = narrow_dates(feed).select(*cols)
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("value").isNotNull()).orderBy("series_name", "date")


def series_coverage(obs: DataFrame, required: DataFrame) -> DataFrame:
    """Names required but absent ('missing') and present but not required ('unexpected').

    Present means at least one non-null value; names compare exactly.
    """
    present = obs.where(F.col("value").isNotNull()).select("series_name").distinct()
    req = required.select("series_name").distinct()
    missing = req.subtract(present).withColumn("status", F.lit("missing"))
    unexpected = present.subtract(req).withColumn("status", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def profile_series(obs: DataFrame) -> DataFrame:
    """One row: sorted distinct series names, row count, first and last calendar date."""
    d = narrow_dates(obs)
    return d.agg(F.sort_array(F.collect_set("series_name")).alias("series"),
                 F.count("*").alias("row_count"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def required_names(catalog: DataFrame) -> DataFrame:
    """Series names the catalog marks required."""
    return catalog.where(F.col("required")).select("series_name").distinct()


def required_name_list(catalog: DataFrame) -> list[str]:
    """The catalog's required names, sorted (a few rows of control data)."""
    return sorted(r["series_name"] for r in required_names(catalog).collect())


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def run_rebase_series(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned observation with its series baseline and ratio."""
    return rebase_series(clean_observations(read_table(spark, root, "economic_observations")))


def run_asof_index_join(spark: SparkSession, root: str) -> DataFrame:
    """Latest observation on or before each detail date, for every required series."""
    names = required_name_list(read_table(spark, root, "series_catalog"))
    dates = read_table(spark, root, "department_sales").select("date_key")
    clean = clean_observations(read_table(spark, root, "economic_observations"))
    return asof_index_join(dates, clean, names)


def run_series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Required series missing from the snapshot, and unexpected ones present."""
    return series_coverage(read_table(spark, root, "economic_observations"),
                           required_names(read_table(spark, root, "series_catalog")))


def run_profile_series(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the stored observation snapshot."""
    return profile_series(read_table(spark, root, "economic_observations"))


def run_union_series(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot and both landed feeds as one ordered long table."""
    from tillroll.sources.payloads import flatten_bls_payloads, flatten_fred_payloads

    payloads = read_table(spark, root, "index_payloads")
    catalog = read_table(spark, root, "series_catalog")
    fred, _ = flatten_fred_payloads(payloads, catalog)
    bls, _ = flatten_bls_payloads(payloads, catalog)
    return union_series(read_table(spark, root, "economic_observations"), fred, bls)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named as the tables.

_CLEAN_SQL = """
clean AS (SELECT series_name, date, arg_max(value, (source <> 'manual', value)) AS value
          FROM (SELECT series_name, CAST(obs_date AS DATE) AS date, value, source
                FROM economic_observations WHERE value IS NOT NULL AND NOT isnan(value))
          GROUP BY series_name, date),
base AS (SELECT series_name, arg_min(value, date) AS baseline FROM clean GROUP BY series_name)
"""

REBASE_SERIES_SQL = "WITH " + _CLEAN_SQL + """
SELECT c.series_name, c.date, c.value, b.baseline,
       CASE WHEN b.baseline <> 0 THEN c.value / b.baseline END AS ratio
FROM clean c JOIN base b USING (series_name)
"""

ASOF_INDEX_JOIN_SQL = "WITH " + _CLEAN_SQL + """,
req AS (SELECT DISTINCT series_name FROM series_catalog WHERE required),
grid AS (SELECT d.date_key, r.series_name FROM (SELECT DISTINCT date_key FROM department_sales) d, req r)
SELECT g.date_key, g.series_name, c.date AS obs_date, c.value
FROM grid g ASOF LEFT JOIN clean c ON g.series_name = c.series_name AND g.date_key >= c.date
"""

SERIES_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT series_name FROM economic_observations WHERE value IS NOT NULL),
r AS (SELECT DISTINCT series_name FROM series_catalog WHERE required)
SELECT series_name, 'missing' AS status FROM (SELECT * FROM r EXCEPT SELECT * FROM p)
UNION ALL
SELECT series_name, 'unexpected' FROM (SELECT * FROM p EXCEPT SELECT * FROM r)
"""

PROFILE_SERIES_SQL = """
SELECT list_sort(list(DISTINCT series_name)) AS series, count(*) AS row_count,
       min(CAST(obs_date AS DATE)) AS first_date, max(CAST(obs_date AS DATE)) AS last_date
FROM economic_observations
"""

UNION_SERIES_SQL = f"""
SELECT * FROM (
  SELECT series_id, series_name, CAST(obs_date AS DATE) AS date, value, source
  FROM economic_observations
  UNION ALL SELECT * FROM ({FLATTEN_FRED_PAYLOADS_SQL})
  UNION ALL SELECT * FROM ({FLATTEN_BLS_PAYLOADS_SQL}))
WHERE value IS NOT NULL
"""
