"""Landed index API payloads (FRED and BLS JSON bodies) flattened into observation rows.

Bodies are parsed on the executors with ``from_json`` against a declared schema and exploded, so
the work grows with the number of payloads and never passes through the driver. Payloads that
cannot yield rows go to a rejected side output with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.outputs import store_outputs
from tillroll.sources.tables import read_table

FRED_BODY = "struct<observations: array<struct<date: string, value: string>>>"
BLS_BODY = ("struct<status: string, Results: struct<series: array<struct<seriesID: string, "
            "data: array<struct<year: string, period: string, value: string>>>>>>")

# Values the feeds use for "no observation".
FRED_MISSING = ["."]
BLS_MISSING = ["-", "."]
BLS_SUCCESS = "REQUEST_SUCCEEDED"

OBSERVATION_COLUMNS = ["series_id", "series_name", "date", "value", "source"]


def _name_from_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    names = catalog.select("series_id", F.col("series_name").alias("_catalog_name"))
    return rows.join(names, "series_id", "left") \
        .withColumn("series_name", F.coalesce("_catalog_name", "series_id"))


def flatten_fred_payloads(payloads: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """FRED bodies into observations, plus rejected payloads.

    The series id is the payload's requested series; each observation whose value is not the
    missing marker becomes a row. A body without an observations array is rejected.
    """
    fred = payloads.where(F.col("provider") == "fred") \
        .withColumn("_body", F.from_json("body", FRED_BODY))
    has_obs = F.col("_body").isNotNull() & F.col("_body")["observations"].isNotNull()
    rejected = fred.where(~has_obs).select(
        "payload_id", F.lit("fred body has no observations array").alias("reason"))
    obs = fred.where(has_obs).select(
        F.col("requested_series").alias("series_id"),
        F.explode("_body.observations").alias("_o"))
    rows = obs.where(~F.col("_o.value").isin(FRED_MISSING)).select(
        "series_id", F.to_date("_o.date", "yyyy-MM-dd").alias("date"),
        F.col("_o.value").try_cast("double").alias("value"), F.lit("fred").alias("source"))
    return _name_from_catalog(rows, catalog).select(*OBSERVATION_COLUMNS), rejected


def flatten_bls_payloads(payloads: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """BLS batch bodies into monthly observations, plus rejected payloads.

    Only bodies with a succeeded status yield rows. Monthly periods ``M01``..``M12`` are kept
    (``M13`` is the annual average), missing-value markers dropped, and each row is dated to the
    first of its month. An id absent from the catalog keeps the id as its name.
    """
    bls = payloads.where(F.col("provider") == "bls") \
        .withColumn("_body", F.from_json("body", BLS_BODY))
    ok = F.coalesce(F.col("_body.status") == BLS_SUCCESS, F.lit(False))
    rejected = bls.where(~ok).select(
        "payload_id",
        F.concat(F.lit("bls status "), F.coalesce(F.col("_body.status"), F.lit("unreadable")))
        .alias("reason"))
    series = bls.where(ok).select(F.explode("_body.Results.series").alias("_s"))
    points = series.select(F.col("_s.seriesID").alias("series_id"),
                           F.explode("_s.data").alias("_d"))
    period = F.col("_d.period")
    monthly = points.where(period.startswith("M") & (period != "M13")
                           & ~F.col("_d.value").isin(BLS_MISSING))
    rows = monthly.select(
        "series_id",
        F.make_date(F.col("_d.year").cast("int"), F.substring(period, 2, 2).cast("int"),
                    F.lit(1)).alias("date"),
        F.col("_d.value").try_cast("double").alias("value"), F.lit("bls").alias("source"))
    return _name_from_catalog(rows, catalog).select(*OBSERVATION_COLUMNS), rejected


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def run_flatten_fred_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows of every landed FRED payload; rejected payloads are stored beside them."""
    rows, rejected = flatten_fred_payloads(read_table(spark, root, "index_payloads"),
                                    read_table(spark, root, "series_catalog"))
    return store_outputs(spark, "fred-observations", rows=rows, rejected=rejected)["rows"]


def run_flatten_bls_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows of every landed, succeeded BLS payload; rejected ones are stored beside them."""
    rows, rejected = flatten_bls_payloads(read_table(spark, root, "index_payloads"),
                                   read_table(spark, root, "series_catalog"))
    return store_outputs(spark, "bls-observations", rows=rows, rejected=rejected)["rows"]


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named as the tables.

FLATTEN_FRED_PAYLOADS_SQL = """
WITH o AS (
  SELECT requested_series AS series_id,
         unnest(from_json(json_extract(body, '$.observations'), '[{"date":"VARCHAR","value":"VARCHAR"}]')) AS o
  FROM index_payloads WHERE provider = 'fred' AND json_extract(body, '$.observations') IS NOT NULL)
SELECT o.series_id, coalesce(c.series_name, o.series_id) AS series_name,
       CAST(o.o.date AS DATE) AS date, TRY_CAST(o.o.value AS DOUBLE) AS value, 'fred' AS source
FROM o LEFT JOIN series_catalog c USING (series_id)
WHERE o.o.value <> '.'
"""

FLATTEN_BLS_PAYLOADS_SQL = """
WITH s AS (
  SELECT unnest(from_json(json_extract(body, '$.Results.series'),
           '[{"seriesID":"VARCHAR","data":[{"year":"VARCHAR","period":"VARCHAR","value":"VARCHAR"}]}]')) AS s
  FROM index_payloads
  WHERE provider = 'bls' AND json_extract_string(body, '$.status') = 'REQUEST_SUCCEEDED'),
d AS (SELECT s.seriesID AS series_id, unnest(s.data) AS d FROM s)
SELECT d.series_id, coalesce(c.series_name, d.series_id) AS series_name,
       make_date(CAST(d.d.year AS INTEGER), CAST(substr(d.d.period, 2, 2) AS INTEGER), 1) AS date,
       TRY_CAST(d.d.value AS DOUBLE) AS value, 'bls' AS source
FROM d LEFT JOIN series_catalog c USING (series_id)
WHERE starts_with(d.d.period, 'M') AND d.d.period <> 'M13' AND d.d.value NOT IN ('-', '.')
"""
