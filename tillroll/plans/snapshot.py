"""Publishing an index snapshot: flatten landed payloads, gate on the required series, write the
observations and their profile together, or nothing.

A snapshot folder holds ``observations/`` (Parquet), ``profile/`` (JSON) and a ``_PUBLISHED``
marker written last. Readers treat a folder without the marker as unpublished, so a failure
between the two writes never exposes half a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.series import narrow_dates, profile_series, required_name_list, \
    union_series
from tillroll.sinks.fs import path_exists, write_text_file
from tillroll.sources.payloads import FLATTEN_BLS_PAYLOADS_SQL, FLATTEN_FRED_PAYLOADS_SQL, \
    flatten_bls_payloads, flatten_fred_payloads
from tillroll.sources.tables import read_table

OBSERVATION_COLUMNS = ["series_id", "series_name", "date", "value", "source"]
MARKER = "_PUBLISHED"


def is_published(spark: SparkSession, folder: str) -> bool:
    """Whether a snapshot folder was completely published."""
    return path_exists(spark, f"{folder.rstrip('/')}/{MARKER}")


def _names(df: DataFrame) -> list[str]:
    return sorted(r["series_name"] for r in df.select("series_name").distinct().collect())


def publish_observations(spark: SparkSession, obs: DataFrame, required: list[str],
                         folder: str) -> tuple[bool, list[str], DataFrame]:
    """Write observations and profile if every required name has a row; returns
    (published, missing names, profile)."""
    present = set(_names(obs))
    missing = sorted(n for n in required if n not in present)
    if missing:
        return False, missing, None
    rows = obs.select(*OBSERVATION_COLUMNS)
    base = folder.rstrip("/")
    rows.write.parquet(f"{base}/observations")
    stored = spark.read.parquet(f"{base}/observations")
    profile = profile_series(stored)
    profile.coalesce(1).write.json(f"{base}/profile")
    write_text_file(spark, f"{base}/{MARKER}", "")
    return True, [], profile


def publish_series_snapshot(spark: SparkSession, obs: DataFrame, catalog: DataFrame,
                            folder: str) -> DataFrame:
    """Publish non-null observations (dates narrowed) with their profile, or nothing.

    Returns the profile: sorted series names, row count and date span; when a required series is
    missing, the missing names with a zero count and no dates.
    """
    clean = narrow_dates(obs).where(F.col("value").isNotNull())
    published, missing, profile = publish_observations(
        spark, clean, required_name_list(catalog), folder)
    if published:
        return profile
    return spark.createDataFrame(
        [(missing, 0, None, None)],
        "series array<string>, row_count bigint, first_date date, last_date date")


def index_snapshot_refresh(spark: SparkSession, payloads: DataFrame, catalog: DataFrame,
                           folder: str) -> tuple[DataFrame, DataFrame]:
    """Flatten FRED and BLS payloads, union them and publish when all required series are
    present. Returns (status row, rejected payloads)."""
    fred, fred_rejected = flatten_fred_payloads(payloads, catalog)
    bls, bls_rejected = flatten_bls_payloads(payloads, catalog)
    obs = union_series(fred, bls)
    required = required_name_list(catalog)
    present = _names(obs)
    unexpected = sorted(n for n in present if n not in set(required))
    published, missing, profile = publish_observations(spark, obs, required, folder)
    if published:
        p = profile.first()
        row = (True, missing, unexpected, p["row_count"], p["first_date"], p["last_date"])
    else:
        row = (False, missing, unexpected, 0, None, None)
    status = spark.createDataFrame(
        [row], "published boolean, missing array<string>, unexpected array<string>, "
               "row_count bigint, first_date date, last_date date")
    return status, fred_rejected.unionByName(bls_rejected)


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def run_publish_series_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored observations as a new snapshot, gated on the required series."""
    from tillroll.session import new_work_dir

    return publish_series_snapshot(spark, read_table(spark, root, "economic_observations"),
                                   read_table(spark, root, "series_catalog"),
                                   new_work_dir(spark, "series-snapshot"))


def run_index_snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new snapshot from the landed payloads; the rejected payloads are kept beside it."""
    from tillroll.session import new_work_dir

    folder = new_work_dir(spark, "index-snapshot")
    status, rejected = index_snapshot_refresh(spark, read_table(spark, root, "index_payloads"),
                                              read_table(spark, root, "series_catalog"), folder)
    rejected.write.parquet(f"{folder}-rejected")
    return status


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named as the tables.

PUBLISH_SERIES_SNAPSHOT_SQL = """
WITH o AS (SELECT series_name, CAST(obs_date AS DATE) AS d FROM economic_observations WHERE value IS NOT NULL),
req AS (SELECT DISTINCT series_name FROM series_catalog WHERE required),
miss AS (SELECT series_name FROM req EXCEPT SELECT series_name FROM o)
SELECT CASE WHEN (SELECT count(*) FROM miss) = 0 THEN (SELECT list_sort(list(DISTINCT series_name)) FROM o)
            ELSE (SELECT list_sort(list(series_name)) FROM miss) END AS series,
       CASE WHEN (SELECT count(*) FROM miss) = 0 THEN (SELECT count(*) FROM o) ELSE 0 END AS row_count,
       CASE WHEN (SELECT count(*) FROM miss) = 0 THEN (SELECT min(d) FROM o) END AS first_date,
       CASE WHEN (SELECT count(*) FROM miss) = 0 THEN (SELECT max(d) FROM o) END AS last_date
"""

# The payload refresh: both flattenings unioned with duplicates kept and null values dropped, then
# gated on the required catalog names exactly as the stored-observation snapshot is.
INDEX_SNAPSHOT_REFRESH_SQL = f"""
WITH o AS (
  SELECT series_name, date FROM ({FLATTEN_FRED_PAYLOADS_SQL}) WHERE value IS NOT NULL
  UNION ALL
  SELECT series_name, date FROM ({FLATTEN_BLS_PAYLOADS_SQL}) WHERE value IS NOT NULL),
req AS (SELECT DISTINCT series_name FROM series_catalog WHERE required),
miss AS (SELECT series_name FROM req EXCEPT SELECT series_name FROM o),
unexp AS (SELECT series_name FROM o EXCEPT SELECT series_name FROM req),
ok AS (SELECT count(*) = 0 AS published FROM miss)
SELECT ok.published,
       coalesce((SELECT list_sort(list(series_name)) FROM miss), []::VARCHAR[]) AS missing,
       coalesce((SELECT list_sort(list(series_name)) FROM unexp), []::VARCHAR[]) AS unexpected,
       CASE WHEN ok.published THEN (SELECT count(*) FROM o) ELSE 0 END AS row_count,
       CASE WHEN ok.published THEN (SELECT min(date) FROM o) END AS first_date,
       CASE WHEN ok.published THEN (SELECT max(date) FROM o) END AS last_date
FROM ok
"""
