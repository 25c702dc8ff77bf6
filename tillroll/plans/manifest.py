"""What every run was asked to do, and a manifest of all that is stored so far.

Three things lie side by side at one place: a journal with one row per run (its settings, time and dates), the rows
counted for each date, and ``manifest.json``, the latest manifest as one document. Each run counts only dates that no
earlier run has counted, so recording a run takes as long as its new dates, not as long as the whole history. The
journal is only ever appended to, and a run exists once its row is there: counts of a run that stopped before that are
replaced by the next one. The document is derived from journal and counts each time, so a damaged one is just replaced.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schemas import ANOMALY_TYPES
from tillroll.sinks.fs import path_exists, read_text_file, write_text_file

RUN_SCHEMA = "run_no int, command string, seed bigint, restated boolean, run_dates array<date>, recorded_at timestamp"
COUNTED = ["detail_rows", "summary_rows", "fault_rows", *ANOMALY_TYPES]
COUNT_SCHEMA = "date_key date, " + ", ".join(f"{name} bigint" for name in COUNTED)


def manifest_path(place: str) -> str:
    return f"{place.rstrip('/')}/manifest.json"


def read_runs(spark: SparkSession, place: str) -> DataFrame:
    """Settings, time and dates of every recorded run."""
    path = f"{place.rstrip('/')}/runs"
    return spark.read.schema(RUN_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RUN_SCHEMA)


def _read_counts(spark: SparkSession, place: str) -> DataFrame:
    path, columns = f"{place.rstrip('/')}/date_counts", f"{COUNT_SCHEMA}, run_no int"
    return spark.read.schema(columns).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], columns)


def count_dates(tables: dict[str, DataFrame], dates: list[dt.date]) -> DataFrame:
    """Stored rows of each date that has detail rows: detail, summary and faults, these also by type."""
    wanted = F.col("date_key").isin([F.lit(day) for day in dates]) if dates else F.lit(False)
    per_date = {name: table.where(wanted).groupBy("date_key") for name, table in tables.items()}
    of_type = [F.count_if(F.col("anomaly_type") == name).alias(name) for name in ANOMALY_TYPES]
    counts = (per_date["department_sales"].agg(F.count("*").alias("detail_rows"))
              .join(per_date["store_summary"].agg(F.count("*").alias("summary_rows")), "date_key", "left")
              .join(per_date["anomaly_log"].agg(F.count("*").alias("fault_rows"), *of_type), "date_key", "left"))
    return counts.select("date_key", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in COUNTED])


def manifests(spark: SparkSession, place: str) -> DataFrame:
    """The manifest as it was right after each run, one row per run."""
    runs = read_runs(spark, place)
    new = _read_counts(spark, place).groupBy("run_no").agg(F.count("*").alias("stored_dates"), *[F.sum(name).alias(name) for name in COUNTED])
    so_far = Window.orderBy("run_no")  # One row per run.
    totals = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in ["stored_dates", *COUNTED]]
    return runs.join(new, "run_no", "left").select("run_no", "command", "seed", "restated", "run_dates", *totals)


def record_run(spark: SparkSession, place: str, tables: dict[str, DataFrame], command: str, seed: int, restated: bool,
               dates: list[dt.date]) -> dict:
    """Add one run to the journal, and publish and return the manifest after it.

    ``tables`` are the stored detail, summary and fault log. A date that an earlier run has counted is not counted
    again; one that had no detail rows then is. One writer at a time may record runs at a place.
    """
    runs = read_runs(spark, place)
    earlier = runs.agg(F.coalesce(F.max("run_no"), F.lit(0))).first()[0]
    done = {row["date_key"] for row in _read_counts(spark, place).where(F.col("run_no") <= earlier).select("date_key").distinct().collect()}
    dates = sorted(set(dates))
    number = earlier + 1
    count_dates(tables, [day for day in dates if day not in done]).coalesce(1).write.mode("overwrite") \
        .parquet(f"{place.rstrip('/')}/date_counts/run_no={number}")
    row = (number, command, seed, restated, dates, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{place.rstrip('/')}/runs")
    latest = manifests(spark, place).where(F.col("run_no") == number).first().asDict()
    document = latest | {"run_dates": [day.isoformat() for day in latest["run_dates"]], "recorded_at": row[-1].isoformat()}
    write_text_file(spark, manifest_path(place), json.dumps(document, indent=2, ensure_ascii=False) + "\n")
    return document


def read_manifest(spark: SparkSession, place: str) -> dict | None:
    """The published manifest; None if there is none, or none that can be read."""
    try:
        found = json.loads(read_text_file(spark, manifest_path(place)) or "null")
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def run_record_run_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Record the default backfill and then the daily run for the latest date at a new place."""
    from tillroll.operators.calendar import backfill_window
    from tillroll.plans.refresh import DATA_TABLES, required_dates
    from tillroll.session import new_work_dir
    from tillroll.sources.tables import read_table

    tables = {name: read_table(spark, root, name) for name in DATA_TABLES}
    place = new_work_dir(spark, "run-manifest")
    first, last = backfill_window()
    record_run(spark, place, tables, "backfill", 42, False, [first + dt.timedelta(days=i) for i in range((last - first).days + 1)])
    latest = tables["department_sales"].agg(F.max("date_key")).first()[0]
    record_run(spark, place, tables, "run", 42, True, required_dates(latest) if latest else [])
    return manifests(spark, place)


# Reference SQL (DuckDB) for the job above: the two runs' dates, and the rows stored for them so far.
RECORD_RUN_MANIFEST_SQL = """
WITH a AS (SELECT max(date_key) AS anchor FROM department_sales),
r AS (SELECT 1 AS run_no, CAST(unnest(generate_series(DATE '2025-07-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d
      UNION SELECT 2, CAST(unnest(generate_series(anchor - INTERVAL 6 DAY, anchor, INTERVAL 1 DAY)) AS DATE) FROM a
      UNION SELECT 2, CAST(anchor - INTERVAL 1 YEAR AS DATE) FROM a),
seen AS (SELECT DISTINCT n.run_no, r.d AS date_key FROM (VALUES (1), (2)) n(run_no) JOIN r ON r.run_no <= n.run_no
         WHERE r.d IN (SELECT date_key FROM department_sales))
SELECT n.run_no, CASE n.run_no WHEN 1 THEN 'backfill' ELSE 'run' END AS command, 42 AS seed, n.run_no = 2 AS restated,
       (SELECT list(d ORDER BY d) FROM r WHERE r.run_no = n.run_no) AS run_dates,
       (SELECT count(*) FROM seen s WHERE s.run_no = n.run_no) AS stored_dates,
       (SELECT count(*) FROM department_sales JOIN seen s USING (date_key) WHERE s.run_no = n.run_no) AS detail_rows,
       (SELECT count(*) FROM store_summary JOIN seen s USING (date_key) WHERE s.run_no = n.run_no) AS summary_rows,
       count(l.date_key) AS fault_rows, count_if(l.anomaly_type = 'integrity_breach') AS integrity_breach,
       count_if(l.anomaly_type = 'missing_department') AS missing_department,
       count_if(l.anomaly_type = 'margin_outlier') AS margin_outlier, count_if(l.anomaly_type = 'duplicate_row') AS duplicate_row
FROM (VALUES (1), (2)) n(run_no) LEFT JOIN (SELECT * FROM anomaly_log JOIN seen USING (date_key)) l ON l.run_no = n.run_no
GROUP BY n.run_no
"""
