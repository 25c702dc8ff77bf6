"""Landed feeds and master files: the detail feed for requested dates, the promotion schedule,
CSV daily folders and JSON master documents, always read with declared schemas."""

from __future__ import annotations

import datetime as dt
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import published, schema
from tillroll.sources.tables import read_table


class MissingDatesError(ValueError):
    """Requested dates that have no rows in the source."""


def load_landed_detail(detail: DataFrame, dates: list | None = None) -> DataFrame:
    """Every stored row on the requested dates (all rows when none are given), as stored.

    The date list becomes an ``IN`` filter that prunes partitions and row groups. A requested
    date without rows fails before anything is returned, naming the dates.
    """
    if dates is None:
        return detail
    wanted = sorted({dt.date.fromisoformat(str(d)) for d in dates})
    rows = detail.where(F.col("date_key").isin([F.lit(d) for d in wanted]))
    present = {r["date_key"] for r in rows.select("date_key").distinct().collect()}
    missing = [d for d in wanted if d not in present]
    if missing:
        raise MissingDatesError("no detail rows for " + ", ".join(d.isoformat() for d in missing))
    return rows


def daily_csv_folder(root: str, day: dt.date) -> str:
    """The ``daily/MM/DD/YYYY`` folder of one date in a landed CSV tree."""
    return f"{root.rstrip('/')}/daily/{day:%m}/{day:%d}/{day:%Y}"


def scan_daily_tree(spark: SparkSession, root: str, table: str,
                    dates: list | None = None) -> DataFrame:
    """One table (detail, summary or log) from a landed ``daily/MM/DD/YYYY/<table>.csv`` tree.

    Explicit dates are read from their folders; a requested day without a folder is an error,
    while a missing or header-only log file reads as no rows. Without dates, every day is read.
    """
    from tillroll.sinks.fs import path_exists

    sch = published(table)
    reader = spark.read.schema(sch).option("header", True)
    if dates is None:
        return reader.option("recursiveFileLookup", True) \
            .option("pathGlobFilter", f"{table}.csv").csv(f"{root.rstrip('/')}/daily")
    paths = []
    for d in sorted({dt.date.fromisoformat(str(x)) for x in dates}):
        folder = daily_csv_folder(root, d)
        if not path_exists(spark, folder):
            raise MissingDatesError(f"no landed folder for {d.isoformat()}")
        path = f"{folder}/{table}.csv"
        if path_exists(spark, path):
            paths.append(path)
        elif table != "anomaly_log":
            raise MissingDatesError(f"no {table} file for {d.isoformat()}")
    if not paths:
        return spark.createDataFrame([], sch)
    return reader.csv(paths)


def load_master_documents(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """The rows of a master table from JSON documents, and the name of each row's ``document``.

    A document is an array of objects, or an object whose field ``name`` holds that array. Missing fields are null.
    A document that is broken or has no such array fails the job, naming the file.
    """
    files = spark.read.text(path, wholetext=True)
    read_paths = [r["file_path"] for r in files.select("_metadata.file_path").collect()]
    empty = {urlsplit(file).path for file in files.inputFiles()} - {urlsplit(file).path for file in read_paths}
    if empty:  # Spark has no row for a file without any bytes.
        raise ValueError(f"no JSON list of {name}: " + ", ".join(sorted(empty)))
    read = files.select(F.col("_metadata.file_name").alias("document"), F.try_parse_json("value").alias("parsed"))
    rows = F.coalesce(*[F.try_variant_get("parsed", place, "array<variant>") for place in ("$", f"$.{name}")],
                      F.raise_error(F.concat("document", F.lit(f": no JSON list of {name}"))))
    return read.select("document", F.explode(rows).alias("row")).select(
        *[F.variant_get("row", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in schema(name).fields], "document")


def load_promotions(promos: DataFrame) -> DataFrame:
    """The promotion schedule as stored, with dates as dates and rates as decimal(18,4)."""
    return promos.select(*[F.col(f.name).cast(f.dataType) for f in schema("promotions").fields])


# ---------------------------------------------------------------------------------------------
# Jobs over a data root.


def run_load_landed_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every landed detail row (no date list given means all dates)."""
    return load_landed_detail(read_table(spark, root, "department_sales"))


def run_load_promotions(spark: SparkSession, root: str) -> DataFrame:
    """The stored promotion schedule, dirty rows included."""
    return load_promotions(read_table(spark, root, "promotions"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named as the tables.

LOAD_LANDED_DETAIL_SQL = "SELECT * FROM department_sales"

LOAD_PROMOTIONS_SQL = "SELECT * FROM promotions"
