"""Loading a landed tree of daily CSV files: ``daily/MM/DD/YYYY/<table>.csv`` below one folder.

Every date's folder must hold its detail and summary files. All files are first stored as plain text columns. One
aggregate over that copy tells which files lack the declared header or hold values that don't fit it, and only if there
are none are the typed tables made. So one wrong file stops the load, and is named, before anything is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import published
from tillroll.session import new_work_dir
from tillroll.sinks.fs import glob_paths

#: Table names, and whether each date's folder must have their file.
FILES = {"department_sales": True, "store_summary": True, "anomaly_log": False}

#: Quotes are doubled within quotes; line breaks and outer blanks belong to the text. An empty field is null, a quoted
#: empty one is an empty text: what stands for null is a mark that no file holds.
CSV_READ = {"header": "false", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "nullValue": "\x01", "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "_broken"}
SHOWN_FILES = 20


class DailyTreeError(ValueError):
    """Files of a landed tree that are missing or don't fit their declared schema."""


def check_folders(spark: SparkSession, root: str) -> None:
    """Fail if a date's folder lacks a required file."""
    folders = glob_paths(spark, f"{root.rstrip('/')}/daily/*/*/*")
    present = set(glob_paths(spark, f"{root.rstrip('/')}/daily/*/*/*/*.csv"))
    missing = [f"{folder}/{table}.csv" for folder in folders for table, required in FILES.items()
               if required and f"{folder}/{table}.csv" not in present]
    if missing:
        raise DailyTreeError(_named("missing", missing))


def _named(problem: str, files: list[str]) -> str:
    more = f" and {len(files) - SHOWN_FILES} more" if len(files) > SHOWN_FILES else ""
    return f"{problem}: {', '.join(sorted(files)[:SHOWN_FILES])}{more}"


def _typed(table: str) -> list[Column]:
    return [F.col(field.name).try_cast(field.dataType).alias(field.name) for field in published(table).fields]


def _stored_text(spark: SparkSession, root: str, table: str) -> tuple[DataFrame, list[str]]:
    """All rows of a table's files as text, headers included, each with its ``file``; and the files' paths."""
    names = published(table).fieldNames()
    columns = ", ".join(f"{name} string" for name in [*names, "_broken"])
    found = glob_paths(spark, f"{root.rstrip('/')}/daily/*/*/*/{table}.csv")
    if not found:
        return spark.createDataFrame([], f"{columns}, file string, is_header boolean"), []
    rows = spark.read.schema(columns).options(**CSV_READ).csv(f"{root.rstrip('/')}/daily/*/*/*/{table}.csv")
    header = F.lit(True)
    for name in names:
        header = header & F.col(name).eqNullSafe(F.lit(name))
    file = F.regexp_extract(F.col("_metadata.file_path"), r"daily/[^/]+/[^/]+/[^/]+/[^/]+$", 0)
    target = new_work_dir(spark, f"landed-{table.replace('_', '-')}")
    rows.select(*names, "_broken", file.alias("file"), (header & F.col("_broken").isNull()).alias("is_header")).write.parquet(target)
    return spark.read.parquet(target), found


def _check_files(rows: DataFrame, table: str, found: list[str]) -> None:
    """Fail if a file lacks its header, or a row has too many or too few fields or one of another type."""
    fits = F.col("_broken").isNull()
    for field in published(table).fields:
        fits = fits & (F.col(field.name).isNull() | F.col(field.name).try_cast(field.dataType).isNotNull())
    files = rows.groupBy("file").agg(F.count_if("is_header").alias("headers"), F.count_if(~F.col("is_header") & ~fits).alias("unfit"))
    good = {row["file"] for row in files.where("headers = 1 and unfit = 0").select("file").collect()}
    bad = [path for path in found if "/".join(path.split("/")[-5:]) not in good]
    if bad:
        raise DailyTreeError(_named("another header or other values than declared", bad))


def ingest_daily_tree(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The typed detail, summary and fault log rows of a whole tree, each with its ``file``.

    Repeated rows and restatements are kept, values are unchanged, and texts come back exactly. A date without a log
    file, or with a header alone, has no log rows. A missing detail or summary file, another header than the declared
    one, or a value that doesn't fit its column raises :class:`DailyTreeError` with the file's name.
    """
    check_folders(spark, root)
    stored = {table: _stored_text(spark, root, table) for table in FILES}
    for table, (rows, found) in stored.items():
        _check_files(rows, table, found)
    return {table: rows.where("not is_header").select(*_typed(table), "file") for table, (rows, _) in stored.items()}
