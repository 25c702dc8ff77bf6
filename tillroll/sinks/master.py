"""Master data (stores, departments, promotions) written once as CSV with a header.

A table whose target already exists is never rewritten (``mode("ignore")``), so re-running an
initialisation leaves earlier copies untouched even when the input has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.calendar import RETAIL_CALENDAR_SQL, date_range, retail_calendar
from tillroll.schemas import schema
from tillroll.sinks.fs import path_exists
from tillroll.sources.tables import read_table

MASTER_TABLES = ["stores", "departments", "promotions"]

# Each run initialises a new folder, so every table is written with all of its input rows.
INIT_MASTER_DATA_SQL = """
SELECT 'stores' AS table_name, 'written' AS action, count(*) AS row_count FROM stores
UNION ALL
SELECT 'departments', 'written', count(*) FROM departments
UNION ALL
SELECT 'promotions', 'written', count(*) FROM promotions
"""

# A new calendar covers whole years.
WRITE_CALENDAR_DIMENSION_SQL = RETAIL_CALENDAR_SQL.replace(
    "min(date_key), max(date_key)", "date_trunc('year', min(date_key)), date_trunc('year', max(date_key)) + INTERVAL 1 YEAR - INTERVAL 1 DAY")

# The store table written to a new target: written, with every input row, dirty ones included.
WRITE_IF_ABSENT_SQL = """
SELECT true AS written, count(*) AS row_count FROM stores
"""


CALENDAR_SCHEMA = ("date_key date, day_of_week string, day_of_week_num int, is_weekend boolean, is_holiday boolean, holiday_name string, "
                   "is_snap_window boolean, fiscal_week int, fiscal_period int, month int, quarter int, year int")

# Quotes, line breaks and outer blanks of a text come back as they were. An empty text is written as two quotes and null
# as nothing. In reading, null is a mark that no file holds, since Spark would take both for null otherwise.
EXACT_TEXT = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}
WRITE_TEXT = EXACT_TEXT | {"emptyValue": '""'}
READ_TEXT = EXACT_TEXT | {"emptyValue": "", "nullValue": "\x01"}


def read_master_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A master table written by :func:`write_if_absent`, read with its declared schema."""
    return spark.read.schema(schema(name)).options(**READ_TEXT).csv(path)


def write_if_absent(spark: SparkSession, df: DataFrame, path: str, name: str) -> tuple[bool, int]:
    """Write the table as CSV with a header unless something exists at ``path``.

    Returns whether it was written and the rows now at the target.
    """
    existed = path_exists(spark, path)
    if not existed:
        ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in schema(name).fields])
        ordered.write.mode("ignore").options(**WRITE_TEXT).csv(path)
    return (not existed), read_master_csv(spark, path, name).count()


def init_master_data(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each master table under ``target`` once; one status row per table."""
    rows = []
    for name in MASTER_TABLES:
        written, count = write_if_absent(spark, tables[name], f"{target.rstrip('/')}/{name}", name)
        rows.append((name, "written" if written else "kept", count))
    return spark.createDataFrame(rows, "table_name string, action string, row_count bigint")


def write_calendar(spark: SparkSession, detail: DataFrame, path: str) -> DataFrame:
    """The retail calendar stored at ``path``, written first if nothing is there.

    A new one covers whole years, from the first to the last date of ``detail``. One that exists stays as it is, even if
    it covers other years.
    """
    if not path_exists(spark, path):
        first, last = detail.agg(F.min("date_key"), F.max("date_key")).first()
        if first is None:
            return spark.createDataFrame([], CALENDAR_SCHEMA)
        dates = date_range(spark, F.lit(first.replace(month=1, day=1)), F.lit(last.replace(month=12, day=31)))
        retail_calendar(dates).coalesce(1).write.mode("ignore").options(**WRITE_TEXT).csv(path)
    return spark.read.schema(CALENDAR_SCHEMA).options(**READ_TEXT).csv(path)


def run_write_calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Store the calendar of the stored detail's years at a new place."""
    from tillroll.session import new_work_dir

    return write_calendar(spark, read_table(spark, root, "department_sales"), new_work_dir(spark, "calendar"))


def run_init_master_data(spark: SparkSession, root: str) -> DataFrame:
    """Initialise a new master-data folder from the stored master tables."""
    from tillroll.session import new_work_dir

    tables = {name: read_table(spark, root, name) for name in MASTER_TABLES}
    return init_master_data(spark, tables, new_work_dir(spark, "master-data"))


def run_write_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Write the store table to a new target once (a second call would keep it)."""
    from tillroll.session import new_work_dir

    written, count = write_if_absent(spark, read_table(spark, root, "stores"),
                                     new_work_dir(spark, "stores"), "stores")
    return spark.createDataFrame([(written, count)], "written boolean, row_count bigint")
