"""Watching a detail feed for rows that came after their date was committed.

Committed dates are never rewritten. These two streams say what that leaves out: how many rows came too late, and which
keys a date would now hold otherwise. For each key the stream keeps two deliveries as its state, the latest one up to
the date's commit and the latest one of all. Both only depend on the rows, not on their order or batches, and no row is
too late, so the state is kept for good; the RocksDB state store holds it outside the heap.

Each batch writes the keys it touched under its own number. A batch that runs again after a restart replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.joins import checked_broadcast
from tillroll.operators.ledger import COMMIT_TABLE
from tillroll.schemas import DETAIL_MEASURES, schema
from tillroll.sinks.fs import path_exists

KEY = ["date_key", "store_id", "department_id"]
CHANGE_SCHEMA = ("date_key date, store_id bigint, department_id bigint, committed_at timestamp_ntz, restated boolean, "
                 "added boolean, net_sales_change decimal(18,2), batch bigint")
LATE_SCHEMA = "date_key date, late_rows bigint, batch bigint"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_commits(ledger: DataFrame) -> DataFrame:
    """When each date was committed first: date_key, committed_at. Later commits of a date rewrote nothing."""
    return ledger.where(F.col("table_name") == COMMIT_TABLE).groupBy("date_key").agg(F.min("committed_at").alias("committed_at"))


def two_versions(feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Per key of a committed date, its ``committed`` and its ``latest`` version, and when the latter was loaded."""
    version = F.struct(*DETAIL_MEASURES)
    in_time = F.when(F.col("loaded_at") <= F.col("committed_at"), F.col("loaded_at"))
    return feed.join(checked_broadcast(commits), "date_key").groupBy(*KEY, "committed_at").agg(
        F.max_by(version, in_time).alias("committed"), F.max(in_time).alias("committed_version_at"),
        F.max_by(version, "loaded_at").alias("latest"), F.max("loaded_at").alias("latest_at"))


def changed_keys(versions: DataFrame) -> DataFrame:
    """The keys with a delivery after the commit: restated, added, or delivered again unchanged."""
    added = F.col("committed_version_at").isNull()
    net = lambda version: F.coalesce(F.col(version)["net_sales"], F.lit(0))
    return versions.where("latest_at > committed_at").select(
        *KEY, "committed_at", (~added & ~F.col("committed").eqNullSafe(F.col("latest"))).alias("restated"), added.alias("added"),
        (net("latest") - F.when(added, F.lit(0)).otherwise(net("committed"))).cast("decimal(18,2)").alias("net_sales_change"))


def _store(rows: DataFrame, batch_id: int, target: str) -> None:
    rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")


def _feed(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(schema("department_sales"))
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(landing)


def start_late_restatements(spark: SparkSession, landing: str, ledger: DataFrame, target: str, checkpoint: str,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Stream all detail files landed so far, and store under ``target`` the keys that changed after their commit."""
    changes = changed_keys(two_versions(_feed(spark, landing, files_per_batch), first_commits(ledger)))
    return changes.writeStream.outputMode("update").foreachBatch(lambda rows, batch_id: _store(rows, batch_id, target)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def late_restatements(spark: SparkSession, target: str) -> DataFrame:
    """Per committed date that would change: its restated and added keys, and by how much net sales would change."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], "date_key date, committed_at timestamp_ntz, restated_keys bigint, added_keys bigint, net_sales_change decimal(18,2)")
    state = F.struct("restated", "added", "net_sales_change")
    keys = spark.read.schema(CHANGE_SCHEMA).parquet(target).groupBy(*KEY, "committed_at").agg(F.max_by(state, "batch").alias("now")).select("*", "now.*")
    return keys.groupBy("date_key", "committed_at").agg(
        F.count_if("restated").alias("restated_keys"), F.count_if("added").alias("added_keys"),
        F.sum("net_sales_change").cast("decimal(18,2)").alias("net_sales_change")).where("restated_keys + added_keys > 0")


def start_late_rows(spark: SparkSession, landing: str, ledger: DataFrame, target: str, checkpoint: str,
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Stream all detail files landed so far, and store under ``target`` the number of late rows of each date."""
    late = _feed(spark, landing, files_per_batch).join(checked_broadcast(first_commits(ledger)), "date_key") \
        .where("loaded_at > committed_at").groupBy("date_key").agg(F.count("*").alias("late_rows"))
    return late.writeStream.outputMode("update").foreachBatch(lambda rows, batch_id: _store(rows, batch_id, target)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def late_rows(spark: SparkSession, ledger: DataFrame, target: str) -> DataFrame:
    """Every committed date, when it was committed, and the rows that came after that."""
    counts = spark.createDataFrame([], LATE_SCHEMA)
    if path_exists(spark, target):
        counts = spark.read.schema(counts.schema).parquet(target)
    counts = counts.groupBy("date_key").agg(F.max_by("late_rows", "batch").alias("late_rows"))
    return first_commits(ledger).join(counts, "date_key", "left").select("date_key", "committed_at", F.coalesce("late_rows", F.lit(0)).alias("late_rows"))


def _stored_feed(root: str) -> str:
    """The stored detail as a pattern, since a stream reads one file only by a pattern, not by its plain path."""
    return f"{root.rstrip('/')}/department_sales[.]parquet"


def run_late_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored feed and report which committed dates would change."""
    from tillroll.session import new_work_dir
    from tillroll.sources.tables import read_table

    target = new_work_dir(spark, "late-restatements")
    start_late_restatements(spark, _stored_feed(root), read_table(spark, root, "run_ledger"), target,
                            new_work_dir(spark, "stream-checkpoint")).awaitTermination()
    return late_restatements(spark, target)


def run_late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored feed and count the late rows of each committed date."""
    from tillroll.session import new_work_dir
    from tillroll.sources.tables import read_table

    ledger, target = read_table(spark, root, "run_ledger"), new_work_dir(spark, "late-rows")
    start_late_rows(spark, _stored_feed(root), ledger, target, new_work_dir(spark, "stream-checkpoint")).awaitTermination()
    return late_rows(spark, ledger, target)


_COMMITS_SQL = """
WITH c AS (SELECT date_key, min(committed_at) AS committed_at FROM run_ledger
           WHERE table_name = 'department_sales' GROUP BY date_key)"""

LATE_ROWS_REPORT_SQL = _COMMITS_SQL + """
SELECT c.date_key, c.committed_at, count(s.date_key) AS late_rows
FROM c LEFT JOIN department_sales s ON s.date_key = c.date_key AND s.loaded_at > c.committed_at GROUP BY ALL
"""

LATE_RESTATEMENTS_SQL = _COMMITS_SQL + """,
v AS (SELECT s.date_key, s.store_id, s.department_id, c.committed_at, s.loaded_at, s.net_sales,
             row(gross_sales, discount_amount, net_sales, cogs, gross_margin, gross_margin_pct, transactions, units_sold,
                 avg_ticket, discount_rate, promo_flag) AS measures
      FROM department_sales s JOIN c USING (date_key)),
k AS (SELECT date_key, store_id, department_id, committed_at, count(*) FILTER (loaded_at <= committed_at) AS before,
             arg_max({'m': measures, 'n': net_sales}, loaded_at) FILTER (loaded_at <= committed_at) AS old,
             arg_max({'m': measures, 'n': net_sales}, loaded_at) AS new
      FROM v GROUP BY ALL)
SELECT date_key, committed_at, count_if(before > 0 AND old.m IS DISTINCT FROM new.m) AS restated_keys,
       count_if(before = 0) AS added_keys,
       CAST(sum(new.n - CASE WHEN before > 0 THEN old.n ELSE 0 END) AS DECIMAL(18,2)) AS net_sales_change
FROM k GROUP BY ALL HAVING restated_keys + added_keys > 0
"""
