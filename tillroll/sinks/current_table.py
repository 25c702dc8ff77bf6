"""A current detail table stored partitioned by ``date_key`` and kept up to date by merges.

A merge reads only the partitions the batch touches, reduces the old rows plus the batch to the
latest delivery per key, and rewrites just the dates whose rows changed (dynamic partition
overwrite). One shuffle by date serves both the reduction and the files. When the table already exists
the merged dates are first written to a staging table in the shared checkpoint folder, so the job
never overwrites a partition it is still reading and a lost executor recomputes from that table
rather than from the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.current import DETAIL_KEY, current_detail, latest_per_key
from tillroll.schemas import FEED_COLUMNS, ddl, schema
from tillroll.session import new_work_dir
from tillroll.sinks.fs import path_exists
from tillroll.sinks.partitioned import spread_for, write_partitions, writer_tasks

_COLUMNS = FEED_COLUMNS


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """Read a current table back with the declared detail schema and column order."""
    return spark.read.schema(schema("department_sales")).parquet(target).select(*_COLUMNS)


def rows_per_date(df: DataFrame) -> dict:
    """Row count per ``date_key`` (a small aggregate that sizes the writer tasks)."""
    return {r["date_key"]: r["n"] for r in
            df.groupBy("date_key").agg(F.count("*").alias("n")).collect()}


def _latest_by_date(rows: DataFrame, order: Column, largest: int, dates: int) -> DataFrame:
    """The latest row of each key, laid out by date: each task holds whole dates, or parts of those with many rows."""
    spread = spread_for(largest)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("store_id", "department_id"), F.lit(spread))) \
        .repartition(writer_tasks(rows, dates, spread, largest * dates), "date_key", "_part")
    return latest_per_key(dealt, [*DETAIL_KEY, "_part"], order).drop("_part")


def merge_into_current(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch of landed rows into the current table at ``target``.

    Returns the merged rows that were written (only dates whose rows changed). Merging the same
    batch twice rewrites nothing the second time, and batches merge to the same table in any
    order or split.
    """
    batch = batch.select(*_COLUMNS)
    sizes = rows_per_date(batch)
    if not sizes:
        return current_detail(batch)
    if not path_exists(spark, target):
        write_partitions(_latest_by_date(batch, F.col("loaded_at"), max(sizes.values()), len(sizes)), target)
        # The new table is exactly the merged rows; scanning it back avoids redoing the reduction.
        return read_current(spark, target)
    existing = read_current(spark, target)
    # A literal list of dates prunes the table's partitions; a join would scan them all.
    old = existing.where(F.col("date_key").isin([F.lit(d) for d in sizes if d is not None]))
    stored = rows_per_date(old)
    largest = max(n + stored.get(date, 0) for date, n in sizes.items())
    both = old.withColumn("_stored", F.lit(True)).unionByName(batch.withColumn("_stored", F.lit(False)))
    # Of equal deliveries the stored one stays, so a batch that comes again changes nothing.
    merged = _latest_by_date(both, F.struct("loaded_at", "_stored"), largest, len(sizes))
    staging = new_work_dir(spark, "current-staging")
    write_partitions(merged, staging)
    staged = spark.read.schema(f"{ddl('department_sales')}, _stored BOOLEAN").parquet(staging)
    changed = [r["date_key"] for r in staged.where(~F.col("_stored")).select("date_key").distinct().collect()]
    rewritten = staged.where(F.col("date_key").isin([F.lit(d) for d in changed if d is not None])).select(*_COLUMNS)
    write_partitions(rewritten, target)
    return rewritten
