"""Store-day totals kept current while the detail feed streams in.

Each micro-batch is merged into a date-partitioned current table (latest delivery per key wins),
and the totals of the dates the batch touched are recomputed from that table and rewritten. The
totals are never incremented, only recomputed from state, so a batch replayed after a restart
from the checkpoint produces the same result: nothing is counted twice, and rows arriving weeks
late still land in their date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.pnl import store_day_summary
from tillroll.schemas import schema
from tillroll.sinks.current_table import merge_into_current, read_current
from tillroll.sinks.fs import path_exists
from tillroll.sinks.partitioned import write_by_date


def current_dir(state_root: str) -> str:
    return f"{state_root.rstrip('/')}/current"


def totals_dir(state_root: str) -> str:
    return f"{state_root.rstrip('/')}/totals"


def apply_batch(spark: SparkSession, batch: DataFrame, state_root: str) -> list:
    """Merge one batch and refresh the totals of all its dates; returns those dates."""
    batch = batch.persist()
    try:
        merge_into_current(spark, batch, current_dir(state_root))
        # Every date of the batch, changed or not: a replay finds nothing to merge after a stop
        # between the merge and the totals, but still has to write those.
        dates = sorted(r["date_key"] for r in batch.select("date_key").distinct().collect())
        if dates:
            rows = read_current(spark, current_dir(state_root)) \
                .where(F.col("date_key").isin([F.lit(d) for d in dates]))
            totals = store_day_summary(rows).persist()
            per_date = totals.groupBy("date_key").agg(F.count("*").alias("n")) \
                .agg(F.max("n")).first()[0]
            write_by_date(totals, totals_dir(state_root), per_date or 0, ["store_id"],
                          dates=len(dates))
            totals.unpersist()
        return dates
    finally:
        batch.unpersist()


def start_store_day_totals(spark: SparkSession, landing: str, state_root: str,
                           checkpoint: str, files_per_batch: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Stream the landed detail files in arrival order into the current table and totals."""
    stream = spark.readStream.schema(schema("department_sales")) \
        .option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.foreachBatch(
        lambda df, _batch_id: apply_batch(df.sparkSession, df, state_root)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """The current store-day totals."""
    path = totals_dir(state_root)
    cols = "date_key DATE, store_id BIGINT, gross_sales_total DECIMAL(18,2), " \
           "net_sales_total DECIMAL(18,2), transactions_total BIGINT"
    if not path_exists(spark, path):
        return spark.createDataFrame([], cols)
    return spark.read.schema(cols).parquet(path) \
        .select("date_key", "store_id", "gross_sales_total", "net_sales_total",
                "transactions_total")
