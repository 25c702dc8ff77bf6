"""Do two stored runs hold the same data? Only dates whose digests differ are compared row by row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.daily import TABLES, read_partitions


def date_digests(rows: DataFrame) -> DataFrame:
    """Per date the number of rows and two sums of row hashes, which do not depend on the rows' order.

    Null marks are hashed, too, since the hash itself skips nulls.
    """
    digest = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    half = 1 << 32
    return rows.groupBy("date_key").agg(F.struct(
        F.count("*").alias("rows"), F.sum(F.pmod(digest, F.lit(half))).alias("low"), F.sum(F.shiftright(digest, 32)).alias("high")).alias("digest"))


def differing_dates(first: DataFrame, second: DataFrame) -> list:
    """Dates that do not hold the same rows on both sides, by their digests."""
    other = date_digests(second).withColumnRenamed("digest", "other")
    both = date_digests(first).join(other, "date_key", "full_outer")
    return sorted(r["date_key"] for r in both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("date_key").collect())


def unmatched_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per date, how many rows of each side have no equal row left on the other; a row matches at most one."""
    marked = first.withColumn("_side", F.lit(1)).unionByName(second.withColumn("_side", F.lit(-1)))
    surplus = marked.groupBy(*first.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0")
    return surplus.groupBy("date_key").agg(F.sum(F.greatest("_more", F.lit(0))).alias("only_first"),
                                           F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("only_second"))


def compare_stored_runs(spark: SparkSession, first: str, second: str) -> DataFrame:
    """One row per table and date in which the runs stored at two folders differ: table_name, date_key, only_first, only_second.

    Nulls equal nulls. The order of rows and the layout of files do not matter. Where runs are
    partitioned by date, or sorted by it, the second look reads the differing dates alone.
    """
    found = []
    for name in TABLES:
        sides = [read_partitions(spark, target, name) for target in (first, second)]
        dates = [F.lit(day) for day in differing_dates(*sides)]
        found.append(unmatched_rows(*[rows.where(F.col("date_key").isin(dates)) for rows in sides])
                     .select(F.lit(name).alias("table_name"), "date_key", "only_first", "only_second"))
    return reduce(DataFrame.unionByName, found)
