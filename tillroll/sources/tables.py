"""Readers for the library's tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import schema


def table_path(root: str, name: str) -> str:
    """Location of a table under a data root: one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema; Parquet pushes filters and prunes columns."""
    return spark.read.schema(schema(name)).parquet(table_path(root, name))
