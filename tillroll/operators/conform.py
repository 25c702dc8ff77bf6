"""Conforming tables to their declared schemas before they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schemas import published
from tillroll.sources.tables import read_table


def conform_schema(df: DataFrame, schema: StructType, fill_missing: bool = False) -> DataFrame:
    """Keep exactly the declared columns, in order and with the declared types.

    Helper and delivery columns are dropped. A declared column absent from the input is skipped,
    or filled with typed nulls when ``fill_missing`` is set.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif fill_missing:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def run_conform_detail_schema(spark: SparkSession, root: str) -> DataFrame:
    """The stored detail with exactly its 14 declared columns."""
    return conform_schema(read_table(spark, root, "department_sales"),
                          published("department_sales"))


CONFORM_DETAIL_SCHEMA_SQL = """
SELECT date_key, store_id, department_id, gross_sales, discount_amount, net_sales, cogs, gross_margin,
       gross_margin_pct, transactions, units_sold, avg_ticket, discount_rate, promo_flag
FROM department_sales
"""
