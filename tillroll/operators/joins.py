"""Join hints: broadcasts behind a row-count check, and shuffles for sides that grow with the data.

Dimension tables (departments, planning factors, report notes) are small by nature, not by
promise. A broadcast copies its side to every executor, so a side that has outgrown its kind would
exhaust executor memory on a large cluster. ``checked_broadcast`` counts the side first (one small
job over a small table) and hints the broadcast only under the bound; above it the join is left to
Spark, which shuffles both sides on the key and lets adaptive execution switch to a broadcast only
from measured sizes.

Spark also broadcasts without a hint, by an estimate from compressed file sizes and column widths. For keys of
store-days it can be a hundred times too low, and every broadcast is first collected by the driver.
``shuffled`` rules that out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a hinted broadcast side may hold: a million narrow dimension rows is tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` hinted for a join that shuffles both sides, for a side with rows for each store-day."""
    return df.hint("merge")
