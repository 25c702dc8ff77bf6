"""Writers: the current table merge, and daily partitions that are never written twice."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.faults import inject_faults
from tillroll.schemas import FEED_COLUMNS, schema
from tillroll.session import new_work_dir
from tillroll.sinks.current_table import merge_into_current, read_current

D = dt.date


def _feed(spark, days=4, stores=3, depts=(1, 7), loaded_day=1, gross=100):
    rows = []
    for d, s, k in itertools.product(range(days), range(1, stores + 1), depts):
        day = D(2024, 6, 1) + dt.timedelta(days=d)
        g = Decimal(gross + d + s + k)
        loaded = dt.datetime.combine(day + dt.timedelta(days=loaded_day), dt.time(6))
        rows.append((day, s, k, g, Decimal("0.00"), g, g / 2, g / 2, Decimal("0.5000"), 3,
                     None, Decimal("1.00"), Decimal("0.0000"), None, loaded, "f.csv"))
    return spark.createDataFrame(rows, schema("department_sales")).select(*FEED_COLUMNS)


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_is_order_independent_and_idempotent(spark):
    first = _feed(spark)
    restated = _feed(spark, days=2, gross=500, loaded_day=9)
    at_once = new_work_dir(spark, "t-once")
    merge_into_current(spark, first.unionByName(restated), at_once)
    forward, backward = new_work_dir(spark, "t-fwd"), new_work_dir(spark, "t-back")
    merge_into_current(spark, first, forward)
    merge_into_current(spark, restated, forward)
    merge_into_current(spark, restated, backward)
    merge_into_current(spark, first, backward)
    expected = _table(read_current(spark, at_once))
    assert _table(read_current(spark, forward)) == expected
    assert _table(read_current(spark, backward)) == expected
    assert len(expected) == 4 * 3 * 2
    again = merge_into_current(spark, restated, forward)
    assert again.count() == 0
    assert _table(read_current(spark, forward)) == expected


def test_faults_are_one_per_store_day_and_logged(spark):
    detail = _feed(spark, days=30, stores=20).drop("loaded_at", "source_file")
    summary = detail.groupBy("date_key", "store_id").agg(
        F.sum("gross_sales").cast("decimal(18,2)").alias("gross_sales_total"),
        F.sum("net_sales").cast("decimal(18,2)").alias("net_sales_total"),
        F.sum("transactions").cast("long").alias("transactions_total"),
        F.lit(Decimal("1.00")).alias("labor_cost"))
    faulty, new_summary, log = inject_faults(detail, summary, seed=5, rate=0.2)
    entries = log.collect()
    assert entries
    assert len({(r.date_key, r.store_id) for r in entries}) == len(entries)
    by_type = {}
    for r in entries:
        by_type.setdefault(r.anomaly_type, set()).add((r.date_key, r.store_id, r.department_id))
    counts = {tuple(r)[:3]: r["count"] for r in
              faulty.groupBy("date_key", "store_id", "department_id").count().collect()}
    assert all(counts.get(k, 0) == 0 for k in by_type.get("missing_department", ()))
    assert all(counts[k] == 2 for k in by_type.get("duplicate_row", ()))
    assert sum(counts.values()) == detail.count() - len(by_type.get("missing_department", ())) \
        + len(by_type.get("duplicate_row", ()))
    assert new_summary.count() == summary.count()
    again = inject_faults(detail.repartition(3), summary, seed=5, rate=0.2)[2]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, entries))
