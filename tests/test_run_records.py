"""The run manifest, exact files, master texts, and rows that come after their date was committed."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tillroll.operators.planning import attach_plan_factors, planning_grid
from tillroll.operators.estimates import run_estimate_plan_factors
from tillroll.operators.pnl import estimate_traffic
from tillroll.plans.manifest import manifest_path, manifests, read_manifest, read_runs, record_run
from tillroll.sinks.fs import read_text_file, write_text_file
from tillroll.sinks.master import read_master_csv, write_if_absent
from tillroll.sources.tables import read_table
from tillroll.streaming.restatements import LATE_RESTATEMENTS_SQL, late_restatements, late_rows, start_late_restatements, start_late_rows


def test_manifest_counts_each_date_once_and_recovers(spark, small, tmp_path):
    tables = {name: read_table(spark, small, name) for name in ("department_sales", "store_summary", "anomaly_log")}
    days = [row[0] for row in tables["department_sales"].select("date_key").distinct().orderBy("date_key").limit(4).collect()]
    place = str(tmp_path / "runs")
    record_run(spark, place, tables, "backfill", 1, False, days[:3])
    before = manifests(spark, place).collect()
    write_text_file(spark, manifest_path(place), "{broken")
    assert read_manifest(spark, place) is None
    record_run(spark, place, tables, "run", 2, True, [days[3], days[1], dt.date(1999, 1, 1)])
    after = manifests(spark, place).orderBy("run_no").collect()
    assert after[:1] == before
    expected = tables["department_sales"].where(F.col("date_key").isin(days)).count()
    assert (after[1].stored_dates, after[1].detail_rows, after[1].run_dates) == (4, expected, [dt.date(1999, 1, 1), days[1], days[3]])
    assert read_manifest(spark, place)["detail_rows"] == expected
    assert json.loads(read_text_file(spark, manifest_path(place)))["command"] == "run"
    assert [(r.command, r.seed, r.restated) for r in read_runs(spark, place).orderBy("run_no").collect()] == [("backfill", 1, False), ("run", 2, True)]


def test_master_texts_stay_as_they_are(spark, small, tmp_path):
    names = ["", None, ' "a", b ', "two\nlines"]
    stores = read_table(spark, small, "stores").limit(1)
    rows = spark.createDataFrame(list(enumerate(names)), "store_id long, store_name string").join(stores.drop("store_id", "store_name"), how="cross")
    assert write_if_absent(spark, rows, str(tmp_path / "stores"), "stores") == (True, 4)
    stored = read_master_csv(spark, str(tmp_path / "stores"), "stores").orderBy("store_id").collect()
    assert [r.store_name for r in stored] == names


def test_traffic_of_an_unknown_store_fails(spark):
    rows = spark.createDataFrame([(1.0, None, 2.0)], "net_sales double, ticket_base double, items double")
    with pytest.raises(Exception, match="missing ticket base"):
        estimate_traffic(rows.withColumn("net_sales", F.col("net_sales").cast("decimal(18,2)"))).collect()


def test_plans_can_be_made_from_estimated_factors(spark, odd):
    factors = run_estimate_plan_factors(spark, odd)
    shares = factors.where("factor_kind = 'dept_share'").groupBy("profile").agg(F.sum("factor").alias("all")).collect()
    assert all(abs(row["all"] - 1) < 1e-9 for row in shares)
    departments = read_table(spark, odd, "departments")
    known = {kind: factors.where(F.col("factor_kind") == kind) for kind in ("dept_share", "weekday")}
    profiles = known["weekday"].groupBy("profile").count().where("count = 7")
    sold = departments.join(known["dept_share"].select(F.col("factor_key").try_cast("long").alias("department_id")).distinct(), "department_id", "left_semi").limit(1)
    share = known["dept_share"].join(sold, F.col("factor_key").try_cast("long") == F.col("department_id"), "left_semi").select("profile")
    stores = read_table(spark, odd, "stores").join(profiles.join(share, "profile"), F.col("trade_area_profile") == F.col("profile"), "left_semi").limit(1)
    grid = planning_grid(dt.date(2025, 7, 1), dt.date(2025, 7, 14), stores, sold)
    assert attach_plan_factors(grid, factors, departments).count() == 14


def test_late_rows_in_any_order_and_over_restarts(spark, odd, tmp_path):
    feed, ledger = read_table(spark, odd, "department_sales"), read_table(spark, odd, "run_ledger")
    landing, target, counted = (str(tmp_path / name) for name in ("landing", "changes", "counts"))
    # The latest rows land first, then the others; each run starts again from its checkpoint.
    cut = F.col("date_key") + F.expr("INTERVAL 20 DAYS")
    for part in (feed.where(F.col("loaded_at") > cut), feed.where(F.col("loaded_at") <= cut), feed.limit(0)):
        part.coalesce(2).write.mode("append").parquet(landing)
        start_late_restatements(spark, landing, ledger, target, str(tmp_path / "one"), files_per_batch=1).awaitTermination()
        start_late_rows(spark, landing, ledger, counted, str(tmp_path / "two")).awaitTermination()
    expected = duck(odd, LATE_RESTATEMENTS_SQL)
    assert expected
    assert_same(late_restatements(spark, target).collect(), expected)
    commits = ledger.where("table_name = 'department_sales'").groupBy("date_key").agg(F.min("committed_at").alias("at"))
    late = feed.join(commits, "date_key").where("loaded_at > at").count()
    assert late_rows(spark, ledger, counted).agg(F.sum("late_rows")).first()[0] == late > 0
