"""Reports, ledger entries, master data and second outputs on small rows built here."""

import datetime as dt
from decimal import Decimal
from tillroll.operators.audit import run_audit_closed_loop, run_calibrate_bands
from tillroll.schemas import schema
from tillroll.sinks.master import read_master_csv, write_if_absent
from tillroll.sources.tables import read_table

DAY = dt.date(2024, 3, 1)


def test_master_text_comes_back_unchanged(spark, tmp_path):
    names = [' outer blanks ', 'a "quoted" one', "two\nlines", "comma, and \\ slash", "plain"]
    fields = schema("stores").fields
    rows = [tuple(i if f.name == "store_id" else name if f.name == "store_name" else None for f in fields) for i, name in enumerate(names)]
    frame = spark.createDataFrame(rows, schema("stores")).repartition(2)
    assert write_if_absent(spark, frame, f"{tmp_path}/stores", "stores") == (True, len(names))
    assert write_if_absent(spark, frame.limit(1), f"{tmp_path}/stores", "stores") == (False, len(names))
    assert sorted(r.store_name for r in read_master_csv(spark, f"{tmp_path}/stores", "stores").collect()) == sorted(names)


def test_audits_name_measures_and_explain_store_days(spark, small):
    assert {"net_sales_total", "transactions_total"} <= {r.measure for r in run_calibrate_bands(spark, small).collect()}
    scores = {r.anomaly_type: r for r in run_audit_closed_loop(spark, small).collect()}
    assert scores["missing_department"].unexplained == 0


def test_a_merge_reads_only_the_dates_of_its_batch(spark, small, tmp_path, capsys):
    from pyspark.sql import functions as F

    from tillroll.sinks.current_table import merge_into_current, read_current

    feed = read_table(spark, small, "department_sales")
    days = [r.date_key for r in feed.select("date_key").distinct().sort("date_key").limit(3).collect()]
    merge_into_current(spark, feed.where(F.col("date_key").isin(days)), str(tmp_path))
    before = read_current(spark, str(tmp_path)).count()
    assert merge_into_current(spark, feed.where(F.col("date_key") == days[0]), str(tmp_path)).count() == 0
    assert read_current(spark, str(tmp_path)).count() == before
    read_current(spark, str(tmp_path)).where(F.col("date_key").isin([F.lit(days[0])])).explain("formatted")
    assert "PartitionFilters: [isnotnull(date_key" in capsys.readouterr().out


def test_a_merge_reduces_its_batch_once(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from tillroll.sinks.current_table import merge_into_current, read_current

    feed = read_table(spark, small, "department_sales")
    merge_into_current(spark, feed.limit(50), str(tmp_path))
    seen = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda name: seen.add(1) or name).asNondeterministic()
    merge_into_current(spark, feed.withColumn("source_file", counted("source_file")), str(tmp_path))
    assert seen.value == feed.count()
    assert read_current(spark, str(tmp_path)).count() == feed.select("date_key", "store_id", "department_id").distinct().count()
