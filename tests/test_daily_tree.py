"""Loading a landed tree of CSV files: exact texts, and files that stop the load."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.schemas import published
from tillroll.sources.daily_tree import DailyTreeError, ingest_daily_tree

DAY = "daily/07/01/2025"
DETAIL = "2025-07-01,1,7,10.00,0.00,10.00,6.00,4.00,0.4000,2,,5.00,0.0000,\n"
SUMMARY = "2025-07-01,1,10.00,10.00,2,1.50,0.1500\n"


@pytest.fixture
def tree(spark, tmp_path):
    """A tree with one date, whose files a test may then change."""
    def header(table: str) -> str:
        return ",".join(published(table).fieldNames()) + "\n"

    def write(name: str, text: str | None, table: str | None = None) -> str:
        path = tmp_path / DAY / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(((header(table) if table else "") + text).encode())
        return str(tmp_path)

    write("department_sales", DETAIL * 2, "department_sales")
    write("store_summary", SUMMARY, "store_summary")
    return write


def test_rows_and_texts_come_back(spark, tree):
    # Made up for the test: log texts with everything that CSV has to quote.
    texts = [' "quoted", with comma ', "two\nlines", "r\r\nn", "", "−5 % — naïve", '""', None]
    lines = "".join('2025-07-01,1,7,duplicate_row,' + ("" if t is None else '"' + t.replace('"', '""') + '"') + "\n" for t in texts)
    root = tree("anomaly_log", lines, "anomaly_log")
    tables = ingest_daily_tree(spark, root)
    rows = tables["department_sales"].collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].file == f"{DAY}/department_sales.csv"
    assert (rows[0].date_key, rows[0].units_sold, rows[0].promo_flag) == (dt.date(2025, 7, 1), None, None)
    assert tables["store_summary"].count() == 1
    assert sorted(map(repr, (r.description for r in tables["anomaly_log"].collect()))) == sorted(map(repr, texts))


def test_a_missing_or_empty_log_has_no_rows(spark, tree):
    root = tree("store_summary", SUMMARY, "store_summary")
    assert ingest_daily_tree(spark, root)["anomaly_log"].count() == 0
    tree("anomaly_log", "", "anomaly_log")
    assert ingest_daily_tree(spark, root)["anomaly_log"].count() == 0


@pytest.mark.parametrize("text", ["date_key,store_id\n" + SUMMARY, SUMMARY, "", "GROSS" + SUMMARY])
def test_another_header_stops_the_load(spark, tree, text):
    root = tree("store_summary", text)
    with pytest.raises(DailyTreeError, match=f"{DAY}/store_summary.csv"):
        ingest_daily_tree(spark, root)


def test_swapped_columns_and_unfit_values_stop_the_load(spark, tree):
    names = published("store_summary").fieldNames()
    root = tree("store_summary", ",".join([names[1], names[0], *names[2:]]) + "\n" + SUMMARY)
    with pytest.raises(DailyTreeError, match="store_summary.csv"):
        ingest_daily_tree(spark, root)
    tree("store_summary", SUMMARY.replace("1.50", "much"), "store_summary")
    with pytest.raises(DailyTreeError, match="store_summary.csv"):
        ingest_daily_tree(spark, root)


def test_a_missing_file_stops_the_load(spark, tree, tmp_path):
    root = tree("store_summary", SUMMARY, "store_summary")
    other = tmp_path / "daily/07/02/2025"
    other.mkdir(parents=True)
    (other / "store_summary.csv").write_text(",".join(published("store_summary").fieldNames()) + "\n")
    with pytest.raises(DailyTreeError, match="07/02/2025/department_sales.csv"):
        ingest_daily_tree(spark, root)
