"""Comparing stored runs, and master data from JSON documents, on small made-up rows."""

import datetime as dt

import pytest
from tillroll.schemas import schema
from tillroll.sources.landed import load_master_documents

DAYS = [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)]


def test_documents_with_and_without_a_wrapper(spark, tmp_path):
    (tmp_path / "bare.json").write_text('[{"store_id": 1,\n "zip": "01234", "store_name": " é ", "base_daily_revenue": 90071992547409.93, "open_date": "2020-02-29"}]')
    (tmp_path / "wrapped.json").write_text('{"note": [],\n "stores": [{"zip": "", "store_id": 2, "sqft": null}, {"zip": "", "store_id": 2}]}')
    (tmp_path / "none.json").write_text("[]")
    rows = sorted(load_master_documents(spark, str(tmp_path), "stores").collect(), key=lambda r: r.store_id)
    assert [(r.store_id, r.zip, r.store_name, r.sqft, r.document) for r in rows] == [
        (1, "01234", " é ", None, "bare.json"), (2, "", None, None, "wrapped.json"), (2, "", None, None, "wrapped.json")]
    assert str(rows[0].base_daily_revenue) == "90071992547409.93" and rows[0].open_date == dt.date(2020, 2, 29)


@pytest.mark.parametrize("text", ['[{"store_id": 1}', '{"shops": []}', "", "5"])
def test_unusable_document_is_named(spark, tmp_path, text):
    (tmp_path / "odd.json").write_text(text)
    (tmp_path / "good.json").write_text('[{"store_id": 1}]')
    with pytest.raises(Exception, match="odd.json"):
        load_master_documents(spark, str(tmp_path), "stores").collect()
