"""Pseudonyms keep format, validity and links. All numbers and addresses here are made up for the test."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm.pseudonyms import KEY_SETTING, permute, pseudonymize, pseudonymize_documents, session_key


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def valid_cards(n):
    bodies = [str(4 * 10 ** 14 + 7919 * i) for i in range(n)]
    return [b + str(-luhn(b + "0") % 10) for b in bodies]


def changed(spark, texts, key="k"):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    return [r[0] for r in frame.sort("i").select(pseudonymize(F.col("text"), F.lit(key))).collect()]


def test_every_kind_keeps_its_format_and_validity(spark):
    cards = valid_cards(40)
    got = changed(spark, cards)
    assert len(set(got)) == len(set(cards)) and not set(got) & set(cards)
    assert all(re.fullmatch(r"\d{16}", g) and luhn(g) % 10 == 0 for g in got)
    grouped = changed(spark, [" ".join(re.findall("....", cards[0])), "-".join(re.findall("....", cards[0]))])
    assert grouped == [" ".join(re.findall("....", got[0])), "-".join(re.findall("....", got[0]))]

    dates = [dt.date(1900, 1, 1) + dt.timedelta(d) for d in range(0, 73049, 997)]
    iso = changed(spark, [str(d) for d in dates])
    assert len(set(iso)) == len(dates) and all(1900 <= dt.date.fromisoformat(d).year < 2100 for d in iso)
    assert changed(spark, [f"{d:%m/%d/%Y}" for d in dates]) == [f"{dt.date.fromisoformat(d):%m/%d/%Y}" for d in iso]
    assert changed(spark, [f"{d:%d.%m.%Y}" for d in dates]) == [f"{dt.date.fromisoformat(d):%d.%m.%Y}" for d in iso]

    for texts, shape in (
            ([f"+1 (171) 555-{n:04}" for n in range(30)], r"\+1 \(\d{3}\) \d{3}-\d{4}"),
            ([f"{n % 255}.0.255.{n}" for n in range(0, 255, 9)], r"\d{1,3}(\.\d{1,3}){3}"),
            ([f"{n:03}-45-0001" for n in (1, 665, 667, 899)], r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
            ([f"Jo.Doe{n}+x@Mail.example.com" for n in range(30)], r"[A-Z][a-z]\.[A-Z][a-z]{2}\d+\+[a-z]@Mail\.example\.com")):
        got = changed(spark, texts)
        assert all(re.fullmatch(shape, g) for g in got), got
        assert len(set(got)) == len(texts) and sum(a == b for a, b in zip(got, texts)) <= 1


def test_day_first_dates_and_codes_in_use(spark):
    days = [f"{day:02}/{month:02}/1990" for day in range(13, 29) for month in range(1, 13)]
    got = changed(spark, days)
    assert len(set(got)) == len(days) and all(new != old for new, old in zip(got, days))
    assert all(dt.datetime.strptime(g, "%d/%m/%Y") for g in got)
    for codes, shape in (((200, 210, 212, 415, 999), r"[2-9](?!11)\d\d"), ((0, 171, 199, 211, 911), r"[01]\d\d|[2-9]11")):
        numbers = [f"{code:03}-555-{n:04}" for code in codes for n in range(0, 9999, 333)]
        got = changed(spark, numbers)
        assert len(set(got)) == len(numbers) and sum(a == b for a, b in zip(got, numbers)) <= 1
        assert all(re.fullmatch(rf"(?:{shape})-[2-9](?!11)\d\d-\d{{4}}", g) for g in got), got


def test_a_session_without_a_key_gets_its_own(spark):
    spark.conf.unset(KEY_SETTING)
    key = session_key(spark)
    assert len(key) == 64 and session_key(spark) == key


def test_values_stay_linked_and_the_rest_stays_as_it_is(spark):
    card = valid_cards(1)[0]
    texts = [f"a {card}, b +1 (171) 555-2028 {card}!! x@example.org.", f"{card}%%%", None, "", "no data, only 12 words\n",
             "4" * 16, "2023-02-30 and 1.2.3.400 and 000-12-3456", "1234567890123456789012", "x" * 200_000, "1 " * 50_000]
    got = changed(spark, texts)
    new = got[1][:16]
    assert new != card and got[0].count(new) == 2 and got[0].startswith(f"a {new}, b +1 (") and got[0].endswith("@example.org.")
    assert got[2:] == texts[2:]
    assert changed(spark, texts[:1], "other key") != got[:1] and changed(spark, texts) == got


@pytest.mark.parametrize("highs,lows", [(17, 11), (1, 50), (8, 3)])
def test_the_network_is_a_permutation(spark, highs, lows):
    pairs = spark.range(highs * lows).select(permute(F.lit("k"), "test", F.floor(F.col("id") / lows), F.col("id") % lows, highs, lows).alias("p"))
    assert sorted((r.p.a, r.p.b) for r in pairs.collect()) == [(a, b) for a in range(highs) for b in range(lows)]


def test_all_columns_and_rows_stay(spark):
    frame = spark.createDataFrame([(1, "a@b.co", "x")] * 2 + [(None, None, None)], "doc_id long, text string, a string")
    got = pseudonymize_documents(frame, "k")
    assert got.columns == frame.columns and got.count() == 3 and pseudonymize_documents(frame.limit(0), "k").count() == 0
