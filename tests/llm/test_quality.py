"""Quality rules against plain Python counts, on built rows, and on stored labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm.quality import fit_ratios, judge_quality, run_judge_quality


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_counts(spark):
    chosen = random.Random(3)
    letters = ["a", "b", "c", "é", "\U0001f600", "#", "a|b", " ", " x"]
    texts = [None, "", " \n\t", "one", "a b c d e a b c d e", "x\nx\n \n \nx", "a a a a a a", "\r\na\x0b\x0cb\r"]
    texts += ["".join(chosen.choice(letters) + chosen.choice([" ", " ", "\n", "\t "]) for _ in range(chosen.randrange(60))) for _ in range(80)]
    texts.append(" ".join(chosen.choice("abcdefgh") for _ in range(20_000)))
    rows = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, _words string")
    found = {r.doc_id: r for r in judge_quality(rows, [0.0] * 10_000).where("kept or not kept").collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row, plain = found[i], counted(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain, text
        assert row.base_failed == (plain[0] < 10 or 100 * plain[4] > 20 * plain[0])
        assert row.kept == (not row.base_failed)


def test_texts_unlike_the_trusted_ones_are_rejected(spark):
    chosen = random.Random(5)
    words = "the sea was calm and boats came home with fish at noon".split()
    plain = [" ".join(chosen.choice(words) for _ in range(40)) for _ in range(60)]
    noisy = [text.replace(" ", " %%% ") for text in plain[:20]]
    rows = spark.createDataFrame([(i, text, i < 30) for i, text in enumerate(plain + noisy)], "doc_id long, text string, trusted boolean")
    kept = {r.doc_id: r.kept for r in judge_quality(rows, fit_ratios(rows, F.col("trusted"))).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in range(60, 80))


def test_without_trusted_or_any_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(none, fit_ratios(none, F.lit(True))).count() == 0
    one = spark.createDataFrame([(None, "a b c d e f g h i j"), (None, "a b c d e f g h i j")], none.schema)
    assert [r.kept for r in judge_quality(one, fit_ratios(one, F.lit(None))).collect()] == [True, True]


def test_labels_agree(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    judged = run_judge_quality(spark, small).join(labels, "doc_id")
    agreed = judged.where("not base_failed").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert agreed >= 0.95
