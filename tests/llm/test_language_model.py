"""Language-model scores against plain counting, and what a probability must satisfy."""

import random
from collections import Counter
from math import isclose, log10

import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import language_model
from tillroll.llm.language_model import PRIOR, score_documents

END = "</end>"


def words(text):
    return [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()] + [END]


def made_up(n):
    """Invented texts in which each word depends on the one before."""
    r = random.Random(1)
    rows = []
    for i in range(n):
        text, word = [], r.randrange(40)
        for _ in range(r.randrange(60)):
            word = (word * 7 + r.randrange(3)) % 40 if r.random() < 0.9 else r.randrange(5000)
            text.append(f"W{word}")
        rows.append((i, " ".join(text)))
    return rows + [(n, None), (n + 1, ""), (n + 2, "é " * 70_000), (None, "w1 w2"), (3, rows[3][1]), (3, rows[3][1])]


def test_scores_equal_plain_counting(spark):
    rows = made_up(400)
    frame = spark.createDataFrame([(*row, True, 5) for row in rows], "doc_id long, text string, training boolean, block int").repartition(3)
    got = score_documents(frame, F.col("doc_id") % 5 != 0).collect()
    training = [words(t) for i, t in rows if i is not None and i % 5]
    single = Counter(w for t in training for w in t)
    longer = Counter(tuple(t[i:i + n]) for t in training for n in (1, 2, 3) for i in range(len(t) - n + 1))
    n, scale = single.total(), single.total() + 0.1 * (len(single) + 1)

    def probability(context, word):
        if not context:
            return (single[word] + 0.1) / scale
        weight = PRIOR[len(context) - 1]
        return (longer[*context, word] + weight * probability(context[1:], word)) / (longer[context] + weight)

    for context in [c for c in longer if len(c) < 3 and c[-1] != END][:20]:
        assert isclose(sum(probability(context, w) for w in [*single, "unseen"]), 1)
    expected = []
    for doc_id, text in rows:
        tokens = words(text)
        expected.append((str(doc_id), doc_id is None or doc_id % 5 == 0, len(tokens), sum(single[w] > 0 for w in tokens), n,
                         sum(log10((single[w] + 0.1) / scale) for w in tokens), sum(log10(probability(tuple(tokens[max(0, i - 2):i]), w)) for i, w in enumerate(tokens))))
    got = sorted((str(r.doc_id), *tuple(r)[1:]) for r in got)
    for one, other in zip(got, sorted(expected), strict=True):
        assert one[:5] == other[:5] and all(isclose(a, b, rel_tol=1e-9) for a, b in zip(one[5:], other[5:]))
    held = [r for r in got if r[1] and r[0] != "None"]
    assert sum(r[6] for r in held) > 0.8 * sum(r[5] for r in held)


def test_rare_words_are_contexts(spark):
    """Two words seen twice among 100,000 others, in blocks of their own, still make a pair."""
    common = "the " * 1000
    rows = [(i, common) for i in range(100)] + [(100, "rare pair"), (101, "rare pair"), (102, "pair rare")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in score_documents(frame, F.col("doc_id") != 102).collect()}
    assert got[100].score == got[101].score > got[100].base_score + 5
    assert got[102].score < got[100].score - 5


def test_long_texts_close_their_block_early(spark, monkeypatch):
    """Six texts of 4 KB in a row and blocks of 10 KB: three texts each, and the scores do not depend on it."""
    frame = spark.createDataFrame([(i, "word " * 800) for i in range(6)], "doc_id long, text string").coalesce(1)
    whole = sorted(score_documents(frame, F.lit(True)).collect())
    seen, score = spark.sparkContext.accumulator(0), language_model._score_block

    def counted(*given, **more) -> pa.Table:
        scored = score(*given, **more)
        assert len(scored) == 3
        seen.add(1)
        return scored

    monkeypatch.setattr(language_model, "DEALT_BYTES", 10_000)
    monkeypatch.setattr(language_model, "_score_block", counted)
    parts = sorted(score_documents(frame, F.lit(True)).collect())
    assert seen.value == 2
    assert all(a[:5] == b[:5] and isclose(a.score, b.score, rel_tol=1e-9) for a, b in zip(whole, parts, strict=True))


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [(r.n_tokens, r.n_known, r.base_score, r.score) for r in score_documents(frame, F.lit(False)).sort("doc_id").collect()] == [(3, 0, 0, 0), (1, 0, 0, 0)]
    assert score_documents(frame.limit(0), F.lit(True)).count() == 0
