"""Contained items against a brute-force comparison of shingle sets."""

import random

from tillroll.llm import decontaminate
from tillroll.llm.decontaminate import drop_contaminated, find_contained_items, minima_needed


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def made_up(seed=5):
    """Invented items of 4 to 700 words, and documents that hold whole, changed or broken copies of them."""
    r = random.Random(seed)
    words = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate([4, 5, 9, 15, 30, 60, 150, 700] * 3)]
    documents = [(i, " ".join(words(r.choice([0, 3, 40, 2000])))) for i in range(30)]
    for i, text in items:
        for changed in (0, 1, 3, 10):
            part = text.split()
            for _ in range(changed):
                part[r.randrange(len(part))] = "Changed"
            documents.append((len(documents), " ".join(words(r.choice([0, 900])) + part + words(50)).upper()))
    return documents + [(None, None), (7000, ""), documents[40], (None, documents[60][1]), (1, documents[70][1])], items


def test_found_items_equal_brute_force(spark):
    documents, items = made_up()
    docs = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, item_id string, shingle int")
    bench = spark.createDataFrame([(*i, 0) for i in items] + [(None, None, 0)], "item_id long, text string, doc_id int")
    expected = {(d, i, len(shingles(t) & s), len(s)) for d, t in documents for i, u in items
                if (s := shingles(u)) and len(shingles(t) & s) >= 0.8 * len(s)}
    got = find_contained_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.n_shared, r.n_shingles) for r in got} == expected and len(got) == len(expected)
    assert len(expected) > 40
    kept = drop_contaminated(docs, bench)
    leaked = {d for d, *_ in expected}
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(str(d) for d, _ in documents if d not in leaked)
    assert find_contained_items(docs.limit(0), bench).count() == find_contained_items(docs, bench.limit(0)).count() == 0


def test_minima_needed_keeps_the_miss_probability():
    r = random.Random(1)
    for _, kept in decontaminate.PARTITIONS:
        needed = minima_needed(kept)
        assert 1 <= needed < kept
        assert sum(sum(r.random() < 0.8 for _ in range(kept)) < needed for _ in range(20000)) <= 1
