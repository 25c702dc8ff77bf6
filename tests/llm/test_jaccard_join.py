"""Near duplicates against brute force over all pairs, and components against a plain union-find."""

import random

import numpy as np

from tillroll.llm import jaccard_join
from tillroll.llm.components import connected_components
from tillroll.llm.jaccard_join import drop_near_duplicates, group_keys, group_near_duplicates


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def expected(rows):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                parent[find(parent, i)] = find(parent, j)
    classes = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            root = find(parent, i)
            classes[root] = min(doc_id, classes.get(root, doc_id))
    return sorted((str(d), len(s), str(classes.get(find(parent, i)) if s else d)) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def made_up(seed, groups=40):
    """Invented texts of 1 to 700 words with chains of copies around the similarity that is asked for."""
    r = random.Random(seed)
    words = lambda n: [f"w{r.randrange(5000)}" for _ in range(n)]
    common = words(40)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE "), (5, "One two"), (6, "É a b c d"), (7, "é a b c d"), (8, "a b c d e f")]
    for _ in range(groups):
        text = words(r.choice([3, 6, 12, 40, 90, 130, 260, 700])) + r.choice([[], common])
        for _ in range(r.choice([1, 2, 6, 12])):
            text = list(text)
            for _ in range(r.randrange(1 + len(text) // 40)):
                text[r.randrange(len(text))] = f"x{r.randrange(10 ** 6)}"
            rows.append((len(rows) + 10, " ".join(text if r.random() < 0.9 else text[: int(len(text) * 0.82) + 1])))
    r.shuffle(rows)
    return rows + [rows[-1], (None, rows[20][1]), (9999, "z " * 50_000), (rows[30][0], "another text under the same id")]


def test_components_equal_brute_force(spark):
    rows = made_up(1)
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, node int, component string").repartition(3)
    got = group_near_duplicates(frame)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got.collect()) == expected(rows)


def test_a_large_group_of_texts_that_are_hardly_similar(spark):
    """Copies of one invented text, each changed on its own: some link with the others, many with none."""
    r = random.Random(8)
    base, rows = [f"w{i}" for i in range(150)], []
    for doc_id in range(120):
        text = list(base)
        for place in r.sample(range(len(text)), r.randrange(1, 9)):
            text[place] = f"x{r.randrange(10 ** 6)}"
        rows.append((doc_id, " ".join(text)))
    wanted = expected(rows)
    assert 10 < len({component for _, _, component in wanted}) < 110
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got.collect()) == wanted


def test_one_of_each_class_stays(spark):
    rows = [(3, "a b c d e f"), (5, "A b c d e f"), (5, "A b c d e f"), (4, "other"), (None, "x"), (6, None)]
    frame = spark.createDataFrame([(*row, "n") for row in rows], "doc_id long, text string, copy_id string")
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(frame).collect()) == ["3", "4", "6", "None"]
    assert drop_near_duplicates(frame.limit(0)).count() == 0


def test_repeated_rows_and_copies_without_an_id_go(spark):
    text, lone = "a b c d e f", "g h i j k l"
    rows = [(3, text), (3, text), (None, text), (5, text), (5, "a text of its own under this id"), (None, lone), (None, lone), (7, None), (7, None)]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(3, text), (5, rows[4][1]), (None, lone), (7, None)]))


def test_similar_sets_always_share_a_listed_group():
    r = np.random.default_rng(4)
    for size in [*range(1, 40), 63, 64, 79, 80, 81, 127, 128, 159, 160, 500, 1023, 1024, 1279, 5000] * 3:
        differ = int((size + size * r.uniform(0.8, 1)) / 9)
        base = r.integers(0, 1 << 63, size, dtype=np.uint64)
        lost = int(r.integers(0, differ + 1))
        other = np.concatenate([base[lost:], r.integers(0, 1 << 63, differ - lost, dtype=np.uint64)])
        if 100 * len(np.intersect1d(base, other)) < 80 * len(np.union1d(base, other)):
            continue
        keys = [set(group_keys(np.zeros(len(s), np.int64), np.sort(s), np.array([len(s)]), np.sort(base[:size // 3]))[1].tolist()) for s in (base, other)]
        assert keys[0] & keys[1]


def test_components_of_chains_and_stars(spark):
    r = random.Random(5)
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(r.randrange(2000, 3000), r.randrange(2000, 3000)) for _ in range(600)] + [(7, 7)]
    parent = {x: x for link in links for x in link}
    for a, b in links:
        a, b = find(parent, a), find(parent, b)
        parent[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: find(parent, x) for x in got} and set(got) >= {x for a, b in links if a != b for x in (a, b)}


def test_stored_tables_take_less_room_than_the_texts(spark, tmp_path, monkeypatch):
    r = random.Random(3)
    rows = []
    for i in range(60):  # Invented texts, two near copies of each.
        words = [f"w{r.randrange(10 ** 6)}" for _ in range(3000)]
        rows += [(3 * i + k, " ".join(words[k:])) for k in range(3)]
    monkeypatch.setattr(jaccard_join, "new_work_dir", lambda _, purpose: f"{tmp_path}/{purpose}-{r.random()}")
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(row.component_id == row.doc_id // 3 * 3 for row in got)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(len(text) for _, text in rows) / 2
