"""Neighbours against brute force: recall, exact scores, ties, copies and unusable vectors."""

import numpy as np

from tillroll.llm.neighbours import nearest_neighbours, run_nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, rank int, leaf string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in vectors], SCHEMA)


def true_neighbours(ids, matrix, query, k=20):
    scores = (matrix * matrix[query]).sum(axis=1)
    order = np.lexsort((ids, -scores))
    return [(int(ids[i]), float(scores[i])) for i in order if ids[i] != ids[query]][:k]


def test_recall_on_vectors_of_all_lengths(spark):
    r = np.random.default_rng(1)
    matrix = r.normal(size=(3000, 24)) * r.uniform(0.2, 2, size=(3000, 1))
    matrix[1000:2000] = matrix[7]  # a third of all rows are copies
    ids = r.permutation(3000)
    vectors = frame(spark, [(int(i), v.tolist()) for i, v in zip(ids, matrix)])
    got = nearest_neighbours(vectors, vectors.where("vec_id % 60 = 0")).collect()
    found = hits = 0
    for query in np.flatnonzero(ids % 60 == 0):
        rows = sorted((x for x in got if x.query_id == ids[query]), key=lambda x: x.rank)
        assert [x.rank for x in rows] == list(range(1, 21))
        assert rows == sorted(rows, key=lambda x: (-x.score, x.vec_id)) and ids[query] not in {x.vec_id for x in rows}
        true = true_neighbours(ids, matrix, query)
        hits, found = hits + len({x.vec_id for x in rows} & {i for i, _ in true}), found + 20
        at = {int(i): n for n, i in enumerate(ids)}
        assert all(np.isclose(x.score, matrix[at[x.vec_id]] @ matrix[query], rtol=1e-12) for x in rows)
    assert hits / found >= 0.9


def test_few_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [2.0, 5.0]), (2, [2.0, 5.0]), (3, None), (4, [0.0, 0.0]),
            (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, []), (9, [1.0] * 3), (None, [1.0, 1.0])]
    vectors = frame(spark, rows)
    got = nearest_neighbours(vectors, vectors.where("vec_id in (0, 4, 5)")).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == nearest_neighbours(vectors, vectors.limit(0)).count() == 0


def test_recall_on_the_stored_table(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding").toPandas()
    ids, matrix = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    got = {(r.query_id, r.vec_id) for r in run_nearest_neighbours(spark, f"{data_dir}/sf0.1").collect()}
    true = {(int(ids[q]), i) for q in np.flatnonzero(ids % 20 == 0) for i, _ in true_neighbours(ids, matrix, q)}
    assert len(got & true) / len(true) >= 0.9
