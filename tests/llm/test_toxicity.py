"""Toxicity: held-out accuracy on invented texts, and on the stored tables."""

import random

import numpy as np

from tillroll.llm.toxicity import (drop_toxic, fit_linear, fit_toxicity, label_posterior, run_score_toxicity)


def made_up(n, seed):
    """Invented texts; toxic ones hold one of two insults or a word with an insulting beginning."""
    r = random.Random(seed)
    syllables = ["ka", "lo", "mi", "tu", "re", "sa", "no", "pi"]
    word = lambda: "".join(r.choices(syllables, k=r.randint(2, 4)))
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(r.randint(5, 80))], int(r.random() < 0.15)
        for _ in range(toxic * r.randint(1, 3)):
            words.insert(r.randrange(len(words)), r.choice(["Zokbad!", "(grubbish)", "vexu" + word()]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up(1500, 1)
    documents = spark.createDataFrame(rows, "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:900]] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels)
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "x" * 10 ** 6, 0), (-4, "ka " * 10 ** 5 + "zokbad", 1)], documents.schema)
    held = documents.where("doc_id >= 900").union(odd)
    kept = drop_toxic(held, model)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in held.collect() if not r.score}
    assert drop_toxic(documents.limit(0), model).count() == 0


def test_without_toxic_labels_nothing_is_rejected(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        model = fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert drop_toxic(documents, model).count() == 2


def test_label_model_recovers_labels_despite_a_copied_voter():
    r = np.random.default_rng(3)
    truth = r.random(4000) < 0.2
    votes = np.array([np.where(truth, r.random(4000) < hit, r.random(4000) < miss)
                      for hit, miss in ((0.7, 0.02), (0.6, 0.03), (0.8, 0.05), (0.5, 0.01), (0.3, 0.2))], float).T
    votes = np.hstack([votes, *[votes[:, 4:]] * 6])
    posterior = label_posterior(votes, 0.2)
    assert ((posterior > 0.5) == truth).mean() > 0.93
    weights = fit_linear(votes, posterior)
    assert (((votes @ weights[:-1] + weights[-1]) > 0) == truth).mean() > 0.93


def test_stored_tables(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scores = run_score_toxicity(spark, root)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    judged = scores.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").groupBy("toxic", "predicted").count()
    table = {(r.toxic, r.predicted): r["count"] for r in judged.collect()}
    right = table[1, 1]
    assert right / (right + table.get((1, 0), 0)) > 0.9 and right / (right + table.get((0, 1), 0)) > 0.9
    assert run_score_toxicity(spark, f"{data_dir}/odd").where("score is null or score < 0 or score > 1").count() == 0
