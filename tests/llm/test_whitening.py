"""Whitening against a dense eigendecomposition of the same vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillroll.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_equals_dense_decomposition(spark):
    chosen = np.random.default_rng(1)
    vectors = (chosen.normal(size=(700, 60)) @ np.diag(np.linspace(1, 1.4, 60))).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [rows[5], (None, vectors[6].tolist(), None)]
    odd = [(900, None, ""), (901, [1.0, None] * 30, ""), (902, [math.nan] * 60, ""), (903, [math.inf] * 60, ""), (904, [], ""), (905, [1.0], "")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).toPandas()
    x = np.floor(64 * vectors.astype(float)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 16 * len(rows) and set(found["n"]) == {700} and found["identity_error"].max() < 1e-9
    assert (found["vec_id"] == 5).sum() == 32 and found["vec_id"].isna().sum() == 16
    for component, part in found.groupby("component"):
        one = part[part["vec_id"].notna()].drop_duplicates("vec_id").sort_values("vec_id")
        plain = centred @ directions[:, component - 1] / np.sqrt(values[component - 1])
        assert min(np.abs(one["whitened"] - plain).max(), np.abs(one["whitened"] + plain).max()) < 1e-7
        assert one["explained"].iloc[0] == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
    exact = [sum((700 * int(a) - s) ** 2 for a, s in zip(row, x.astype(int).sum(axis=0).tolist())) for row in x]
    assert found[found["component"] == 1].dropna().drop_duplicates("vec_id").sort_values("vec_id")["deviation"].tolist() == exact


def test_few_dimensions_and_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, "")], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).count() == 0  # No variance.
    line = whiten(spark.createDataFrame([(1, [0.0, 0.0], ""), (2, [1.0, 1.0], "")], SCHEMA)).collect()
    assert sorted(round(abs(row.whitened), 9) for row in line) == [1.0, 1.0]


@pytest.mark.parametrize("largest", [2, 1e3, 1e7])
def test_flat_spectrum_is_certified(largest):
    values = np.append(np.linspace(1, 1.99, 299), largest)
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(300, 300)))[0]
    passes = []
    found, directions = leading_eigenvectors(lambda q: passes.append(1) or turn @ (values[:, None] * (turn.T @ q)), 300, 16)
    assert np.abs(found / values[::-1][:16] - 1).max() < 1e-9
    assert np.abs(np.abs(np.sum(directions * turn[:, ::-1][:, :16], axis=0)) - 1).max() < 1e-9
    assert len(passes) < 200
