"""Whitening embeddings: projecting them on their leading principal components, each scaled to variance one.

The covariance V is never formed. What is needed of it are products V Q with a thin matrix Q, and one pass over the
stored vectors gives such a product: every task sums up its own centred rows, and the sums meet entry by entry.

A Chebyshev polynomial of V, built by its recurrence from such passes, keeps the wanted end of the spectrum large and
damps the rest. After each filter, a QR step makes the columns orthonormal, and a Rayleigh-Ritz step finds the best
eigenvectors among their combinations. This repeats until the residuals certify all wanted ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_work_dir

COMPONENTS = 16
#: Columns carried along besides the wanted ones. The further the filter reaches down, the better it separates these.
GUARD = 24
#: Passes of one Chebyshev filter, and of the search for the lower end of the spectrum.
DEGREE = 8
LANCZOS_STEPS = 8
#: Natural logarithm of the factor by which a filter may lift the largest eigenvalue above the damped ones.
MOST_LIFTED = 18.0
#: Largest residual of a certified component, relative to the largest eigenvalue.
TOLERANCE = 1e-12
MOST_ROUNDS = 60
#: Entries become whole numbers, so that equal vectors are found and sums are exact.
SCALE, SHIFT = 64, 1_000_000

OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Centre:
    """The mean of ``n`` whole-number vectors with the exact ``sums``, split so that no digit is lost in subtracting it."""

    n: int
    sums: tuple[int, ...]

    def subtracted_from(self, x: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.n for s in self.sums])
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])


def _whole(column: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vectors have ``dimension`` finite entries, and these as whole numbers."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dimension), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimension)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.floor(SCALE * values[finite]).astype(np.int64) + SHIFT


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.int64()))


def _whole_vectors(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([_lists(_whole(batch.column(0), dimension)[1])], ["x"])


def _entries(sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["at", "value"])


def _summed(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[pa.RecordBatch]:
    """Of each batch, the sums of all dimensions and the number of rows."""
    for batch in batches:
        x = batch.column(0).flatten().to_numpy().reshape(-1, dimension)
        yield _entries(np.append(x.sum(axis=0), len(x)))


def _multiplied(batches: Iterator[pa.RecordBatch], centre: Centre, columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """This task's part of n V Q, and in one more column its part of the diagonal of n V."""
    total = np.zeros((columns.shape[0], columns.shape[1] + 1))
    for batch in batches:
        x = centre.subtracted_from(batch.column(0).flatten().to_numpy().reshape(-1, len(columns)))
        total[:, :-1] += x.T @ (x @ columns)
        total[:, -1] += (x * x).sum(axis=0)
    yield _entries(total)


def _product(vectors: DataFrame, centre: Centre, columns: np.ndarray) -> tuple[np.ndarray, float]:
    """V Q for the columns Q, and the trace of V. The driver receives one number for each entry."""
    parts = vectors.mapInArrow(partial(_multiplied, centre=centre, columns=columns), "at long, value double")
    entries = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy()
    found = entries.reshape(len(columns), -1) / centre.n
    return found[:, :-1], found[:, -1].sum()


def lower_end(product: Callable[[np.ndarray], np.ndarray], dimension: int) -> float:
    """A value below nearly all of the spectrum, and never below 0, from a few Lanczos steps."""
    vector = np.random.default_rng(4).normal(size=dimension)
    basis, diagonal, beside = [vector / np.linalg.norm(vector)], [], []
    for _ in range(min(LANCZOS_STEPS, dimension)):
        following = product(basis[-1][:, None])[:, 0]
        diagonal.append(following @ basis[-1])
        for _ in range(2):
            following = following - np.array(basis).T @ (np.array(basis) @ following)
        beside.append(np.linalg.norm(following))
        if beside[-1] <= 1e-10 * max(map(abs, diagonal)):
            break
        basis.append(following / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:len(diagonal) - 1], 1) + np.diag(beside[:len(diagonal) - 1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], dimension: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues of V, falling, and their unit eigenvectors as columns; ``product`` gives V Q."""
    wanted = min(wanted, dimension)
    width = min(dimension, wanted + GUARD)
    columns = np.linalg.qr(np.random.default_rng(3).normal(size=(dimension, width)))[0]
    lowest = lower_end(product, dimension) if width < dimension else 0.0
    for _ in range(MOST_ROUNDS):
        image = product(columns)
        values, turn = np.linalg.eigh((columns.T @ image + image.T @ columns) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        columns, image = columns @ turn, image @ turn
        certified = np.linalg.norm(image - columns * values, axis=0) <= np.maximum(TOLERANCE * values, 1e-14 * values[0])
        if certified[:wanted].all() or width == dimension:
            return values[:wanted], columns[:, :wanted]
        done = int(np.argmin(certified))  # So many leading ones stay as they are, and out of the way of the others.
        fixed, free = columns[:, :done], columns[:, done:]
        without_fixed = lambda block: block - fixed @ (fixed.T @ block)
        # The filter maps the unwanted part, from the lower end to the least value held here, into [-1, 1].
        middle, half = (values[-1] + lowest) / 2, max((values[-1] - lowest) / 2, 1e-3 * values[done])
        # A polynomial that lifts one far larger eigenvalue too high would leave nothing else in the columns.
        lifted = math.acosh(max((values[done] - middle) / half, 1 + 1e-9))
        before, current = free, without_fixed((image[:, done:] - middle * free) / half)
        for _ in range(max(1, min(DEGREE, int(MOST_LIFTED / lifted))) - 1):
            before, current = current, without_fixed(2 * (product(current) - middle * current) / half - before)
        columns = np.linalg.qr(np.hstack([fixed, current / np.linalg.norm(current, axis=0)]))[0]
    raise ArithmeticError(f"the {wanted} leading components were not certified in {MOST_ROUNDS} rounds")


def _whitened(batches: Iterator[pa.RecordBatch], centre: Centre, weights: np.ndarray, explained: np.ndarray, error: float) -> Iterator[pa.RecordBatch]:
    dimension, components = weights.shape
    sums = np.array(centre.sums, dtype=object)
    for batch in batches:
        rows, x = _whole(batch.column(1), dimension)
        centred = centre.subtracted_from(x)
        if ((centred * centre.n) ** 2).sum(axis=1).max(initial=0.0) < 2.0 ** 62 and x.max(initial=0) * centre.n < 2.0 ** 62:
            deviation = pa.array(((x * centre.n - np.array(centre.sums)) ** 2).sum(axis=1))
        else:
            exact = [int(((row.astype(object) * centre.n - sums) ** 2).sum()) for row in x]
            deviation = pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())
        each = pa.array(np.repeat(np.arange(len(x)), components))
        yield pa.record_batch([
            batch.column(0).take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(x))),
            pa.array(np.full(len(each), centre.n)), deviation.take(each), pa.array((centred @ weights).ravel()),
            pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
            ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are null or hold null or
    non-finite entries take no part, nor do those of another length than most have. The components are those of the
    ``n`` different vectors that remain, so copies weigh nothing; still every row is whitened, repeated ones and ones
    without an id, too. ``deviation`` is the exact squared distance from the mean, times n squared; null beyond 64 bits.
    ``explained`` is a component's share of the whole variance, and ``identity_error`` how far the covariance of the
    whitened vectors is from the identity at most. Components without variance are left out.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    lengths = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], OUTPUT)
    path = new_work_dir(spark, "different-vectors")
    rows.select("embedding").mapInArrow(partial(_whole_vectors, dimension=usual.length), "x array<long>").distinct().write.parquet(path)
    vectors = spark.read.schema("x array<long>").parquet(path)

    summed = vectors.mapInArrow(partial(_summed, dimension=usual.length), "at long, value long").groupBy("at").agg(F.sum(F.col("value").cast("decimal(38)")).alias("value"))
    *sums, n = [int(row["value"]) for row in summed.orderBy("at").collect()] or [0]
    if n == 0:
        return spark.createDataFrame([], OUTPUT)
    centre = Centre(n, tuple(sums))
    values, directions = leading_eigenvectors(lambda columns: _product(vectors, centre, columns)[0], usual.length, components)
    some = values > 1e-12 * max(values[0], 1e-300)
    weights = directions[:, some] / np.sqrt(values[some])
    image, trace = _product(vectors, centre, weights)
    error = float(np.abs(weights.T @ image - np.eye(weights.shape[1])).max(initial=0.0))
    return rows.mapInArrow(partial(_whitened, centre=centre, weights=weights, explained=values[some] / (trace or math.inf), error=error), OUTPUT)


def run_whiten(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all ``embeddings``."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
