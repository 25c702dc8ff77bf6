"""Approximate nearest neighbours by largest inner product, over a forest of random-projection trees.

Each tree halves the space again and again by the median projection on a random direction. A query walks all
trees at once through one shared priority queue, whose next entry is always the branch that a query's
neighbour would have to stray least to lie in, and visits a fixed share of the forest's leaves. The vectors of
those leaves are ranked by their exact inner product.

The trees are fitted on a bounded sample; every vector is indexed. Leaves and the queries that visit them are
cut into blocks, so no task holds more than two blocks, however many vectors are alike.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
QUERY_EVERY = 20
TREES = 4
DEPTH = 6
#: Share of all leaves that a query visits: 0.98 recall on vectors without any structure, more on others.
SEARCH_SHARE = 0.35
#: Trees are cut less deep where leaves would hold fewer vectors than this.
LEAST_LEAF_VECTORS = 64
SAMPLE_VECTORS = 20_000
BLOCK_ROWS = 8192


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, level by level: node i has the children 2i+1 (near side) and 2i+2."""

    directions: np.ndarray  # trees x nodes x dimensions
    medians: np.ndarray  # trees x nodes
    longest: float  # Largest norm: vectors get one more coordinate that makes them all as long as this one.

    @property
    def inner_nodes(self) -> int:
        return self.medians.shape[1]

    def _margins(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("nd,tkd->ntk", vectors, self.directions, optimize=True) - self.medians

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree (vectors x trees)."""
        margins = self._margins(lengthened(vectors, self.longest))
        node = np.zeros(margins.shape[:2], int)
        while node.size and node[0, 0] < self.inner_nodes:
            far = np.take_along_axis(margins, node[:, :, None], 2)[:, :, 0] > 0
            node = 2 * node + 1 + far
        return node - self.inner_nodes

    def search(self, queries: np.ndarray, visited: int) -> Iterator[list[tuple[int, int]]]:
        """For each query the (tree, leaf) pairs that it visits, nearest first."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        flat = np.hstack([queries / norms * self.longest, np.zeros((len(queries), 1))])
        for margins in self._margins(flat):
            queue = [(0.0, tree, 0) for tree in range(len(self.medians))]
            found = []
            while queue and len(found) < visited:
                strayed, tree, node = heapq.heappop(queue)
                if node >= self.inner_nodes:
                    found.append((tree, node - self.inner_nodes))
                    continue
                margin = float(margins[tree, node])
                heapq.heappush(queue, (strayed + max(margin, 0.0) ** 2, tree, 2 * node + 1))
                heapq.heappush(queue, (strayed + max(-margin, 0.0) ** 2, tree, 2 * node + 2))
            yield found


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors of one length, so that the largest inner product means the smallest distance."""
    rest = np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1, keepdims=True), 0)
    return np.hstack([vectors, np.sqrt(rest)])


def fit_forest(sample: np.ndarray, longest: float, trees: int, depth: int, seed: int = 7) -> Forest:
    random, points = np.random.default_rng(seed), lengthened(sample, longest)
    nodes = 2 ** depth - 1
    directions, medians = np.zeros((trees, nodes, points.shape[1])), np.zeros((trees, nodes))
    for tree in range(trees):
        held = {0: points}
        for node in range(nodes):
            own = held.pop(node)
            if len(own) > 1:
                one, other = own[random.choice(len(own), 2, replace=False)]
                direction = (one - other) / max(np.linalg.norm(one - other), 1e-12)
                directions[tree, node], medians[tree, node] = direction, np.median(own @ direction)
            far = own @ directions[tree, node] > medians[tree, node]
            held[2 * node + 1], held[2 * node + 2] = own[~far], own[far]
    return Forest(directions, medians, longest)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (in double precision) of the rows that take part.

    Left out are vectors that are null or zero, hold null or non-finite components, or differ in length from
    most others, and rows without an id.
    """
    wide = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = wide.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = sound.groupBy(F.size("embedding").alias("n")).count().sort(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (usual.n if usual else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float) if len(column) else np.zeros((0, 0))


def _best(group: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The nearest vectors of one block for each of one block's queries."""
    is_query = group["is_query"].to_numpy()
    ids = group["vec_id"].to_numpy()
    queries, vectors = ids[is_query], ids[~is_query]
    rows = []
    if len(queries) and len(vectors):
        q, v = _matrix(group["embedding"][is_query]), _matrix(group["embedding"][~is_query])
        for first in range(0, len(q), 256):
            products = q[first:first + 256] @ v.T
            products[queries[first:first + 256, None] == vectors[None, :]] = -np.inf
            # A matrix product may differ in the last digits between equal vectors: leave room, then be exact.
            cut = np.partition(products, -neighbours, axis=1)[:, -neighbours] if len(v) > neighbours else np.full(len(products), -np.inf)
            for i, scores in enumerate(products):
                near = np.flatnonzero((scores >= cut[i] - 1e-9 * max(1.0, abs(cut[i]))) & (scores > -np.inf)
                                      if cut[i] > -np.inf else scores > -np.inf)
                exact = (v[near] * q[first + i]).sum(axis=1)
                order = np.lexsort((vectors[near], -exact))[:neighbours]
                rows += [(queries[first + i], vectors[near[k]], exact[k]) for k in order]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: each query's nearest vectors, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. See ``usable_vectors`` for the
    rows that take no part. A query is not compared with rows that have its own id, and an id that occurs
    several times is found once, with its best score. Where fewer than ``neighbours`` others exist, all are
    returned; with none, a query has no rows.
    """
    usable, asked = usable_vectors(vectors), usable_vectors(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    size = usable.agg(F.count("*").alias("n"), F.max(norm).alias("longest")).first()
    n_queries = asked.count()
    depth = max(0, min(DEPTH, int(np.log2(max(1, size.n) / LEAST_LEAF_VECTORS)))) if size.n else 0
    sample = usable.sort(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toPandas()
    if sample.empty or not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = fit_forest(_matrix(sample["embedding"]), size.longest, TREES, depth)
    visited = max(1, round(SEARCH_SHARE * TREES * 2 ** depth))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = forest.leaves(_matrix(batch["embedding"]))
                for tree in range(TREES):
                    yield batch.assign(tree=tree, leaf=leaves[:, tree])

    def walked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = list(forest.search(_matrix(batch["embedding"]), visited))
                many = batch.loc[batch.index.repeat([len(f) for f in found])]
                pairs = np.array([pair for f in found for pair in f])
                yield many.assign(tree=pairs[:, 0], leaf=pairs[:, 1])

    schema = "vec_id long, embedding array<double>, tree int, leaf int"
    indexed = usable.mapInPandas(placed, schema)
    # At most one row for each leaf of the forest.
    blocks = {(r.tree, r.leaf): -(-r["count"] // BLOCK_ROWS) for r in indexed.groupBy("tree", "leaf").count().collect()}
    block_map = F.create_map(*[F.lit(x) for (tree, leaf), n in blocks.items() for x in (tree * 2 ** depth + leaf, n)])
    vector_blocks = F.coalesce(F.try_element_at(block_map, F.col("tree") * 2 ** depth + F.col("leaf")), F.lit(1)).cast("int")
    query_blocks = F.lit(-(-n_queries // BLOCK_ROWS))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    rows = (indexed.withColumn("vector_block", own(vector_blocks)).withColumn("query_block", every(query_blocks))
            .withColumn("is_query", F.lit(False)).unionByName(
        asked.mapInPandas(walked, schema).withColumn("query_block", own(query_blocks))
        .withColumn("vector_block", every(vector_blocks)).withColumn("is_query", F.lit(True))))
    near = rows.groupBy("tree", "leaf", "vector_block", "query_block").applyInPandas(
        lambda group: _best(group, neighbours), "query_id long, vec_id long, score double")
    once = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Every twentieth vector of ``embeddings`` by id, searched among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
